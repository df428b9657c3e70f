"""Word shingles and MinHash signatures, computed for many texts at once.

Words are what white space separates, in lower case and without ASCII
punctuation.  A text of fewer words than a shingle has all of them as its only
shingle; one without words has its own characters as its only shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.llm.support import text_chunks, text_of

_random = np.random.default_rng(20)
WEIGHTS = _random.integers(1, 1 << 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
SPACE, DROPPED = 32, 33
KIND = np.arange(256, dtype=np.uint8)
KIND[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = DROPPED
KIND[list(b"\t\n\v\f\r ")] = SPACE


def shingle_text(column: str) -> Column:
    """The form in which :func:`shingle_sets` takes a text column."""
    return F.concat(F.lower(text_of(column)), F.lit("\n"))


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in the bytes, and how many words end before each of ``ends``."""
    kinds = KIND[data]
    kept = kinds != DROPPED
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    data = kinds[kept]
    spaces = np.flatnonzero(data == SPACE)
    starts = np.concatenate([[0], spaces[:-1] + 1])
    lengths = spaces - starts
    place = np.arange(len(data)) - np.repeat(starts, lengths + 1)
    sums = np.add.reduceat(np.where(data == SPACE, np.uint64(0), data * WEIGHTS[place & 1023]), starts) if len(starts) else np.zeros(0, np.uint64)
    words = lengths > 0
    return mix(sums[words]), np.searchsorted(spaces[words], ends)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes."""
    for _, _, data, offsets in text_chunks(texts):
        words, ends = word_hashes(data, offsets)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        joined = mix(sum(padded[k : len(words) + k] * WEIGHTS[k] for k in range(size)))
        for text, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            if end - start >= size:
                yield np.unique(joined[start : end - size + 1])
            elif end > start:
                yield mix((words[start:end] * WEIGHTS[: end - start]).sum(keepdims=True))
            else:
                yield np.frombuffer(hashlib.blake2b(data[offsets[text] : offsets[text + 1]].tobytes(), digest_size=8).digest(), np.uint64)


def signatures(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """MinHash signatures, one row of ``hashes`` 32-bit values for each set."""
    found = np.empty((len(sets), hashes), np.uint32)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= 1 << 17):
            size += len(sets[last])
            last += 1
        values = np.concatenate(sets[first:last])
        starts = np.cumsum([0] + [len(each) for each in sets[first : last - 1]])
        for k in range(hashes):
            found[first:last, k] = np.minimum.reduceat((values ^ WEIGHTS[k + 512]) * WEIGHTS[k], starts) >> np.uint64(32)
        first = last
    return found
