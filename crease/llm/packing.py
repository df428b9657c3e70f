"""Packing documents into training sequences of a fixed number of tokens.

Whole windows are cut from long documents.  What remains of each document is
shorter than a window; how many remainders there are of each length is a
histogram.  Combinations of two or three lengths that fill a window exactly
are enumerated, non-negative least squares gives how often to use each so that
together they reproduce the histogram, and the rounded counts are filled with
remainders.  The few left over are packed greedily and cut where a sequence
ends.

Every task packs its own documents, in blocks of a bounded number of tokens,
so nothing is shuffled and no task holds more than one block.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.byte_bpe import PATTERN, RANKS, read_ranks, spaced_words
from crease.llm.support import WordCache, released, text_of, vocabulary_path

Piece = tuple[int, int, int]  # document, its tokens before the piece, length


@cache
def _encoder(ranks: str, folder: str | None):
    import tiktoken

    codec = tiktoken.Encoding(ranks, pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary_path(ranks, folder)), special_tokens={})

    def encode(text: str) -> bytes:
        return array("I", codec.encode_ordinary(text)).tobytes()

    return encode, WordCache(encode)


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All sets of two or three of the given lengths that add up to ``window``.

    One row each, in ascending order; a pair has 0 as its first length.
    """
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    first = np.concatenate([[0], lengths])[:, None]
    last = window - first - lengths[None, :]
    fits = (lengths[None, :] >= first) & (last >= lengths[None, :])
    fits &= present[np.where(fits, last, 0)]
    rows, columns = np.nonzero(fits)
    return np.stack([first[rows, 0], lengths[columns], last[rows, columns]], axis=1)


def repeat_counts(sets: np.ndarray, histogram: np.ndarray, steps: int = 60) -> np.ndarray:
    """How often to use each set: least squares against the histogram, none negative.

    Multiplicative steps keep every count non-negative.  Length 0 is no length.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    gain = wanted[sets].sum(axis=1)
    counts = np.full(len(sets), wanted.sum() / max(1, 3 * len(sets)))
    for _ in range(steps):
        used = np.bincount(sets.ravel(), np.repeat(counts, 3), minlength=len(wanted))
        used[0] = 0
        counts *= gain / np.maximum(used[sets].sum(axis=1), 1e-12)
    return counts


def pack(lengths: list[int], window: int = 1024, rounds: int = 4) -> list[list[Piece]]:
    """Pack documents of the given token counts into sequences.

    Every token is in one piece.  All sequences hold ``window`` tokens but the
    last few, whose lengths are distinct powers of two.
    """
    sequences: list[list[Piece]] = []
    rest: list[list[int]] = [[] for _ in range(window)]
    for document, length in enumerate(lengths):
        whole = length - length % window
        sequences += [[(document, start, window)] for start in range(0, whole, window)]
        rest[length - whole].append(document)
    rest[0] = []
    for _ in range(rounds):
        histogram = np.array([len(documents) for documents in rest])
        sets = combinations(np.flatnonzero(histogram), window)
        if not len(sets):
            break
        # Rounding the running total keeps the sum of many small counts.
        total = np.floor(np.cumsum(repeat_counts(sets, histogram)) + 0.5).astype(int)
        times = np.diff(total, prepend=0)
        for at in np.flatnonzero(times):
            chosen = [length for length in sets[at].tolist() if length]
            for _ in range(times[at]):
                if any(len(rest[length]) < chosen.count(length) for length in chosen):
                    break
                sequences.append([(document := rest[length].pop(), lengths[document] - length, length) for length in chosen])
    left = [(document, lengths[document] - length, length) for length in range(window - 1, 0, -1) for document in rest[length]]
    return sequences + fill(left, window)


def fill(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Fill sequences with pieces in order, cutting a piece where a sequence ends."""
    tokens = sum(length for _, _, length in pieces)
    room = [window] * (tokens // window) + [1 << bit for bit in range(window.bit_length(), -1, -1) if tokens % window >> bit & 1]
    sequences: list[list[Piece]] = []
    free = 0
    for document, start, length in pieces:
        while length:
            if not free:
                free = room[len(sequences)]
                sequences.append([])
            taken = min(free, length)
            sequences[-1].append((document, start, taken))
            start, length, free = start + taken, length - taken, free - taken
    return sequences


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 1024,
    end_id: int = 0,
    ranks: str = RANKS,
    folder: str | None = None,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack all into sequences.

    Returns one row per piece: the id, ``start`` and ``length`` in tokens,
    ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens`` of its
    document, ``sequence_id`` and the piece's ``offset`` there.  A NULL or
    empty text is one piece of one token.  Ids may be NULL or repeated; each
    input row is a document of its own.  Other columns are ignored.
    """

    def packed(ids: list, tokens: list[bytes], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack([len(found) // 4 for found in tokens], window)
        views = [memoryview(found) for found in tokens]
        rows = [
            (document, start, length, zlib.crc32(views[document][4 * start : 4 * (start + length)]), first_sequence + number, offset)
            for number, sequence in enumerate(sequences)
            for (document, start, length), offset in zip(sequence, np.cumsum([0] + [piece[2] for piece in sequence]).tolist())
        ]
        document, start, length, crc, sequence_id, offset = (np.array(column, np.int64) for column in zip(*rows))
        sizes = np.array([len(found) // 4 for found in tokens], np.int64)
        columns = [pa.array(ids, id_type).take(pa.array(document)), *map(pa.array, (start, length, crc, sizes[document], sequence_id, offset))]
        return pa.RecordBatch.from_arrays(columns, names), first_sequence + len(sequences)

    def pack_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, cached = _encoder(ranks, folder)
        end = array("I", [end_id]).tobytes()
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for batch in batches:
            for document, text in zip(batch.column(0).to_pylist(), (text.as_py() for text in batch.column(1))):
                words = spaced_words(text)
                found = (encode(text) if words is None else b"".join(map(cached.__getitem__, words))) + end
                ids.append(document)
                tokens.append(found)
                size += len(found) // 4
                if size >= block_tokens:
                    rows, sequence = packed(ids, tokens, sequence)
                    yield rows
                    ids, tokens, size = [], [], 0
        if ids:
            yield packed(ids, tokens, sequence)[0]
        cached.restart()

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    schema = texts.select("id").schema
    for name in names[1:]:
        schema = schema.add(name, "long")
    id_type = _arrow_type(schema["id"].dataType)
    return texts.mapInArrow(released(pack_task), schema).withColumnRenamed("id", id_column)


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
