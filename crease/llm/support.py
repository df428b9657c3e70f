"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import new_output_dir


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return it reread.

    Later steps start from the written files, so a lost executor costs no
    recomputation, and Spark plans joins with the table's real size.  The
    folder ``crease`` there can be removed when no job runs.  ``batch_bytes``
    bounds what Python workers get at a time while this table is made.
    """
    path, conf = new_output_dir(df.sparkSession, name), df.sparkSession.conf
    usual = conf.get(BATCH_BYTES)
    if batch_bytes:
        conf.set(BATCH_BYTES, str(batch_bytes))
    try:
        df.write.parquet(path)
    finally:
        if batch_bytes:
            conf.set(BATCH_BYTES, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The column as text, with NULL read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder ``TOKENIZER_DIR``.

    Resolved where it is called, so that each worker uses its own machine's
    copy.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_text(text: str | None) -> bytes | None:
    """A text compressed, for shuffles that move whole texts."""
    return None if text is None else zstandard.ZstdCompressor(level=1).compress(text.encode("utf-8", "surrogatepass"))


def open_text(packed: bytes | None) -> str | None:
    return None if packed is None else zstandard.ZstdDecompressor().decompress(packed).decode("utf-8", "surrogatepass")


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about a megabyte, which stay in the processor's cache.

    Yields the first and last (exclusive) text, their UTF-8 bytes, and where
    in those each text begins and the last ends.  A longer text is a run of its own.
    """
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


Task = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def released(task: Task) -> Task:
    """The task, which then gives its memory back to the machine.

    Python workers outlive their tasks; without this each keeps the most that
    any of its tasks has needed.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            release_memory()

    return run


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc's
        trim(0)


class WordCache(dict):
    """Results of ``compute`` by word, for one Python worker.

    Holds at most ``limit`` words of at most ``longest`` characters; when full
    it starts again from ``always``.  Looking a word up never fails.
    """

    def __init__(self, compute: Callable[[str], object], always: dict | None = None, limit: int = 1 << 19, longest: int = 64):
        super().__init__(always or {})
        self.compute, self.always, self.limit, self.longest = compute, always or {}, limit, longest

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.restart()
            self[word] = value
        return value

    def restart(self) -> None:
        self.clear()
        self.update(self.always)


class IdSet:
    """A set of ids as bits, of at most ``most_bits`` (32 MB).

    ``ids`` has the column ``id``, of hashes.  The set has all of them and a few
    others, so whatever it lets pass must be looked at again.
    """

    def __init__(self, ids: DataFrame, count: int, most_bits: int = 1 << 28):
        size = min(most_bits, max(1 << 15, 1 << (16 * count).bit_length()))
        self.shift = np.uint64(64 - (size.bit_length() - 1))
        slot = F.shiftrightunsigned("id", int(self.shift)) + 1
        rows = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        bits = np.zeros(size // 8, np.uint8)
        for row in rows.toLocalIterator():
            bits[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
        self.bits = ids.sparkSession.sparkContext.broadcast(bits)

    def keep(self, ids: np.ndarray) -> np.ndarray:
        """The ids with 0 for those outside the set."""
        slots = ids >> self.shift
        inside = self.bits.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
        return np.where(inside, ids, np.uint64(0))
