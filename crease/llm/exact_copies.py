"""Exact copies of texts, found through mergeable counting quotient filters.

A text's 64-bit fingerprint is split into a quotient, its upper 32 bits, and a
remainder, its lower 32.  Each task counts the fingerprints of its own rows
into one filter per shard of quotients: runs of sorted remainders with their
counts.  Filters of a shard merge without loss by sorting remainders, and a
text repeated in many rows arrives as one count per task.  Only texts whose
fingerprint counts more than one are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.support import released, stored, text_of

FILTER = "shard long, quotients binary, runs binary, remainders binary, counts binary"
FILTER_COLUMNS = [field.split()[0] for field in FILTER.split(", ")]


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """A counting quotient filter: quotients, lengths of their runs, remainders, counts.

    ``fingerprints`` are unsigned 64-bit and may repeat; counts of equal ones
    are added up.
    """
    found, place = np.unique(fingerprints, return_inverse=True)
    totals = np.zeros(len(found), np.int64)
    np.add.at(totals, place, counts)
    quotients, runs = np.unique((found >> np.uint64(32)).astype(np.uint32), return_counts=True)
    return quotients.tobytes(), runs.astype(np.uint32).tobytes(), found.astype(np.uint32).tobytes(), totals.tobytes()


def read_filter(quotients: bytes, runs: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, ascending, with their counts."""
    upper = np.repeat(np.frombuffer(quotients, np.uint32), np.frombuffer(runs, np.uint32)).astype(np.uint64)
    return upper << np.uint64(32) | np.frombuffer(remainders, np.uint32), np.frombuffer(counts, np.int64)


def merge_filters(filters: Iterable[tuple[bytes, bytes, bytes, bytes]]) -> tuple[bytes, bytes, bytes, bytes]:
    """One filter that counts what all of them count."""
    parts = [read_filter(*each) for each in filters]
    return build_filter(np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts]))


def task_filters(fingerprints: DataFrame, bits: int, task_rows: int = 1 << 21) -> DataFrame:
    """The filters of each task: one per shard, told by the first ``bits`` of a fingerprint.

    A task with more than ``task_rows`` rows (16 MB) builds one per shard for each
    as many.
    """

    def filters(parts: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(parts))
        present, starts = np.unique((values >> np.uint64(64 - bits)).astype(np.int64), return_index=True)
        found = (build_filter(part, np.ones(len(part), np.int64)) for part in np.split(values, starts[1:]))
        return pa.RecordBatch.from_pylist([dict(zip(FILTER_COLUMNS, (shard, *each))) for shard, each in zip(present.tolist(), found)], schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            parts.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            size += len(batch)
            if size >= task_rows:
                yield filters(parts)
                parts, size = [], 0
        if size:
            yield filters(parts)

    schema = pa.schema([(FILTER_COLUMNS[0], pa.int64()), *((name, pa.binary()) for name in FILTER_COLUMNS[1:])])
    return fingerprints.mapInArrow(released(count), FILTER)


def repeated_fingerprints(fingerprints: DataFrame, shard_rows: int = 1 << 20) -> DataFrame:
    """Fingerprints (the one column, 64-bit) that occur on more than one row.

    Shards are so many that each merges about ``shard_rows`` fingerprints.
    """
    bits = max(4, (fingerprints.count() // shard_rows).bit_length())

    def merge(table: pa.Table) -> pa.Table:
        filters = zip(*(table.column(name).to_pylist() for name in FILTER_COLUMNS[1:]))
        found, counts = read_filter(*merge_filters(filters))
        return pa.table({"fingerprint": pa.array(found[counts > 1].view(np.int64))})

    return task_filters(fingerprints, bits).groupBy("shard").applyInArrow(merge, "fingerprint long")


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Returns the id, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` and ``text_sha256``, one row per input row.  Texts are equal if
    identical after ``normalise``, by default as they are; NULL is the empty
    text.  A NULL id stays only in a group without other ids.  Rows that share
    both text and id are copies too: each is reported, and ``kept`` if its id
    stays.
    """
    text = text_of(text_column)
    texts = docs.select(F.col(id_column).alias("id"), (normalise(text) if normalise else text).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeated = stored(repeated_fingerprints(texts.select("fingerprint")), "repeated-texts")
    groups = (
        texts.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("id", F.sha2("text", 256).alias("text_sha256"))
    joined = rows.join(stored(groups, "copy-groups"), "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of equal texts, that with the largest id; all columns.

    NULL counts as the empty text.  Of rows that share both text and id, one
    stays.  Rows whose text occurs once are not moved.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    rows = rows.withColumn("fingerprint", F.xxhash64("text"))
    repeated = stored(repeated_fingerprints(rows.select("fingerprint")), "repeated-texts")
    alone = rows.join(repeated, "fingerprint", "left_anti").select("row.*")
    copies = rows.join(repeated, "fingerprint", "left_semi").groupBy("text").agg(F.max_by("row", F.struct(F.col("id").isNotNull(), "id")).alias("row"))
    return alone.unionByName(copies.select("row.*"))
