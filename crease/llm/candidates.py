"""Comparing the members of shared buckets without writing out their pairs.

Nodes that share a key of any band are candidates.  A large bucket is divided
into blocks, and each two blocks meet in a cell of their own, so no group held
in memory has more than two blocks.  Links are counted and joined into parts
where they are found and never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.support import released, stored

BLOCK = 1024  # nodes
PAIRS = 1 << 17  # compared at a time
# Takes the band, each member's half and its described columns; returns linked pairs.
Compare = Callable[..., tuple[np.ndarray, np.ndarray]]


def shared_buckets(banded: DataFrame) -> DataFrame:
    """The rows (``node``, ``band``, ``key``) of buckets with several nodes, with the bucket's ``size``.

    Of buckets with the same nodes, that of the first band is kept.
    """
    buckets = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("nodes")).where("size > 1")
    buckets = buckets.groupBy("size", "nodes").agg(F.min(F.struct("band", "key")).alias("bucket")).select("bucket.*", "size")
    return banded.join(buckets, ["band", "key"])


def bucket_cells(candidates: DataFrame) -> DataFrame:
    """Place every member in each ``cell`` of its bucket that its block takes part in.

    ``half`` says on which side of two different blocks it is.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = candidates.select("*", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    cell = F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other"))
    return placed.select(cell.alias("cell"), "band", (F.col("own") > F.col("other")).cast("int").alias("half"), (F.col("own") != F.col("other")).alias("across"), "node")


def linked(halves: np.ndarray, near: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a cell that ``near`` lets pass, given to it ``PAIRS`` at a time.

    Pairs are between the cell's halves, or within its one block (-1).
    """
    alone = halves[0] < 0
    left_side, right_side = np.flatnonzero(halves <= 0), np.flatnonzero(halves != 0)
    rows = max(1, PAIRS // max(1, len(right_side)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first in range(0, len(left_side), rows):
        left, right = (side.ravel() for side in np.meshgrid(left_side[first : first + rows], right_side, indexing="ij"))
        if alone:
            left, right = left[left < right], right[left < right]
        found.append(near(left, right))
    return np.concatenate([left for left, _ in found]), np.concatenate([right for _, right in found])


def local_parts(count: int, left: np.ndarray, right: np.ndarray) -> list[int]:
    """For each member, the first member of those it is connected with."""
    parent = list(range(count))

    def root(member: int) -> int:
        while parent[member] != member:
            parent[member] = member = parent[parent[member]]
        return member

    for a, b in zip(left.tolist(), right.tolist()):
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(member) for member in range(count)]


def compare_cells(members: DataFrame, described_by: list[str], compare: Compare) -> DataFrame:
    """Compare the members of every cell with ``compare``.

    ``members`` are the rows of :func:`bucket_cells` with their ``copies`` and
    the columns ``described_by``.  Returns, for each linked member of a cell,
    its ``node``, the ``part`` it is connected with there and its ``links``,
    copies counted.
    """

    def compare_cell(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        rows = list({row[3]: row for row in rows}.values())  # a node may be described twice
        if len(rows) < 2:
            return
        cells, bands, halves, nodes, copies, *described = zip(*rows)
        left, right = compare(bands[0], np.array(halves), *described)
        if len(left):
            weights = np.array(copies)
            links = np.bincount(left, weights[right], len(rows)) + np.bincount(right, weights[left], len(rows))
            for member, first in enumerate(local_parts(len(rows), left, right)):
                if links[member]:
                    yield nodes[member], cells[0] ^ nodes[first], int(links[member])

    def batch_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["node", "part", "links"])

    def compare_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell: list[tuple] = []
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if cell and cell[0][0] != row[0]:
                    found += compare_cell(cell)
                    cell = []
                cell.append(row)
            yield batch_of(found)
        yield batch_of(list(compare_cell(cell)))

    half = F.when(F.col("across"), F.col("half")).otherwise(-1).alias("half")
    rows = members.select("cell", "band", half, "node", "copies", *described_by)
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(released(compare_task), "node long, part long, links long")


def connect(parts: DataFrame) -> DataFrame:
    """Connected groups of nodes, given as rows ``node`` and ``part`` that say which belong together.

    Returns ``node`` and ``label``, the smallest node of its group.  Labels
    spread until none changes; every round is written to the shared folder.
    A label that has met a lower one is replaced by it everywhere at once, so
    long chains need few rounds.
    """
    parts = stored(parts.distinct(), "parts")
    labels = parts.select("node", F.col("node").alias("label")).distinct()
    while True:
        known = parts.join(labels, "node")
        lowest = known.groupBy("part").agg(F.min("label").alias("lowest"))
        spread = known.join(lowest, "part").groupBy("node").agg(F.min("lowest").alias("label"), F.min("label").alias("before"))
        spread = stored(spread, "labels")
        labels = spread.select("node", "label")
        if spread.where("label < before").isEmpty():
            return labels
        met = spread.select(F.explode(F.array("node", "before")).alias("label"), F.col("label").alias("lower")).groupBy("label").agg(F.min("lower").alias("lower"))
        labels = labels.join(met, "label").select("node", F.col("lower").alias("label"))
