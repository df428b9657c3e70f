"""Similarity join on word shingles with Bayesian pruning of candidates.

1. Every text gets a MinHash signature.  Texts with the same set of shingles
   form one class, so copies are compared once.
2. Classes that agree on any band of their signatures are candidates.  Bands
   are buckets; several buckets with the same members count as one.
3. Members of a bucket are compared hash by hash.  A pair is dropped as soon
   as the posterior probability that its similarity reaches the threshold
   falls below a tolerance.  The rest are verified exactly on their shingles.
4. Linked classes are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.candidates import Compare, bucket_cells, compare_cells, connect, linked, shared_buckets
from crease.llm.shingles import WEIGHTS, mix, shingle_sets, shingle_text, signatures
from crease.llm.support import released, stored

ROWS, BANDS = 4, 24  # at a similarity of 0.8, 3 pairs in a million share no band
STEP = 16  # hashes compared at a time


def least_matches(threshold: float, tolerance: float, hashes: int = ROWS * BANDS) -> list[int]:
    """For each step, the fewest equal hashes with which a pair goes on.

    With a uniform prior, ``m`` equal of ``n`` hashes give a probability of
    P(Binomial(n + 1, threshold) <= m) that the similarity reaches the threshold.
    """
    found = []
    for n in range(STEP, hashes + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found.append(m)
    return found


def near_pairs(
    left: np.ndarray, right: np.ndarray, signature: np.ndarray, sets: list[np.ndarray], band: int, threshold: float, least: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs of a bucket's members, those whose similarity reaches the threshold.

    A pair that shares an earlier band too is left to that band's bucket.
    """
    matches = np.zeros(len(left), np.int64)
    for step, fewest in enumerate(least):
        at = step * STEP
        equal = signature[left, at : at + STEP] == signature[right, at : at + STEP]
        matches += equal.sum(axis=1)
        on = matches >= fewest
        earlier = min(band - at // ROWS, STEP // ROWS)
        if earlier > 0:
            on &= ~equal[:, : earlier * ROWS].reshape(len(equal), earlier, ROWS).all(axis=2).any(axis=1)
        left, right, matches = left[on], right[on], matches[on]
    sizes = np.array([len(each) for each in sets])
    common = np.array([np.intersect1d(sets[a], sets[b], assume_unique=True).size for a, b in zip(left.tolist(), right.tolist())], np.int64)
    near = common >= threshold * (sizes[left] + sizes[right] - common) - 1e-9
    return left[near], right[near]


def sketch(texts: DataFrame, words: int) -> DataFrame:
    """``id``, ``shape`` (a hash of the set of shingles) and the ``bands`` of each text."""

    def sketch_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sets = list(shingle_sets(batch.column(1), words))
            parts = signatures(sets, ROWS * BANDS).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = mix((parts * WEIGHTS[:ROWS]).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shapes(sets)), bands], ["id", "shape", "bands"])

    schema = texts.select("id").schema.add("shape", "long").add("bands", T.ArrayType(T.LongType()))
    return texts.mapInArrow(released(sketch_task), schema)


def shapes(sets: list[np.ndarray]) -> np.ndarray:
    """One hash for each set of shingles."""
    return np.array([mix(each ^ WEIGHTS[1000]).sum(dtype=np.uint64) for each in sets], np.uint64).view(np.int64)


def link_members(threshold: float, tolerance: float) -> Compare:
    """Compare the members of a cell by signature, then by their shingles."""
    least = least_matches(threshold, tolerance)

    def compare(band: int, halves: np.ndarray, signature: list[bytes], shingles: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(each, np.uint64) for each in shingles]
        table = np.frombuffer(b"".join(signature), np.uint32).reshape(len(sets), -1)
        return linked(halves, lambda left, right: near_pairs(left, right, table, sets, band, threshold, least))

    return compare


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8, words: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """Group texts whose sets of word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns the id, ``class_id`` (the smallest id of its group) and
    ``n_links`` (the number of other rows at least that similar), one row per
    input row.  Groups are connected through links.  NULL is the empty text,
    and empty texts equal each other.  Ids may be NULL; rows that share an id
    are told apart by their texts.
    """
    texts = docs.select(F.col(id_column).alias("id"), shingle_text(text_column).alias("text"))
    sketches = stored(sketch(texts, words), "sketches")
    classes = stored(sketches.groupBy("shape").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.any_value("bands").alias("bands")), "classes")

    candidates = stored(shared_buckets(classes.select(F.col("shape").alias("node"), F.posexplode("bands").alias("band", "key"))), "candidates")

    # A text is fetched by its class's first id; its own shingles say which class it is of.
    wanted = candidates.select(F.col("node").alias("shape")).distinct().join(classes, "shape").select(F.col("first_id").alias("wanted"), "shape", "copies")
    wanted = stored(wanted, "wanted")
    fetched = texts.join(wanted.select("wanted"), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    described = describe(fetched.select("text"), words)

    members = wanted.select(F.col("shape").alias("node"), "copies").join(described.withColumnRenamed("shape", "node"), "node")
    links = stored(compare_cells(bucket_cells(candidates).join(members, "node"), ["signature", "shingles"], link_members(threshold, tolerance)), "links")

    labels = connect(links.select("node", "part"))
    counted = links.groupBy(F.col("node").alias("shape")).agg(F.sum("links").alias("links"))
    grouped = classes.select("shape", "copies", "first_id").join(counted, "shape", "left").join(labels.withColumnRenamed("node", "shape"), "shape", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "shape"))
    firsts = grouped.groupBy("label").agg(F.min("first_id").alias("class_id"))
    grouped = grouped.join(firsts, "label").select("shape", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("id", "shape").join(stored(grouped, "near-groups"), "shape").select(F.col("id").alias(id_column), "class_id", "n_links")


def describe(texts: DataFrame, words: int) -> DataFrame:
    """``shape``, ``signature`` and ``shingles`` of each text."""

    def describe_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sets = list(shingle_sets(batch.column(0), words))
            columns = [pa.array(shapes(sets)), pa.array([row.tobytes() for row in signatures(sets, ROWS * BANDS)]), pa.array([each.tobytes() for each in sets])]
            yield pa.RecordBatch.from_arrays(columns, ["shape", "signature", "shingles"])

    return texts.mapInArrow(released(describe_task), "shape long, signature binary, shingles binary")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-copy group; all columns.

    Rows without an id are kept, as are rows that share a kept id.
    """
    groups = near_copies(docs, id_column, text_column)
    dropped = groups.where(F.col(id_column) > F.col("class_id")).select(F.col(id_column).alias("dropped"))
    dropped = stored(dropped, "dropped-near-copies")
    return docs.join(dropped, docs[id_column] == dropped["dropped"], "left_anti")
