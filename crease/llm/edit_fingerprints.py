"""Fingerprints whose Hamming distance follows the edit distance of texts.

A walker reads a text and writes one symbol per time step.  Random bits, the
same for every text, decide from the time and the character under the walker
whether it then moves on.  After an edit two walkers read different characters
for a while, meet again by chance and from then on write the same, so a few
edits change few of the symbols written.  The fingerprint samples symbols at
times that are the same for texts of similar length.

Similar texts are found by banding the samples and verified on all that the
walkers write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.candidates import bucket_cells, compare_cells, connect, linked, shared_buckets
from crease.llm.support import IdSet, open_text, pack_text, release_memory, released, stored, text_of

SAMPLES = 128
BAND = 4  # samples in a band
TEXT_BATCH = 8 << 20  # bytes of texts given to a Python worker at a time
LONG = 8192  # characters; a longer text counts as several
SYMBOL_WEIGHTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 1], np.uint32)
_random = np.random.default_rng(11)
PERIOD = 256  # the shared random bits repeat after as many steps


TIMES_AT_ONCE = 1 << 15  # at which a text is looked at
KINDS = 32  # of characters, which the walker tells apart


def _next_times() -> np.ndarray:
    """For each kind of character and time, when the walker leaves it, modulo the period."""
    moves = _random.integers(0, 2, (KINDS, PERIOD))
    moves = np.concatenate([moves, moves], axis=1)
    times = np.arange(2 * PERIOD)
    leaves = np.minimum.accumulate(np.where(moves, times, 2 * PERIOD)[:, ::-1], axis=1)[:, ::-1] + 1
    return (leaves[:, :PERIOD] % PERIOD).astype(np.uint8)


def _sample_times(longest: float = 1e9) -> list[np.ndarray]:
    """For each sample, ascending times: a text takes the last one within its length.

    Their logarithms are a Poisson process, so the time taken is uniform over
    the text and changes only with the share by which a text grows.
    """
    return [np.exp(np.cumsum(_random.exponential(1.0, int(3 * np.log(longest))))) - 1 for _ in range(SAMPLES)]


NEXT = _next_times()
TIMES = np.stack(_sample_times())


@cache
def _next_times_of_three() -> list[bytes]:
    """The same after three characters, by their kinds written as one number."""
    two = NEXT[:, NEXT]  # second, first, time
    three = NEXT[:, two]  # third, second, first, time
    return [row.tobytes() for row in three.reshape(-1, PERIOD)]


def walker(kinds: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Walk over a text; the result says which character the walker is on at given times.

    After the end that is ``len(kinds)`` or more.
    """
    first, second, third = np.concatenate([kinds, np.zeros(-len(kinds) % 3 + 3, np.uint16)]).reshape(-1, 3).T
    leaves, time = _next_times_of_three(), 0
    threes = (first + second * np.uint16(KINDS) + third * np.uint16(KINDS**2)).tolist()
    left = np.frombuffer(bytes([0] + [time := leaves[three][time] for three in threes]), np.uint8)
    del threes
    waits = left[1:] - left[:-1]  # wraps with the period
    ends = np.cumsum(waits, dtype=np.int64)

    def characters_at(times: np.ndarray) -> np.ndarray:
        three = np.minimum(np.searchsorted(ends, times, "right"), len(ends) - 1)
        began = left[three]
        after_first = NEXT[first[three], began]
        after_second = NEXT[second[three], after_first]
        since = times - ends[three] + waits[three]
        return 3 * three + (since >= after_first - began) + (since >= after_second - began)

    return characters_at


def sample_times(length: int) -> np.ndarray:
    """When a text of ``length`` characters is sampled."""
    within = (TIMES < 2 * length).sum(axis=1)
    return np.where(within > 0, TIMES[np.arange(SAMPLES), within - 1], 0).astype(np.int64)


def written(text: str, times_of: Callable[[int], np.ndarray]) -> np.ndarray:
    """The symbols that the walker writes at the times that ``times_of`` gives for the text's length."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    characters_at = walker((codes * np.uint32(2654435761) >> np.uint32(27)).astype(np.uint16))
    times, padded = times_of(len(codes)), np.concatenate([codes, np.zeros(4, np.uint32)])
    found = np.empty(len(times), np.uint8)
    for first in range(0, len(times), TIMES_AT_ONCE):
        at = np.minimum(characters_at(times[first : first + TIMES_AT_ONCE]), len(codes))
        # A symbol stands for four characters, so that chance agreement is rare.
        symbols = (padded[at[:, None] + np.arange(4)] * SYMBOL_WEIGHTS).sum(axis=1, dtype=np.uint32) * np.uint32(0x27D4EB2F)
        found[first : first + TIMES_AT_ONCE] = symbols >> np.uint32(24)
    return found


def fingerprint(text: str) -> str:
    """Two hexadecimal digits for each sample; equal texts have equal fingerprints."""
    return written(text, sample_times).tobytes().hex()


def walk(text: str) -> np.ndarray:
    """All symbols from which the fingerprint's samples are drawn."""
    return written(text, lambda length: np.arange(max(1, 2 * length)))


def whole_likeness(left: np.ndarray, right: np.ndarray) -> float:
    """The share of equal symbols of two walks, which :func:`likeness` estimates."""
    both = min(len(left), len(right))
    return np.count_nonzero(left[:both] == right[:both]) / max(len(left), len(right))


def add_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``texts`` maps column to new name.

    NULL is fingerprinted as the empty text.  Other columns are kept, but for
    those that already have one of the new names.
    """

    def of(column: str) -> Column:
        @F.arrow_udf("string")
        def fingerprints(values: pa.Array) -> pa.Array:
            # One text at a time: a batch may hold very long ones.
            found = pa.array([fingerprint(value.as_py()) for value in values], pa.string())
            release_memory()
            return found

        return fingerprints(text_of(column))

    kept = [name for name in rows.columns if name not in {*texts, *texts.values()}]
    return rows.select(*kept, *(of(column).alias(name) for column, name in texts.items()))


def symbols_of(fingerprints: Iterable[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(-1, SAMPLES)


def likeness(left: Column, right: Column) -> Column:
    """The share of equal symbols of two fingerprints, 0 to 1."""

    @F.pandas_udf("double")
    def share(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series((symbols_of(left) == symbols_of(right)).mean(axis=1) if len(left) else [], dtype=float)

    return share(left, right)


def similar_texts(
    fingerprints: DataFrame,
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
    threshold: float = 0.8,
    texts: DataFrame | None = None,
    text_column: str = "text",
    hash_column: str = "text_hash",
) -> DataFrame:
    """Group texts of which at least the share ``threshold`` of symbols agree.

    With ``texts``, which has the id and ``text_column``, all symbols of the
    walks count; ``fingerprints`` then needs ``hash_column``, the ``xxhash64``
    of each text, NULL read as empty.  Without it only the fingerprints' samples
    are compared, which errs for pairs near the threshold.

    All pairs of different texts that may be linked are compared, in blocks, so
    none becomes a row and memory stays bounded.  Returns the id, ``class_id``
    (the smallest id of its group) and ``n_links`` (other rows that are copies
    or at least that similar), one row per input row.  Ids may be NULL or
    repeated; rows that share an id are told apart by their texts.
    """
    node = F.xxhash64(fingerprint_column) if texts is None else F.col(hash_column)
    rows = fingerprints.select(F.col(id_column).alias("id"), F.col(fingerprint_column).alias("fingerprint"), node.alias("node"))
    nodes = rows.groupBy("node", F.unhex("fingerprint").alias("fingerprint")).agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    nodes = stored(nodes, "fingerprints")
    # Samples that agree a little less also make candidates: at four standard
    # deviations below the threshold, 3 pairs in 100,000 are missed.
    least = threshold if texts is None else threshold - 4 * (threshold * (1 - threshold) / SAMPLES) ** 0.5
    members = nodes.join(candidate_links(nodes, least), "node")
    if texts is None:
        members, symbols_in = members.select("node", "copies", "label", F.lit(0).alias("n_chars"), F.col("fingerprint").alias("described")), samples_of
    else:
        members, symbols_in = with_texts(members, texts.select(F.col(id_column).alias("first_id"), text_of(text_column).alias("text"))), walk_of
    links = stored(linked_members(stored(members, "fingerprint-members", TEXT_BATCH), symbols_in, threshold), "fingerprint-links", TEXT_BATCH)

    labels = connect(links.select("node", "part"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = nodes.join(counted, "node", "left").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    firsts = grouped.groupBy("label").agg(F.min("first_id").alias("class_id"))
    groups = grouped.join(firsts, "label").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id", "node").join(stored(groups, "fingerprint-groups"), "node").select(F.col("id").alias(id_column), "class_id", "n_links")


def candidate_links(nodes: DataFrame, least: float) -> DataFrame:
    """The ``label`` of each ``node`` that may have links; nodes that may be linked have the same.

    Those are nodes that agree on a band of samples and on the share ``least``
    of all.  At a likeness of 0.8, fewer than one pair in ten million shares no band.
    """
    bands = F.transform(F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)), lambda band: F.hash(F.substr("fingerprint", band * BAND + 1, F.lit(BAND))))
    candidates = stored(shared_buckets(nodes.select("node", F.posexplode(bands).alias("band", "key"))), "fingerprint-buckets")

    def compare(band: int, halves: np.ndarray, fingerprints: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.frombuffer(b"".join(fingerprints), np.uint8).reshape(-1, SAMPLES)

        def near(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            equal = symbols[left] == symbols[right]
            # A pair that shares an earlier band too is left to that band's bucket.
            earlier = equal[:, : band * BAND].reshape(len(equal), band, BAND).all(axis=2).any(axis=1)
            on = (np.count_nonzero(equal, axis=1) >= least * SAMPLES) & ~earlier
            return left[on], right[on]

        return linked(halves, near)

    members = bucket_cells(candidates).join(nodes.select("node", "copies", "fingerprint"), "node")
    return connect(compare_cells(members, ["fingerprint"], compare).select("node", "part"))


def with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each member's text, packed, as ``described``, and its length.

    Texts are read one at a time, and only those of members are moved.
    """
    wanted = stored(members.select(F.xxhash64("first_id", "node").alias("id"), "node", "copies", "label"), "fingerprint-groups")
    needed = IdSet(wanted, wanted.count())

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside = pa.array(needed.keep(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)) != 0)
            texts = [pack_text(text.as_py()) for text in batch.column(2).filter(inside)]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(inside), batch.column(1).filter(inside), pa.array(texts, pa.binary())], ["id", "n_chars", "described"])

    read = texts.select(F.xxhash64("first_id", F.xxhash64("text")).alias("id"), F.length("text").alias("n_chars"), "text")
    return wanted.join(read.mapInArrow(released(choose), "id long, n_chars int, described binary"), "id").drop("id")


def samples_of(fingerprint: bytes) -> np.ndarray:
    return np.frombuffer(fingerprint, np.uint8)


def walk_of(packed: bytes) -> np.ndarray:
    return walk(open_text(packed))


def linked_members(members: DataFrame, symbols_in: Callable[[bytes], np.ndarray], threshold: float) -> DataFrame:
    """Compare all members of the same ``label``; see :func:`compare_cells` for what is returned.

    ``symbols_in`` gives a member's symbols from its column ``described``.  Long
    texts count as several members, so that a block of them fits in memory.
    """
    sizes = members.groupBy("label").agg(F.sum(F.ceil((F.col("n_chars") + 1) / LONG)).alias("size"), F.countDistinct("node").alias("nodes")).where("nodes > 1")
    placed = members.select("node", "label").distinct().join(sizes, "label").select("node", F.lit(0).alias("band"), F.col("label").alias("key"), "size")

    def compare(band: int, halves: np.ndarray, described: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        symbols = [symbols_in(each) for each in described]
        lengths = np.array([len(each) for each in symbols])

        def near(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            on = np.minimum(lengths[left], lengths[right]) >= threshold * np.maximum(lengths[left], lengths[right])
            left, right = left[on], right[on]
            on = np.array([whole_likeness(symbols[a], symbols[b]) >= threshold for a, b in zip(left.tolist(), right.tolist())], bool)
            return left[on], right[on]

        return linked(halves, near)

    return compare_cells(bucket_cells(placed).join(members.select("node", "copies", "described"), "node"), ["described"], compare)
