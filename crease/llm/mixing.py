"""Mixing sources to target weights by systematic sampling.

Every source gets a target size, and its documents the expected number of
copies that reaches it.  Expected copies are added up along the documents of a
source, largest first, from one random offset; a document is taken once for
each whole number that the sum passes on the way over it.  So it is taken as
often as expected, rounded up or down, and sizes stay balanced.

The sum over a source is made of sums over blocks of bounded size and of the
running total of the blocks before, so no task goes through a whole source.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.support import stored, text_of

UNIT = 1 << 24  # one copy; whole numbers keep running totals exact
LARGE = 10_000  # a large document holds at least such a part of its source
BLOCK_ROWS = 1 << 14


def word_count(column: str) -> Column:
    """The number of words between ASCII white space."""
    marks = F.regexp_replace(text_of(column), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(marks, " \t\n\x0b\f\r", "")).cast("long")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Targets follow the weights and add up to ``share`` of all sizes.  None
    exceeds ``most`` times its source's size; the excess goes to the others by
    weight until none is above.
    """
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # of target by weight
    while True:
        full = F.col("weight") * F.lit(level) > most * F.col("source_size")
        used, weight = sources.agg(F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        reached = (wanted - most * (used or 0)) / weight if weight else level
        if reached <= level:
            return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), most * F.col("source_size")).cast("double"))
        level = reached


def offset(source: Column, seed: int) -> Column:
    """Where the running total of a source starts, from 0 to one copy."""
    return F.pmod(F.xxhash64(F.coalesce(source.cast("string"), F.lit("")), source.isNull(), F.lit(seed)), F.lit(UNIT))


def take_large(rows: DataFrame, most: float) -> DataFrame:
    """``copies`` of the large documents of each source, at most :data:`LARGE` of them.

    What a large document takes beyond its share, or leaves, changes what is
    expected of those after it.
    """

    def take(table: pa.Table) -> pa.Table:
        ordered = table.sort_by([("size", "descending"), ("tie", "ascending")])
        target, left, total = (ordered.column(name)[0].as_py() for name in ("target", "source_size", "start"))
        copies = []
        for size in ordered.column("size").to_pylist():
            expected = int(min(most, max(0.0, target / left)) * UNIT)
            copies.append((total + expected) // UNIT - total // UNIT)
            total += expected
            target, left = target - copies[-1] * size, left - size
        return ordered.select(["number", "source", "size"]).append_column("copies", pa.array(copies, pa.int64()))

    columns = ("number", "source", "size", "tie", "target", "source_size", "start")
    return rows.select(*columns).groupBy("source").applyInArrow(take, rows.select("number", "source", "size").schema.add("copies", "long"))


def take_others(rows: DataFrame) -> DataFrame:
    """``copies`` of the other documents, which all expect as many ``units`` in a source."""
    rows = rows.withColumn("kind", F.floor(F.log2(F.col("size") + 1)).cast("int"))
    sizes = rows.groupBy("source", "kind").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")).select(F.col("source").alias("of"), F.col("kind").alias("sized"), "blocks")
    rows = rows.join(sizes, F.col("source").eqNullSafe(F.col("of")) & (F.col("kind") == F.col("sized"))).drop("of", "sized").withColumn("block", F.pmod("tie", "blocks"))
    blocks = rows.groupBy("source", "kind", "block").agg(F.sum("units").alias("all"))
    along = Window.partitionBy("source").orderBy(F.desc("kind"), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("source").alias("of"), F.col("kind").alias("sized"), F.col("block").alias("place"), F.coalesce(F.sum("all").over(along), F.lit(0)).alias("passed"))
    placed = rows.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("kind") == F.col("sized")) & (F.col("block") == F.col("place")))
    within = Window.partitionBy("source", "kind", "block").orderBy(F.desc("size"), "tie", "number").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("start") + F.col("passed") + F.sum("units").over(within)
    whole = lambda at: F.shiftright(at, UNIT.bit_length() - 1)
    copies = (whole(F.col("total")) - whole(F.col("total") - F.col("units"))).alias("copies")
    return placed.withColumn("total", total).select("number", "source", "size", copies)


def mix_sources(
    docs: DataFrame,
    weight_of: Callable[[Column], Column],
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often to take each document so that sources reach their targets.

    ``weight_of`` gives a source's weight from its place (from 0) among all
    sources by code point, NULL last.  Sizes are words; see :func:`targets`.

    Returns the id, ``size``, ``source_size``, ``target``, ``taken`` (words, copies
    counted) and ``copies``, one row per input row.  NULL and empty texts have no
    words.  Ids may be NULL or repeated; rows alike in id, source and size are
    exchangeable.  The same rows give the same result however they are stored.
    """
    sized = stored(docs.select(F.col(id_column).alias("number"), F.col(source_column).alias("source"), word_count(text_column).alias("size")), "document-sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight_of(place)), "source-sizes")
    sources = stored(targets(sources, share, most).withColumn("start", offset(F.col("source"), seed)), "source-targets")
    known = sources.withColumnRenamed("source", "of")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("of"))).withColumn("tie", F.xxhash64("number", "size", F.lit(seed)))

    large = F.col("size") * LARGE >= F.greatest("source_size", F.lit(1))
    chosen = stored(take_large(rows.where(large), most), "large-documents")
    done = chosen.groupBy("source").agg(F.sum("size").alias("gone"), F.sum(F.col("size") * F.col("copies")).alias("reached"))
    done = done.withColumnRenamed("source", "named")
    left = sources.join(done, F.col("source").eqNullSafe(F.col("named")), "left").select(
        F.col("source").alias("from"),
        F.least(F.lit(most), F.greatest(F.lit(0.0), (F.col("target") - F.coalesce("reached", F.lit(0))) / F.greatest(F.col("source_size") - F.coalesce("gone", F.lit(0)), F.lit(1)))).alias("expected"),
    )
    others = rows.where(~large).join(left, F.col("source").eqNullSafe(F.col("from"))).withColumn("units", F.floor(F.col("expected") * UNIT))
    copies = chosen.unionByName(take_others(others.select("number", "source", "size", "tie", "start", "units")))
    return copies.join(known, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("number").alias(id_column), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
