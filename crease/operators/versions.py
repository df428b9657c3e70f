"""Choosing among repeated and superseded rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.schemas import DELIVERY_COLUMNS

TASK_ROWS = 100_000


def in_small_tasks(rows: DataFrame, *by: str) -> DataFrame:
    """Spread rows by the columns ``by`` over as many tasks as keep each to about ``TASK_ROWS`` rows.

    What a task then sorts or groups in memory does not grow with the table.
    Later groupings by these and other columns need no further shuffle.
    """
    return rows.repartition(max(1, rows.count() // TASK_ROWS), *by)


def latest_rows(df: DataFrame, key: list[str], version: str) -> DataFrame:
    """One row per ``key``: the one with the highest ``version``.

    An aggregate, so only one row per key and task is shuffled.
    """
    newest = F.max_by(F.struct("*"), version).alias("_row")
    return df.groupBy(*key).agg(newest).select("_row.*")


def row_hash() -> Column:
    """A 64-bit hash of all columns of a delivery, NULL unlike any value."""
    return F.xxhash64(*DELIVERY_COLUMNS, F.array(*[F.col(c).isNull() for c in DELIVERY_COLUMNS]))


def distinct_deliveries(b: DataFrame, *columns: str, by: tuple[str, ...] = ("_hash",)) -> DataFrame:
    """``columns`` of every delivery, rows that repeat in all 48 columns once.

    The whole row takes part as a hash, so only the wanted columns and eight
    bytes are shuffled, into tasks of bounded size.  Rows are dealt out by that
    hash, or by some of the ``columns`` so that grouping by them needs no shuffle.
    """
    return in_small_tasks(b.select(*columns, row_hash().alias("_hash")), *by).distinct().drop("_hash")


def match_seasons(m: DataFrame) -> DataFrame:
    """``match_id`` and ``season_year`` of each match's latest row."""
    return latest_rows(m.select("match_id", "match_sk", "season_year"), ["match_id"], "match_sk").drop("match_sk")
