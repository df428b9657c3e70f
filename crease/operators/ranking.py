"""Sorting, previews and top-k cuts of reports.

A sort followed by a limit plans as ``TakeOrderedAndProject``: each task
keeps its own best ``n`` rows and only those reach the final merge, so a
top-k never sorts the whole report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(spec: str | Column) -> Column:
    """``"name"`` ascending, ``"-name"`` descending, or a ready Column."""
    if isinstance(spec, Column):
        return spec
    if spec.startswith("-"):
        return F.col(spec[1:]).desc()
    return F.col(spec).asc()


def order_report(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Global sort on the given keys (``-`` prefix for descending)."""
    return df.orderBy(*[_key(k) for k in keys])


def report_head(df: DataFrame, *keys: str | Column, n: int = 5) -> DataFrame:
    """First ``n`` rows of a report in the given order."""
    return df.orderBy(*[_key(k) for k in keys]).limit(n)


def most_economical_bowlers(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of the powerplay economy report with the lowest runs per ball.

    NULL averages come last; ties go to more wickets, then the name.
    """
    return report.orderBy(
        F.col("avg_runs_per_ball").asc_nulls_last(),
        F.col("total_wickets").desc_nulls_last(),
        F.col("player_name").asc_nulls_first(),
    ).limit(k)


def top_scorers_in_wins(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of the batting-in-wins report with the highest mean.

    NULL averages come last; ties go to the name, a NULL name first.
    """
    return report.orderBy(
        F.col("avg_runs_in_wins").desc_nulls_last(),
        F.col("player_name").asc_nulls_first(),
    ).limit(k)
