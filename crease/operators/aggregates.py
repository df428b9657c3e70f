"""Aggregations of the analysis job.

``sum``, ``avg`` and ``max`` skip NULLs and give NULL for an all-NULL group;
a NULL key forms its own group.  Every aggregate here is decomposable, so
Spark computes a partial aggregate in each task before the shuffle and a
hot key costs one row per task, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import count_where
from crease.operators.enrich import label_toss_outcome, legal_deliveries, matches_with_toss


def innings_runs(b: DataFrame, legal_only: bool = True) -> DataFrame:
    """Per ``match_id, innings_no``: ``total_runs`` and ``average_runs`` off the bat.

    Over legal deliveries by default; ``legal_only=False`` counts every
    delivery, wides and no-balls included.
    """
    if legal_only:
        b = legal_deliveries(b)
    return b.groupBy("match_id", "innings_no").agg(
        F.sum("runs_scored").alias("total_runs"),
        F.avg("runs_scored").alias("average_runs"),
    )


def season_run_totals(joined: DataFrame) -> DataFrame:
    """Per ``player_name`` and ``season_year``: ``total_runs``."""
    return joined.groupBy("player_name", "season_year").agg(F.sum("runs_scored").alias("total_runs"))


def bowling_figures(joined: DataFrame, true_wickets: bool = False) -> DataFrame:
    """Per ``player_name``: ``avg_runs_per_ball`` and ``total_wickets``.

    ``total_wickets`` counts non-NULL ``bowler_wicket`` flags, false ones
    included; ``true_wickets=True`` counts only true flags.
    """
    wickets = count_where(F.col("bowler_wicket")) if true_wickets else F.count("bowler_wicket")
    return joined.groupBy("player_name").agg(
        F.avg("runs_scored").alias("avg_runs_per_ball"), wickets.alias("total_wickets")
    )


def qualified_bowlers(joined: DataFrame, balls_over: int = 120, true_wickets: bool = False) -> DataFrame:
    """:func:`bowling_figures` for names with strictly more than ``balls_over`` rows."""
    wickets = count_where(F.col("bowler_wicket")) if true_wickets else F.count("bowler_wicket")
    return (
        joined.groupBy("player_name")
        .agg(
            F.avg("runs_scored").alias("avg_runs_per_ball"),
            wickets.alias("total_wickets"),
            F.count(F.lit(1)).alias("_balls"),
        )
        .filter(F.col("_balls") > balls_over)
        .drop("_balls")
    )


def batting_averages(joined: DataFrame) -> DataFrame:
    """Per ``player_name``: ``avg_runs_in_wins`` per ball and ``innings_played`` (rows)."""
    return joined.groupBy("player_name").agg(
        F.avg("runs_scored").alias("avg_runs_in_wins"), F.count(F.lit(1)).alias("innings_played")
    )


def match_totals(joined: DataFrame) -> DataFrame:
    """Per ``match_id, venue_name``: ``total_runs`` off the bat."""
    return joined.groupBy("match_id", "venue_name").agg(F.sum("runs_scored").alias("total_runs"))


def venue_summary(totals: DataFrame) -> DataFrame:
    """Per ``venue_name``: ``average_score`` and ``highest_score`` of match totals."""
    return totals.groupBy("venue_name").agg(
        F.avg("total_runs").alias("average_score"), F.max("total_runs").alias("highest_score")
    )


def toss_conversions(m: DataFrame) -> DataFrame:
    """Per ``team1``: ``matches_played`` rows and ``wins_after_toss``."""
    return m.groupBy("team1").agg(
        F.count(F.lit(1)).alias("matches_played"),
        count_where(F.col("toss_winner") == F.col("match_winner")).alias("wins_after_toss"),
    )


def toss_outcome_counts(m: DataFrame) -> DataFrame:
    """Rows of the toss-outcome report per ``toss_winner`` and ``match_outcome``.

    Pairs that never occur get no row; the counts add up to the report's
    row count.  This is the data behind a toss-impact chart.
    """
    return (
        label_toss_outcome(matches_with_toss(m))
        .groupBy("toss_winner", "match_outcome")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
