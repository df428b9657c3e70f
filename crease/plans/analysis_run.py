"""The whole analysis job: read, enrich, register views, run six SQL reports.

The job reads the four CSV exports with their declared schemas, enriches
each table, registers the enriched tables as the views ``ball_by_ball``,
``match``, ``player_match`` and ``player`` and runs the six reports as Spark
SQL over those views.  A team table is registered only if one is given; no
report reads it, so its absence never stops the run.

The SQL aggregates deliveries per match and player before joining them to
the appearance view, for the same reason as the DataFrame reports: the
fact table is shuffled once, as partial aggregates, and never joined row by
row to a dimension that grows with it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.enrich import (
    enrich_appearances,
    enrich_deliveries,
    enrich_matches,
    enrich_players,
)
from crease.sources.csv import read_appearances, read_deliveries, read_matches, read_players
from crease.sources.views import register_views

# Six reports as Spark SQL over the enriched views.  ``ball_by_ball`` holds
# legal deliveries only and ``player.player_name`` is already clean.
REPORT_SQL = {
    "season_batting_leaders": """
        WITH bat AS (
          SELECT match_id, striker AS player_id, SUM(runs_scored) AS runs
          FROM ball_by_ball GROUP BY match_id, striker
        )
        SELECT p.player_name, m.season_year, SUM(bat.runs) AS total_runs
        FROM bat
        JOIN player_match pm ON bat.match_id = pm.match_id AND bat.player_id = pm.player_id
        JOIN match m ON pm.match_id = m.match_id
        JOIN player p ON pm.player_id = p.player_id
        GROUP BY p.player_name, m.season_year
        ORDER BY m.season_year, total_runs DESC, p.player_name
    """,
    "powerplay_economy": """
        WITH bowl AS (
          SELECT match_id, bowler AS player_id, SUM(runs_scored) AS runs,
                 COUNT(runs_scored) AS scored, COUNT(*) AS balls,
                 COUNT(bowler_wicket) AS wicket_flags
          FROM ball_by_ball WHERE over_id <= 6 GROUP BY match_id, bowler
        )
        SELECT p.player_name,
               try_divide(CAST(SUM(bowl.runs) AS DOUBLE), CAST(SUM(bowl.scored) AS DOUBLE))
                 AS avg_runs_per_ball,
               SUM(bowl.wicket_flags) AS total_wickets
        FROM bowl
        JOIN player_match pm ON bowl.match_id = pm.match_id AND bowl.player_id = pm.player_id
        JOIN player p ON pm.player_id = p.player_id
        GROUP BY p.player_name
        HAVING SUM(bowl.balls) > 120
        ORDER BY avg_runs_per_ball, total_wickets DESC, p.player_name
    """,
    "toss_outcomes": """
        SELECT match_id, toss_winner, toss_name, match_winner,
               CASE WHEN toss_winner = match_winner THEN 'Won' ELSE 'Lost' END AS match_outcome
        FROM match WHERE toss_name IS NOT NULL
        ORDER BY match_id
    """,
    "batting_in_wins": """
        WITH bat AS (
          SELECT match_id, striker AS player_id, SUM(runs_scored) AS runs,
                 COUNT(runs_scored) AS scored, COUNT(*) AS balls
          FROM ball_by_ball GROUP BY match_id, striker
        ), won AS (
          SELECT pm.match_id, pm.player_id
          FROM player_match pm JOIN match m ON pm.match_id = m.match_id
          WHERE m.match_winner = pm.player_team
        )
        SELECT p.player_name,
               try_divide(CAST(SUM(bat.runs) AS DOUBLE), CAST(SUM(bat.scored) AS DOUBLE))
                 AS avg_runs_in_wins,
               SUM(bat.balls) AS innings_played
        FROM bat
        JOIN won ON bat.match_id = won.match_id AND bat.player_id = won.player_id
        JOIN player p ON won.player_id = p.player_id
        GROUP BY p.player_name
        ORDER BY avg_runs_in_wins DESC, p.player_name
    """,
    "venue_scoring": """
        WITH per_match AS (
          SELECT match_id, SUM(runs_scored) AS runs FROM ball_by_ball GROUP BY match_id
        ), totals AS (
          SELECT per_match.match_id, m.venue_name, SUM(per_match.runs) AS total_runs
          FROM per_match JOIN match m ON per_match.match_id = m.match_id
          GROUP BY per_match.match_id, m.venue_name
        )
        SELECT venue_name, AVG(total_runs) AS average_score, MAX(total_runs) AS highest_score
        FROM totals GROUP BY venue_name
        ORDER BY average_score DESC, venue_name
    """,
    "team_toss_performance": """
        SELECT team1, COUNT(*) AS matches_played,
               COUNT_IF(toss_winner = match_winner) AS wins_after_toss
        FROM match WHERE toss_winner = team1
        GROUP BY team1
        ORDER BY wins_after_toss DESC, team1
    """,
}


@dataclass
class AnalysisRun:
    """Result of a run: the summary and every report, each sorted."""

    summary: DataFrame
    reports: dict[str, DataFrame]
    views: dict[str, DataFrame]


def enrich_and_register(
    deliveries: DataFrame,
    matches: DataFrame,
    appearances: DataFrame,
    players: DataFrame,
    teams: DataFrame | None = None,
    as_of: _dt.date | str | None = None,
) -> dict[str, DataFrame]:
    """Enrich the four tables and register them (and teams, if given) as views."""
    return register_views(
        ball_by_ball=enrich_deliveries(deliveries),
        match=enrich_matches(matches),
        player_match=enrich_appearances(appearances, as_of),
        player=enrich_players(players),
        team=teams,
    )


def run_reports(spark: SparkSession) -> dict[str, DataFrame]:
    """The six reports as SQL over the registered views, each sorted."""
    return {name: spark.sql(sql) for name, sql in REPORT_SQL.items()}


def report_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report: its name and row count, as one lazy union."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, df in reports.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def full_analysis_run(
    spark: SparkSession,
    deliveries_path: str,
    matches_path: str,
    appearances_path: str,
    players_path: str,
    teams: DataFrame | None = None,
    as_of: _dt.date | str | None = None,
) -> AnalysisRun:
    """Read the four CSV exports, enrich, register and run the six reports."""
    views = enrich_and_register(
        read_deliveries(spark, deliveries_path),
        read_matches(spark, matches_path),
        read_appearances(spark, appearances_path),
        read_players(spark, players_path),
        teams,
        as_of,
    )
    reports = run_reports(spark)
    return AnalysisRun(summary=report_summary(reports), reports=reports, views=views)
