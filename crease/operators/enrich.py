"""Filters and derived columns: cleaning and enriching the four tables.

Every function takes a DataFrame and returns a new lazy DataFrame.  The
enrichment order follows the analysis job: deliveries are reduced to legal
balls, then get a running total and a high-impact flag; matches get date
parts, a margin band and a toss flag; players get clean names, defaults and
a batting style; appearances get a veteran status and years since season.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import batting_style, clean_name, is_high_impact, is_legal, win_margin_band

# --------------------------------------------------------------------------
# Filters
# --------------------------------------------------------------------------


def legal_deliveries(b: DataFrame) -> DataFrame:
    """Keep deliveries that are neither wides nor no-balls (NULL drops)."""
    return b.filter(is_legal())


def powerplay_deliveries(b: DataFrame, last_over: int = 6) -> DataFrame:
    """Keep deliveries with ``over_id <= last_over`` (no lower bound)."""
    return b.filter(F.col("over_id") <= last_over)


def overs_between(b: DataFrame, first_over: int, last_over: int) -> DataFrame:
    """Keep deliveries bowled in overs ``first_over`` to ``last_over``."""
    return b.filter(F.col("over_id").between(first_over, last_over))


def matches_with_toss(m: DataFrame) -> DataFrame:
    """Keep matches with a recorded toss decision."""
    return m.filter(F.col("toss_name").isNotNull())


def winning_appearances(pm: DataFrame, m: DataFrame) -> DataFrame:
    """Appearances in matches their team won.

    ``player_team`` must equal ``match_winner`` exactly; the stored
    ``isplayers_team_won`` flag is not trusted.  Returns ``match_id`` and
    ``player_id`` of each winning appearance (repeats kept, as they multiply
    joined rows).
    """
    winners = m.select("match_id", "match_winner").filter(F.col("match_winner").isNotNull())
    return (
        pm.select("match_id", "player_id", "player_team")
        .join(winners, "match_id")
        .filter(F.col("player_team") == F.col("match_winner"))
        .select("match_id", "player_id")
    )


def team1_toss_wins(m: DataFrame) -> DataFrame:
    """Keep matches whose toss winner is the team listed first."""
    return m.filter(F.col("toss_winner") == F.col("team1"))


# --------------------------------------------------------------------------
# Derived columns
# --------------------------------------------------------------------------


def flag_high_impact(b: DataFrame, runs_over: int = 6) -> DataFrame:
    """Add boolean ``high_impact`` (see :func:`crease.functions.is_high_impact`)."""
    return b.withColumn("high_impact", is_high_impact(runs_over))


def match_date_parts(m: DataFrame) -> DataFrame:
    """Add int ``year``, ``month`` and ``day`` of ``match_date``."""
    return m.withColumns(
        {
            "year": F.year("match_date"),
            "month": F.month("match_date"),
            "day": F.dayofmonth("match_date"),
        }
    )


def band_win_margin(m: DataFrame, medium: int = 50, high: int = 100) -> DataFrame:
    """Add ``win_margin_category`` High/Medium/Low, whatever the win type."""
    return m.withColumn("win_margin_category", win_margin_band("win_margin", medium, high))


def _same_text(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))


def flag_toss_match_winner(m: DataFrame) -> DataFrame:
    """Add ``toss_match_winner``: Yes when the toss winner won the match exactly."""
    return m.withColumn(
        "toss_match_winner",
        F.when(_same_text("toss_winner", "match_winner"), F.lit("Yes")).otherwise(F.lit("No")),
    )


def normalize_player_names(p: DataFrame) -> DataFrame:
    """Replace ``player_name`` by its clean form (ASCII letters/digits, lower)."""
    return p.withColumn("player_name", clean_name("player_name"))


def fill_player_defaults(p: DataFrame, value: str = "unknown") -> DataFrame:
    """Fill NULL ``batting_hand`` and ``bowling_skill`` (the text 'NULL' stays)."""
    return p.fillna(value, subset=["batting_hand", "bowling_skill"])


def classify_batting_style(p: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Add ``batting_style`` from ``batting_hand`` (case-sensitive by default)."""
    return p.withColumn("batting_style", batting_style("batting_hand", ignore_case))


def classify_veterans(pm: DataFrame, min_age: int = 35) -> DataFrame:
    """Add ``veteran_status``: Veteran from ``min_age``, otherwise (NULL too) Non-Veteran."""
    return pm.withColumn(
        "veteran_status",
        F.when(F.col("age_as_on_match") >= min_age, F.lit("Veteran")).otherwise(
            F.lit("Non-Veteran")
        ),
    )


def _as_of_year(as_of: _dt.date | str | None) -> Column:
    if as_of is None:
        return F.year(F.current_date())
    return F.year(F.lit(as_of).cast("date"))


def years_since_season(
    pm: DataFrame, as_of: _dt.date | str | None = None, from_debut: bool = False
) -> DataFrame:
    """Add int ``years_since_debut``: the year of ``as_of`` minus a season.

    By default the season is the row's own ``season_year``.  With
    ``from_debut=True`` it is the player's first season over all
    appearances: the minimum is aggregated per player (a partial aggregate,
    so a player with very many appearances costs one row per partition) and
    joined back, instead of a window that would sort every appearance of a
    busy player in one task.
    """
    as_of_year = _as_of_year(as_of)
    if not from_debut:
        return pm.withColumn("years_since_debut", (as_of_year - F.col("season_year")).cast("int"))
    first = pm.groupBy("player_id").agg(F.min("season_year").alias("_first_season"))
    return (
        pm.join(first, "player_id", "left")
        .withColumn("years_since_debut", (as_of_year - F.col("_first_season")).cast("int"))
        .drop("_first_season")
    )


def label_toss_outcome(m: DataFrame) -> DataFrame:
    """Select the toss columns and add ``match_outcome`` Won/Lost."""
    return m.select(
        "match_id",
        "toss_winner",
        "toss_name",
        "match_winner",
        F.when(_same_text("toss_winner", "match_winner"), F.lit("Won"))
        .otherwise(F.lit("Lost"))
        .alias("match_outcome"),
    )


# --------------------------------------------------------------------------
# Window
# --------------------------------------------------------------------------


def running_total_runs(b: DataFrame, per_ball: bool = False) -> DataFrame:
    """Add bigint ``running_total_runs`` within each match innings.

    The total runs through the end of the row's over, ordered by
    ``over_id`` with NULLs first, so all balls of an over share it (a RANGE
    frame).  ``per_ball=True`` orders by ``ball_id`` too; rows at the same
    position still share a total, because the table has no unique delivery
    key and a ROWS frame would be nondeterministic.

    Runs are first summed per position (a partial aggregate, so even an
    innings with a huge number of rows shrinks to one row per over), the
    running sum is a window over those few rows per innings, and the totals
    are joined back to every delivery on the position, where a missing
    ``over_id`` or ``ball_id`` is a key of its own.  The join is on plain
    equality, so Spark leaves it out where the total is not used.  The totals
    of overs are looked up in a hash table, so whole deliveries pass through
    without being sorted or spilled.  A very large position is split by adaptive
    skew handling of the join.
    """
    position = ["over_id", "ball_id"] if per_ball else ["over_id"]
    keys = {"match_id": F.col("match_id"), "innings_no": F.col("innings_no")}
    for column in position:
        keys |= {f"{column}_missing": F.col(column).isNull(), column: F.coalesce(column, F.lit(0))}
    keys = {f"_rt_{name}": key for name, key in keys.items()}
    per_position = b.groupBy(*[key.alias(name) for name, key in keys.items()]).agg(F.sum("runs_scored").alias("_position_runs"))
    w = (
        Window.partitionBy("_rt_match_id", "_rt_innings_no")
        .orderBy(*[order for c in position for order in (F.desc(f"_rt_{c}_missing"), F.asc(f"_rt_{c}"))])
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = per_position.select(*keys, F.sum("_position_runs").over(w).alias("running_total_runs"))
    on = [key == F.col(name) for name, key in keys.items()]
    if not per_ball:  # else there are about as many totals as deliveries
        totals = totals.hint("shuffle_hash")
    return b.join(totals, on, "left").drop(*keys)


# --------------------------------------------------------------------------
# Table enrichment
# --------------------------------------------------------------------------


def enrich_deliveries(b: DataFrame, legal_only: bool = True) -> DataFrame:
    """Legal deliveries with ``running_total_runs`` and ``high_impact`` added.

    Wides and no-balls are dropped first (``legal_only=False`` keeps them).
    """
    if legal_only:
        b = legal_deliveries(b)
    return flag_high_impact(running_total_runs(b))


def enrich_matches(m: DataFrame) -> DataFrame:
    """Matches with date parts, margin band and toss flag added."""
    return flag_toss_match_winner(band_win_margin(match_date_parts(m)))


def enrich_players(p: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Players with clean names, filled defaults and a batting style."""
    return classify_batting_style(fill_player_defaults(normalize_player_names(p)), ignore_case)


def enrich_appearances(
    pm: DataFrame, as_of: _dt.date | str | None = None, from_debut: bool = False
) -> DataFrame:
    """Appearances with veteran status and years since season added."""
    return years_since_season(classify_veterans(pm), as_of, from_debut)


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables
# --------------------------------------------------------------------------

ENRICH_DELIVERIES_SQL = """
SELECT *,
       CAST(SUM(runs_scored) OVER (PARTITION BY match_id, innings_no ORDER BY over_id ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_runs,
       COALESCE(runs_scored + extra_runs > 6, FALSE) OR COALESCE(bowler_wicket, FALSE) AS high_impact
FROM ball_by_ball WHERE wides = 0 AND noballs = 0
"""

ENRICH_MATCHES_SQL = """
SELECT *, CAST(year(match_date) AS INTEGER) AS year, CAST(month(match_date) AS INTEGER) AS month,
       CAST(day(match_date) AS INTEGER) AS day,
       CASE WHEN win_margin >= 100 THEN 'High' WHEN win_margin >= 50 AND win_margin < 100 THEN 'Medium'
            ELSE 'Low' END AS win_margin_category,
       CASE WHEN toss_winner = match_winner THEN 'Yes' ELSE 'No' END AS toss_match_winner
FROM matches
"""

ENRICH_PLAYERS_SQL = """
SELECT player_sk, player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9]', '', 'g')) AS player_name,
       dob, COALESCE(batting_hand, 'unknown') AS batting_hand,
       COALESCE(bowling_skill, 'unknown') AS bowling_skill, country_name,
       CASE WHEN contains(COALESCE(batting_hand, 'unknown'), 'left') THEN 'Left-Handed'
            ELSE 'Right-Handed' END AS batting_style
FROM players
"""

ENRICH_APPEARANCES_SQL = """
SELECT *, CASE WHEN age_as_on_match >= 35 THEN 'Veteran' ELSE 'Non-Veteran' END AS veteran_status,
       CAST(year(current_date) - season_year AS INTEGER) AS years_since_debut
FROM player_match
"""

BATTING_STYLE_IGNORE_CASE_SQL = """
SELECT player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9]', '', 'g')) AS player_name,
       COALESCE(batting_hand, 'unknown') AS batting_hand,
       CASE WHEN contains(lower(COALESCE(batting_hand, 'unknown')), 'left') THEN 'Left-Handed'
            ELSE 'Right-Handed' END AS batting_style
FROM players
"""

YEARS_SINCE_FIRST_SEASON_SQL = """
SELECT player_match_sk, match_id, player_id, season_year,
       CAST(year(current_date) - MIN(season_year) OVER (PARTITION BY player_id) AS INTEGER)
         AS years_since_debut
FROM player_match
"""
