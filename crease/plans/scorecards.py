"""Per-match scorecards and in-innings progressions.

These reports group the delivery table by keys inside one match (innings,
batter, bowler, over), so their shuffles are keyed by ``match_id`` first and
no group can grow beyond one match.  Every delivery row counts as given,
repeats included, unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import count_where, is_legal, null_safe_ratio, runs_with_extras, team_key
from crease.operators.enrich import legal_deliveries


def batting_scorecard(b: DataFrame) -> DataFrame:
    """Batting card per match innings and striker.

    ``runs`` (0 if none), ``balls_faced`` (rows with ``wides = 0``), fours,
    sixes, ``out`` (some row of the innings has this striker as
    ``player_out``) and ``strike_rate`` (100 * runs / balls, NULL for 0
    balls).  Both sides of the ``out`` lookup are grouped by the same
    ``(match_id, innings_no, player)`` key, so the join needs no extra
    shuffle.
    """
    keys = ["match_id", "innings_no", "striker"]
    batting = b.groupBy(*keys).agg(
        F.coalesce(F.sum("runs_scored"), F.lit(0)).alias("runs"),
        count_where(F.col("wides") == 0).alias("balls_faced"),
        count_where(F.col("runs_scored") == 4).alias("fours"),
        count_where(F.col("runs_scored") == 6).alias("sixes"),
    )
    dismissed = (
        b.filter(F.col("player_out").isNotNull())
        .select("match_id", "innings_no", F.col("player_out").alias("striker"))
        .distinct()
        .withColumn("_out", F.lit(True))
    )
    return batting.join(dismissed, keys, "left").select(
        *keys,
        "runs",
        "balls_faced",
        "fours",
        "sixes",
        F.coalesce(F.col("_out"), F.lit(False)).alias("out"),
        null_safe_ratio(F.col("runs"), F.col("balls_faced"), scale=100).alias("strike_rate"),
    )


def bowling_scorecard(b: DataFrame) -> DataFrame:
    """Bowling card per match innings and bowler.

    ``legal_balls``; ``runs_conceded`` = runs off the bat + wides +
    no-balls (byes, leg byes and penalties are not the bowler's); wickets
    (true ``bowler_wicket``); ``economy`` = 6 * runs / legal balls.
    """
    conceded = (
        F.coalesce(F.col("runs_scored"), F.lit(0))
        + F.coalesce(F.col("wides"), F.lit(0))
        + F.coalesce(F.col("noballs"), F.lit(0))
    )
    return (
        b.groupBy("match_id", "innings_no", "bowler")
        .agg(
            count_where(is_legal()).alias("legal_balls"),
            F.sum(conceded).alias("runs_conceded"),
            count_where(F.col("bowler_wicket")).alias("wickets"),
        )
        .withColumn("economy", null_safe_ratio(F.col("runs_conceded"), F.col("legal_balls"), 6))
    )


def innings_over_progression(b: DataFrame) -> DataFrame:
    """Runs and wickets per over of each innings with running totals.

    Deliveries are first aggregated per over, so the running-total window
    sorts at most one row per over of an innings.
    """
    per_over = (
        b.filter(F.col("over_id").isNotNull())
        .groupBy("match_id", "innings_no", "over_id")
        .agg(
            F.sum(runs_with_extras()).alias("over_runs"),
            F.count("player_out").alias("over_wickets"),
        )
    )
    w = (
        Window.partitionBy("match_id", "innings_no")
        .orderBy("over_id")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_over.select(
        "match_id",
        "innings_no",
        "over_id",
        "over_runs",
        "over_wickets",
        F.sum("over_runs").over(w).alias("cumulative_runs"),
        F.sum("over_wickets").over(w).alias("cumulative_wickets"),
    )


def high_impact_summary(b: DataFrame, runs_over: int = 6) -> DataFrame:
    """Per match: legal deliveries that were high impact, big hits and wickets."""
    big_hit = F.coalesce((F.col("runs_scored") + F.col("extra_runs")) > runs_over, F.lit(False))
    wicket = F.coalesce(F.col("bowler_wicket"), F.lit(False))
    return legal_deliveries(b).groupBy("match_id").agg(
        count_where(big_hit | wicket).alias("high_impact_balls"),
        count_where(big_hit).alias("big_hits"),
        count_where(wicket).alias("wickets"),
    )


def batter_bowler_matchups(b: DataFrame) -> DataFrame:
    """Balls, runs and dismissals for every batter against every bowler that met."""
    return b.groupBy("striker", "bowler").agg(
        count_where(F.col("wides") == 0).alias("balls"),
        F.coalesce(F.sum("runs_scored"), F.lit(0)).alias("runs"),
        count_where(F.col("bowler_wicket") & (F.col("player_out") == F.col("striker"))).alias(
            "dismissals"
        ),
    )


def partnerships(b: DataFrame) -> DataFrame:
    """Runs added by each pair of batters between falls of wicket.

    Within an innings, deliveries are ordered by over and ball (NULLs
    first).  A delivery belongs to partnership ``wicket`` = 1 + the number
    of dismissals at strictly earlier positions, so the ball a wicket falls
    on still counts for the partnership it ends.  A player out at a position
    is one dismissal however many rows repeat it, and a batter retired hurt
    is none.  Runs and balls count every row as given.  The pair is the striker
    and non-striker as an unordered pair (``batter_a`` < ``batter_b``); a
    partnership in which the pair changed without a recorded dismissal (a
    retirement, say) yields one row per pair.  ``runs`` includes extras,
    ``balls`` counts legal deliveries.

    Deliveries are first summed per position and pair (a partial
    aggregate, so copied rows collapse before any shuffle), then two
    windows over those rows give the wickets fallen through each position
    and at it, and a last aggregate sums each partnership.  No join is
    needed and the window partitions hold at most one row per position and
    pair of an innings.
    """
    innings = ["match_id", "innings_no"]
    per_position = b.groupBy(
        *innings,
        "over_id",
        "ball_id",
        F.least("striker", "non_striker").alias("batter_a"),
        F.greatest("striker", "non_striker").alias("batter_b"),
    ).agg(
        F.collect_set(F.when(~F.coalesce("retired_hurt", F.lit(False)), F.col("player_out"))).alias("_outs"),
        F.sum(runs_with_extras()).alias("_runs"),
        count_where(is_legal()).alias("_legal"),
    )
    through = (
        Window.partitionBy(*innings)
        .orderBy(F.col("over_id").asc_nulls_first(), F.col("ball_id").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    at_position = Window.partitionBy(*innings, "over_id", "ball_id")
    first_pair = F.row_number().over(at_position.orderBy("batter_a", "batter_b")) == 1
    outs = F.size(F.array_distinct(F.flatten(F.collect_list("_outs").over(at_position))))
    counted = per_position.withColumn("_here", outs).withColumn("_new", F.when(first_pair, F.col("_here")).otherwise(0))
    wicket = (F.sum("_new").over(through) - F.col("_here") + 1).cast("int")
    return (
        counted.withColumn("wicket", wicket)
        .groupBy(*innings, "wicket", "batter_a", "batter_b")
        .agg(F.sum("_runs").alias("runs"), F.sum("_legal").alias("balls"))
    )


def innings_summary(b: DataFrame) -> DataFrame:
    """The header line of a printed scorecard, one row per match innings.

    ``team`` (batting side in key form), ``runs`` including extras,
    ``wickets`` (rows with a ``player_out``), ``legal_balls``, ``overs`` as
    completed overs and balls (``"19.4"``), ``extras`` and ``run_rate`` per
    six legal balls.  Every row counts as given.  Deliveries are first
    summed per innings and raw team text, so the team name is normalised on
    a handful of rows per innings rather than on every delivery.
    """
    per_text = b.groupBy("match_id", "innings_no", "team_batting").agg(
        F.sum(runs_with_extras()).alias("r"),
        F.count("player_out").alias("w"),
        count_where(is_legal()).alias("lb"),
        F.sum("extra_runs").alias("x"),
    )
    per_innings = per_text.groupBy("match_id", "innings_no").agg(
        F.min(team_key("team_batting")).alias("team"),
        F.sum("r").alias("runs"),
        F.sum("w").alias("wickets"),
        F.sum("lb").alias("legal_balls"),
        F.coalesce(F.sum("x"), F.lit(0)).cast("bigint").alias("extras"),
    )
    overs = F.concat(
        F.floor(F.col("legal_balls") / 6).cast("string"), F.lit("."), (F.col("legal_balls") % 6).cast("string")
    )
    return per_innings.select(
        "match_id",
        "innings_no",
        "team",
        "runs",
        "wickets",
        "legal_balls",
        overs.alias("overs"),
        "extras",
        null_safe_ratio(F.col("runs"), F.col("legal_balls"), 6).alias("run_rate"),
    )


def bowler_spells(b: DataFrame, max_gap: int = 2) -> DataFrame:
    """Spells: runs of overs one bowler bowls within an innings.

    Bowlers alternate ends, so a bowler's next over in the same spell comes
    two overs later; a gap of more than ``max_gap`` overs starts a new
    spell.  Per spell: ``spell`` (1-based within the bowler's innings),
    ``first_over``, ``last_over``, ``overs`` (distinct overs bowled),
    ``balls`` (rows), ``legal_balls``, ``runs_conceded`` (runs off the bat
    plus wides and no-balls) and ``wickets`` (true ``bowler_wicket``).
    Rows without an over are left out.

    Deliveries are first aggregated per bowler and over, so the window that
    finds the spells sorts at most one row per over of a bowler's innings.
    """
    conceded = (
        F.coalesce(F.col("runs_scored"), F.lit(0))
        + F.coalesce(F.col("wides"), F.lit(0))
        + F.coalesce(F.col("noballs"), F.lit(0))
    )
    keys = ["match_id", "innings_no", "bowler"]
    per_over = (
        b.filter(F.col("over_id").isNotNull())
        .groupBy(*keys, "over_id")
        .agg(
            F.count(F.lit(1)).alias("_balls"),
            count_where(is_legal()).alias("_legal"),
            F.sum(conceded).alias("_runs"),
            count_where(F.col("bowler_wicket")).alias("_wickets"),
        )
    )
    w = Window.partitionBy(*keys).orderBy("over_id")
    gap = F.col("over_id") - F.lag("over_id").over(w)
    starts = per_over.withColumn("_start", F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0))
    numbered = starts.withColumn(
        "spell",
        F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    return numbered.groupBy(*keys, "spell").agg(
        F.min("over_id").alias("first_over"),
        F.max("over_id").alias("last_over"),
        F.count(F.lit(1)).alias("overs"),
        F.sum("_balls").alias("balls"),
        F.sum("_legal").alias("legal_balls"),
        F.sum("_runs").alias("runs_conceded"),
        F.sum("_wickets").alias("wickets"),
    )


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL
# --------------------------------------------------------------------------

BATTING_SCORECARD_SQL = """
WITH card AS (
  SELECT match_id, innings_no, striker,
         CAST(COALESCE(SUM(runs_scored), 0) AS BIGINT) AS runs,
         CAST(COUNT(*) FILTER (WHERE wides = 0) AS BIGINT) AS balls_faced,
         CAST(COUNT(*) FILTER (WHERE runs_scored = 4) AS BIGINT) AS fours,
         CAST(COUNT(*) FILTER (WHERE runs_scored = 6) AS BIGINT) AS sixes
  FROM ball_by_ball GROUP BY 1, 2, 3
), outs AS (
  SELECT DISTINCT match_id, innings_no, player_out FROM ball_by_ball WHERE player_out IS NOT NULL
)
SELECT c.match_id, c.innings_no, c.striker, c.runs, c.balls_faced, c.fours, c.sixes,
       o.player_out IS NOT NULL AS out,
       CASE WHEN c.balls_faced = 0 THEN NULL ELSE 100.0 * c.runs / c.balls_faced END AS strike_rate
FROM card c LEFT JOIN outs o
  ON c.match_id = o.match_id AND c.innings_no = o.innings_no AND c.striker = o.player_out
"""

BOWLING_SCORECARD_SQL = """
SELECT match_id, innings_no, bowler,
       CAST(COUNT(*) FILTER (WHERE wides = 0 AND noballs = 0) AS BIGINT) AS legal_balls,
       CAST(SUM(COALESCE(runs_scored, 0) + COALESCE(wides, 0) + COALESCE(noballs, 0)) AS BIGINT)
         AS runs_conceded,
       CAST(COUNT(*) FILTER (WHERE bowler_wicket) AS BIGINT) AS wickets,
       CASE WHEN COUNT(*) FILTER (WHERE wides = 0 AND noballs = 0) = 0 THEN NULL
            ELSE 6.0 * SUM(COALESCE(runs_scored, 0) + COALESCE(wides, 0) + COALESCE(noballs, 0))
                 / COUNT(*) FILTER (WHERE wides = 0 AND noballs = 0) END AS economy
FROM ball_by_ball GROUP BY 1, 2, 3
"""

INNINGS_OVER_PROGRESSION_SQL = """
WITH o AS (
  SELECT match_id, innings_no, over_id,
         CAST(SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS BIGINT) AS over_runs,
         COUNT(player_out) AS over_wickets
  FROM ball_by_ball WHERE over_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(SUM(over_runs) OVER w AS BIGINT) AS cumulative_runs,
          CAST(SUM(over_wickets) OVER w AS BIGINT) AS cumulative_wickets
FROM o WINDOW w AS (PARTITION BY match_id, innings_no ORDER BY over_id
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

HIGH_IMPACT_SUMMARY_SQL = """
SELECT match_id,
       CAST(COUNT(*) FILTER (WHERE COALESCE(runs_scored + extra_runs > 6, FALSE)
                                 OR COALESCE(bowler_wicket, FALSE))
            AS BIGINT) AS high_impact_balls,
       CAST(COUNT(*) FILTER (WHERE runs_scored + extra_runs > 6) AS BIGINT) AS big_hits,
       CAST(COUNT(*) FILTER (WHERE bowler_wicket) AS BIGINT) AS wickets
FROM ball_by_ball WHERE wides = 0 AND noballs = 0 GROUP BY 1
"""

BATTER_BOWLER_MATCHUPS_SQL = """
SELECT striker, bowler,
       CAST(COUNT(*) FILTER (WHERE wides = 0) AS BIGINT) AS balls,
       CAST(COALESCE(SUM(runs_scored), 0) AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE bowler_wicket AND player_out = striker) AS BIGINT) AS dismissals
FROM ball_by_ball GROUP BY 1, 2
"""

INNINGS_SUMMARY_SQL = """
WITH i AS (
  SELECT match_id, innings_no,
         MIN(lower(regexp_replace(team_batting, '^\\s+|\\s+$', '', 'g'))) AS team,
         CAST(SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS BIGINT) AS runs,
         COUNT(player_out) AS wickets,
         COUNT(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal_balls,
         CAST(COALESCE(SUM(extra_runs), 0) AS BIGINT) AS extras
  FROM ball_by_ball GROUP BY 1, 2
)
SELECT match_id, innings_no, team, runs, wickets, legal_balls,
       CAST(legal_balls // 6 AS VARCHAR) || '.' || CAST(legal_balls % 6 AS VARCHAR) AS overs,
       extras,
       CASE WHEN legal_balls = 0 THEN NULL ELSE 6.0 * runs / legal_balls END AS run_rate
FROM i
"""

BOWLER_SPELLS_SQL = """
WITH o AS (
  SELECT match_id, innings_no, bowler, over_id, COUNT(*) AS balls,
         COUNT(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal_balls,
         SUM(COALESCE(runs_scored, 0) + COALESCE(wides, 0) + COALESCE(noballs, 0)) AS runs,
         COUNT(*) FILTER (WHERE bowler_wicket) AS wickets
  FROM ball_by_ball WHERE over_id IS NOT NULL GROUP BY 1, 2, 3, 4
), g AS (
  SELECT *, over_id - lag(over_id) OVER (PARTITION BY match_id, innings_no, bowler ORDER BY over_id) AS gap
  FROM o
), s AS (
  SELECT *, CAST(SUM(CASE WHEN gap IS NULL OR gap > 2 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY match_id, innings_no, bowler ORDER BY over_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell
  FROM g
)
SELECT match_id, innings_no, bowler, spell, MIN(over_id) AS first_over, MAX(over_id) AS last_over,
       COUNT(*) AS overs, CAST(SUM(balls) AS BIGINT) AS balls, CAST(SUM(legal_balls) AS BIGINT) AS legal_balls,
       CAST(SUM(runs) AS BIGINT) AS runs_conceded, CAST(SUM(wickets) AS BIGINT) AS wickets
FROM s GROUP BY 1, 2, 3, 4
"""
