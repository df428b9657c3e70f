"""The analysis job's reports and their variants.

Each report takes the raw tables and applies the cleaning it needs (legal
deliveries, clean names); both steps are idempotent, so enriched tables work
as input too.

Scale: the delivery table is by far the largest, and every player report
joins it to the appearance table, which grows with it.  Instead of joining
every delivery, the reports first aggregate deliveries per match and player
(a partial aggregate runs in each task before the shuffle) and join those
per-match totals.  Sums over joined rows stay exact: a repeated dimension
row multiplies a per-match total exactly as it would multiply each of its
deliveries, and means are carried as (sum, count) pairs.  The join then
reuses the aggregate's hash partitioning on ``(match_id, player_id)``, so
the fact side is shuffled once.

The ``*_SQL`` constants state what each report returns as DuckDB SQL over
the raw tables registered under their own names; the tests compare the
DataFrame results with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import clean_name, count_where, null_safe_ratio
from crease.operators.enrich import (
    label_toss_outcome,
    legal_deliveries,
    matches_with_toss,
    overs_between,
    powerplay_deliveries,
    running_total_runs,
    team1_toss_wins,
    winning_appearances,
)
from crease.operators.aggregates import innings_runs as _innings_runs
from crease.operators.aggregates import toss_conversions
from crease.operators.ranking import most_economical_bowlers as _most_economical
from crease.operators.ranking import top_scorers_in_wins as _top_scorers

# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------


def player_match_totals(b: DataFrame, role: str, *extra_keys: str) -> DataFrame:
    """Per ``match_id`` and the player in ``role`` (striker or bowler) totals.

    Columns: ``runs`` (sum, NULL if all NULL), ``scored`` (non-NULL runs),
    ``balls`` (rows), ``wicket_flags`` (non-NULL ``bowler_wicket``) and
    ``wickets`` (true ``bowler_wicket``).
    """
    return b.groupBy("match_id", F.col(role).alias("player_id"), *extra_keys).agg(
        F.sum("runs_scored").alias("runs"),
        F.count("runs_scored").alias("scored"),
        F.count(F.lit(1)).alias("balls"),
        F.count("bowler_wicket").alias("wicket_flags"),
        count_where(F.col("bowler_wicket")).alias("wickets"),
    )


def clean_player_names(p: DataFrame) -> DataFrame:
    """``player_id`` and the clean ``player_name`` of every players row."""
    return p.select("player_id", clean_name("player_name").alias("player_name"))


def _mean(total: str, count: str) -> Column:
    return null_safe_ratio(F.sum(total), F.sum(count))


# --------------------------------------------------------------------------
# Season batting leaders
# --------------------------------------------------------------------------


def season_batting_leaders(
    b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame, by_id: bool = False
) -> DataFrame:
    """Runs off the bat per clean player name and season, every player.

    Legal deliveries join matches on ``match_id``, appearances on
    ``match_id`` and ``striker = player_id``, and players on ``player_id``.
    Names that clean alike merge; ``by_id=True`` also groups by
    ``player_id`` so they stay apart.  Sorted by season, then runs
    descending.
    """
    keys = (["player_id"] if by_id else []) + ["player_name", "season_year"]
    return season_totals(b, m, pm, p, keys).orderBy(
        F.col("season_year").asc(), F.col("total_runs").desc(), *[F.col(k).asc() for k in keys]
    )


def season_totals(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of :func:`season_batting_leaders` in no order.

    Runs are summed per player and season before ``players`` is joined, so a
    player who turns up everywhere is a few rows there.
    """
    bat = player_match_totals(legal_deliveries(b), "striker").select("match_id", "player_id", "runs")
    seasons = pm.select("match_id", "player_id").join(m.select("match_id", "season_year"), "match_id")
    per_player = bat.join(seasons, ["match_id", "player_id"]).groupBy("player_id", "season_year").agg(F.sum("runs").alias("runs"))
    return per_player.join(clean_player_names(p), "player_id").groupBy(*keys).agg(F.sum("runs").alias("total_runs"))


def season_batting_leaders_by_player(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """Season run totals per player id and clean name, so namesakes stay apart."""
    return season_batting_leaders(b, m, pm, p, by_id=True)


def season_top_batsmen(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest run scorers of each season by clean name.

    Ranks are 1-based without gaps or repeats: totals descending (NULL
    last), ties by name (NULL first).  The window partition is a season's
    distinct names, bounded by the number of players, not deliveries.
    """
    leaders = season_totals(b, m, pm, p, ["player_name", "season_year"])
    w = Window.partitionBy("season_year").orderBy(
        F.col("total_runs").desc_nulls_last(), F.col("player_name").asc_nulls_first()
    )
    return (
        leaders.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("season_year", "rank", "player_name", "total_runs")
    )


# --------------------------------------------------------------------------
# Bowling economy
# --------------------------------------------------------------------------


def bowling_economy(
    b: DataFrame,
    pm: DataFrame,
    p: DataFrame,
    first_over: int | None = None,
    last_over: int = 6,
    balls_over: int = 120,
    true_wickets: bool = False,
) -> DataFrame:
    """Runs per legal ball and wicket count per clean bowler name in an over range.

    ``total_wickets`` counts non-NULL ``bowler_wicket`` flags (false ones
    too) unless ``true_wickets``.  Keeps names with more than ``balls_over``
    joined rows.  Sorted by economy ascending, then wickets descending.
    """
    legal = legal_deliveries(b)
    phase = powerplay_deliveries(legal, last_over) if first_over is None else overs_between(
        legal, first_over, last_over
    )
    bowl = player_match_totals(phase, "bowler")
    joined = bowl.join(pm.select("match_id", "player_id"), ["match_id", "player_id"]).join(
        clean_player_names(p), "player_id"
    )
    wickets = "wickets" if true_wickets else "wicket_flags"
    return (
        joined.groupBy("player_name")
        .agg(
            _mean("runs", "scored").alias("avg_runs_per_ball"),
            F.sum(wickets).alias("total_wickets"),
            F.sum("balls").alias("_balls"),
        )
        .filter(F.col("_balls") > balls_over)
        .drop("_balls")
        .orderBy(
            F.col("avg_runs_per_ball").asc(),
            F.col("total_wickets").desc(),
            F.col("player_name").asc(),
        )
    )


def powerplay_economy(
    b: DataFrame,
    pm: DataFrame,
    p: DataFrame,
    last_over: int = 6,
    balls_over: int = 120,
    true_wickets: bool = False,
) -> DataFrame:
    """Bowling economy in overs 1 to ``last_over`` (the powerplay)."""
    return bowling_economy(b, pm, p, None, last_over, balls_over, true_wickets)


def powerplay_economy_true_wickets(b: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """Powerplay economy counting only wickets the bowler actually took."""
    return powerplay_economy(b, pm, p, true_wickets=True)


def death_overs_economy(b: DataFrame, pm: DataFrame, p: DataFrame, balls_over: int = 120) -> DataFrame:
    """The powerplay measure for the death overs, 16 to 20."""
    return bowling_economy(b, pm, p, 16, 20, balls_over)


def powerplay_economy_top5(b: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """First five rows of the powerplay economy report, in report order."""
    return (
        powerplay_economy(b, pm, p)
        .orderBy(
            F.col("avg_runs_per_ball").asc_nulls_first(),
            F.col("total_wickets").desc_nulls_last(),
            F.col("player_name").asc(),
        )
        .limit(5)
    )


def most_economical_bowlers(b: DataFrame, pm: DataFrame, p: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` powerplay economy rows with the lowest runs per ball."""
    return _most_economical(powerplay_economy(b, pm, p), k)


# --------------------------------------------------------------------------
# Toss reports
# --------------------------------------------------------------------------


def toss_outcomes(m: DataFrame) -> DataFrame:
    """Each match with a toss decision, labelled Won/Lost, sorted by match id."""
    return label_toss_outcome(matches_with_toss(m)).orderBy("match_id")


def toss_outcomes_first5(m: DataFrame) -> DataFrame:
    """The five toss outcomes with the smallest match ids."""
    return label_toss_outcome(matches_with_toss(m)).orderBy("match_id").limit(5)


def team_toss_performance(m: DataFrame) -> DataFrame:
    """Per team listed first: tosses won as team1, and matches then won.

    Tosses won as team2 are ignored.  Sorted by wins descending.
    """
    return toss_conversions(team1_toss_wins(m)).orderBy(
        F.col("wins_after_toss").desc(), F.col("team1").asc()
    )


def toss_performance_either_side(m: DataFrame) -> DataFrame:
    """Per toss winner, whichever side it was listed on: tosses and wins."""
    return m.groupBy("toss_winner").agg(
        F.count(F.lit(1)).alias("matches_played"),
        count_where(F.col("toss_winner") == F.col("match_winner")).alias("wins_after_toss"),
    )


# --------------------------------------------------------------------------
# Batting in wins
# --------------------------------------------------------------------------


def batting_in_wins(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """Mean runs per ball and balls counted per clean name, in matches won.

    Appearances are first reduced to winning ones (``player_team`` equal
    to ``match_winner``), then joined to per-match batting totals.
    ``innings_played`` counts balls, not innings.  Sorted by mean
    descending.
    """
    bat = player_match_totals(legal_deliveries(b), "striker")
    joined = bat.join(winning_appearances(pm, m), ["match_id", "player_id"]).join(
        clean_player_names(p), "player_id"
    )
    return (
        joined.groupBy("player_name")
        .agg(
            _mean("runs", "scored").alias("avg_runs_in_wins"),
            F.sum("balls").alias("innings_played"),
        )
        .orderBy(F.col("avg_runs_in_wins").desc(), F.col("player_name").asc())
    )


def batting_in_wins_per_innings(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """Mean runs per innings in won matches per clean name, counting innings.

    Runs are first summed per player, name, match and innings (NULL if all
    NULL); ``innings_played`` counts those innings and the mean skips NULL
    sums.
    """
    bat = player_match_totals(legal_deliveries(b), "striker", "innings_no")
    joined = bat.join(winning_appearances(pm, m), ["match_id", "player_id"]).join(
        clean_player_names(p), "player_id"
    )
    per_innings = joined.groupBy("player_id", "player_name", "match_id", "innings_no").agg(
        F.sum("runs").alias("innings_runs")
    )
    return per_innings.groupBy("player_name").agg(
        F.avg("innings_runs").alias("avg_runs_in_wins"),
        F.count(F.lit(1)).alias("innings_played"),
    )


def batting_in_wins_top5(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """First five rows of batting in wins: mean descending, then name."""
    return (
        batting_in_wins(b, m, pm, p)
        .orderBy(F.col("avg_runs_in_wins").desc_nulls_last(), F.col("player_name").asc_nulls_first())
        .limit(5)
    )


def top_scorers_in_wins(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` batting-in-wins rows with the highest mean (no minimum balls)."""
    return _top_scorers(batting_in_wins(b, m, pm, p), k)


# --------------------------------------------------------------------------
# Venue scoring
# --------------------------------------------------------------------------


def match_run_totals(b: DataFrame, m: DataFrame) -> DataFrame:
    """Runs off the bat per match and venue over legal deliveries.

    Deliveries are summed per match before the join, so only one row per
    match reaches the shuffle join with the match table.  A repeated match
    row doubles the total; two venue spellings give two rows.
    """
    per_match = legal_deliveries(b).groupBy("match_id").agg(F.sum("runs_scored").alias("runs"))
    return (
        per_match.join(m.select("match_id", "venue_name"), "match_id")
        .groupBy("match_id", "venue_name")
        .agg(F.sum("runs").alias("total_runs"))
    )


def venue_scoring(b: DataFrame, m: DataFrame) -> DataFrame:
    """Average and highest match total per venue as stored, sorted by average."""
    return (
        match_run_totals(b, m)
        .groupBy("venue_name")
        .agg(F.avg("total_runs").alias("average_score"), F.max("total_runs").alias("highest_score"))
        .orderBy(F.col("average_score").desc(), F.col("venue_name").asc())
    )


# --------------------------------------------------------------------------
# Innings
# --------------------------------------------------------------------------


def innings_runs(b: DataFrame) -> DataFrame:
    """Total and mean runs off the bat per match innings, legal deliveries."""
    return _innings_runs(b, legal_only=True)


def innings_runs_all_deliveries(b: DataFrame) -> DataFrame:
    """Total and mean runs off the bat per match innings, every delivery."""
    return _innings_runs(b, legal_only=False)


def running_totals_per_ball(b: DataFrame) -> DataFrame:
    """Running total of each legal delivery through the delivery itself."""
    return running_total_runs(legal_deliveries(b), per_ball=True).select(
        "match_id", "innings_no", "over_id", "ball_id", "runs_scored", "running_total_runs"
    )


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables
# --------------------------------------------------------------------------

_LEGAL = "(SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)"
_CLEAN = "lower(regexp_replace(p.player_name, '[^a-zA-Z0-9]', '', 'g'))"

SEASON_BATTING_LEADERS_SQL = f"""
SELECT {_CLEAN} AS player_name, m.season_year, CAST(SUM(b.runs_scored) AS BIGINT) AS total_runs
FROM {_LEGAL} b
JOIN matches m ON b.match_id = m.match_id
JOIN player_match pm ON b.match_id = pm.match_id AND b.striker = pm.player_id
JOIN players p ON pm.player_id = p.player_id
GROUP BY 1, 2
"""

SEASON_BATTING_LEADERS_BY_PLAYER_SQL = f"""
SELECT p.player_id, {_CLEAN} AS player_name, m.season_year,
       CAST(SUM(b.runs_scored) AS BIGINT) AS total_runs
FROM {_LEGAL} b
JOIN matches m ON b.match_id = m.match_id
JOIN player_match pm ON b.match_id = pm.match_id AND b.striker = pm.player_id
JOIN players p ON pm.player_id = p.player_id
GROUP BY 1, 2, 3
"""

SEASON_TOP_BATSMEN_SQL = f"""
SELECT season_year, CAST(rank AS INTEGER) AS rank, player_name, total_runs FROM (
  SELECT *, row_number() OVER (PARTITION BY season_year
                               ORDER BY total_runs DESC NULLS LAST, player_name ASC NULLS FIRST) AS rank
  FROM ({SEASON_BATTING_LEADERS_SQL})
) WHERE rank <= 10
"""


def _economy_sql(over_filter: str, wickets: str) -> str:
    return f"""
SELECT {_CLEAN} AS player_name, AVG(b.runs_scored) AS avg_runs_per_ball,
       CAST({wickets} AS BIGINT) AS total_wickets
FROM {_LEGAL} b
JOIN player_match pm ON b.match_id = pm.match_id AND b.bowler = pm.player_id
JOIN players p ON pm.player_id = p.player_id
WHERE {over_filter}
GROUP BY 1
HAVING COUNT(*) > 120
"""


POWERPLAY_ECONOMY_SQL = _economy_sql("b.over_id <= 6", "COUNT(b.bowler_wicket)")
POWERPLAY_ECONOMY_TRUE_WICKETS_SQL = _economy_sql("b.over_id <= 6", "COUNT(*) FILTER (WHERE b.bowler_wicket)")
DEATH_OVERS_ECONOMY_SQL = _economy_sql("b.over_id BETWEEN 16 AND 20", "COUNT(b.bowler_wicket)")

POWERPLAY_ECONOMY_TOP5_SQL = f"""
SELECT * FROM ({POWERPLAY_ECONOMY_SQL})
ORDER BY avg_runs_per_ball ASC NULLS FIRST, total_wickets DESC NULLS LAST, player_name ASC
LIMIT 5
"""

MOST_ECONOMICAL_BOWLERS_SQL = f"""
SELECT * FROM ({POWERPLAY_ECONOMY_SQL})
ORDER BY avg_runs_per_ball ASC NULLS LAST, total_wickets DESC NULLS LAST, player_name ASC NULLS FIRST
LIMIT 10
"""

TOSS_OUTCOMES_SQL = """
SELECT match_id, toss_winner, toss_name, match_winner,
       CASE WHEN toss_winner = match_winner THEN 'Won' ELSE 'Lost' END AS match_outcome
FROM matches WHERE toss_name IS NOT NULL
"""

TOSS_OUTCOMES_FIRST5_SQL = f"SELECT * FROM ({TOSS_OUTCOMES_SQL}) ORDER BY match_id LIMIT 5"

TOSS_OUTCOME_COUNTS_SQL = f"""
SELECT toss_winner, match_outcome, COUNT(*) AS matches FROM ({TOSS_OUTCOMES_SQL}) GROUP BY 1, 2
"""

TEAM_TOSS_PERFORMANCE_SQL = """
SELECT team1, COUNT(*) AS matches_played,
       CAST(COUNT(*) FILTER (WHERE toss_winner = match_winner) AS BIGINT) AS wins_after_toss
FROM matches WHERE toss_winner = team1 GROUP BY team1
"""

TOSS_PERFORMANCE_EITHER_SIDE_SQL = """
SELECT toss_winner, COUNT(*) AS matches_played,
       CAST(COUNT(*) FILTER (WHERE toss_winner = match_winner) AS BIGINT) AS wins_after_toss
FROM matches GROUP BY toss_winner
"""

_WINS_JOIN = f"""
FROM {_LEGAL} b
JOIN player_match pm ON b.match_id = pm.match_id AND b.striker = pm.player_id
JOIN players p ON pm.player_id = p.player_id
JOIN matches m ON pm.match_id = m.match_id
WHERE m.match_winner = pm.player_team
"""

BATTING_IN_WINS_SQL = f"""
SELECT {_CLEAN} AS player_name, AVG(b.runs_scored) AS avg_runs_in_wins, COUNT(*) AS innings_played
{_WINS_JOIN}
GROUP BY 1
"""

BATTING_IN_WINS_PER_INNINGS_SQL = f"""
SELECT player_name, AVG(innings_runs) AS avg_runs_in_wins, COUNT(*) AS innings_played FROM (
  SELECT pm.player_id, {_CLEAN} AS player_name, b.match_id, b.innings_no,
         SUM(b.runs_scored) AS innings_runs
  {_WINS_JOIN}
  GROUP BY 1, 2, 3, 4
) GROUP BY player_name
"""

BATTING_IN_WINS_TOP5_SQL = f"""
SELECT * FROM ({BATTING_IN_WINS_SQL})
ORDER BY avg_runs_in_wins DESC NULLS LAST, player_name ASC NULLS FIRST LIMIT 5
"""

TOP_SCORERS_IN_WINS_SQL = f"""
SELECT * FROM ({BATTING_IN_WINS_SQL})
ORDER BY avg_runs_in_wins DESC NULLS LAST, player_name ASC NULLS FIRST LIMIT 10
"""

MATCH_RUN_TOTALS_SQL = f"""
SELECT b.match_id, m.venue_name, CAST(SUM(b.runs_scored) AS BIGINT) AS total_runs
FROM {_LEGAL} b JOIN matches m ON b.match_id = m.match_id
GROUP BY 1, 2
"""

VENUE_SCORING_SQL = f"""
SELECT venue_name, AVG(total_runs) AS average_score, MAX(total_runs) AS highest_score
FROM ({MATCH_RUN_TOTALS_SQL}) GROUP BY venue_name
"""

INNINGS_RUNS_SQL = f"""
SELECT match_id, innings_no, CAST(SUM(runs_scored) AS BIGINT) AS total_runs,
       AVG(runs_scored) AS average_runs
FROM {_LEGAL} GROUP BY 1, 2
"""

INNINGS_RUNS_ALL_DELIVERIES_SQL = """
SELECT match_id, innings_no, CAST(SUM(runs_scored) AS BIGINT) AS total_runs,
       AVG(runs_scored) AS average_runs
FROM ball_by_ball GROUP BY 1, 2
"""

RUNNING_TOTALS_PER_BALL_SQL = f"""
SELECT match_id, innings_no, over_id, ball_id, runs_scored,
       CAST(SUM(runs_scored) OVER (PARTITION BY match_id, innings_no
            ORDER BY over_id ASC NULLS FIRST, ball_id ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_runs
FROM {_LEGAL}
"""
