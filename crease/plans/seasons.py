"""Season-level reports over deliveries joined to matches.

Every report here joins deliveries to the match table on ``match_id`` only
to learn the season.  The match table grows with the data, so it is not
broadcast blindly; instead deliveries are first aggregated per match and
report key (a partial aggregate in each task, then one row per match and
key), and only those rows are joined.  A repeated match row still
multiplies its match's totals, exactly as an inner join of every delivery
would.  Team names are normalised after that first aggregation, on far
fewer rows than the delivery table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import count_where, is_legal, null_safe_ratio, runs_with_extras, team_key
from crease.operators.enrich import legal_deliveries

OVERS = list(range(1, 21))


def _per_match(b: DataFrame, keys: list, aggs: dict) -> DataFrame:
    return b.groupBy("match_id", *keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def _with_season(per_match: DataFrame, m: DataFrame) -> DataFrame:
    return per_match.join(m.select("match_id", "season_year"), "match_id")


def season_bowling_leaders(b: DataFrame, m: DataFrame) -> DataFrame:
    """Wickets and legal balls per bowler and season, by season then wickets."""
    per_match = _per_match(
        b,
        ["bowler"],
        {"w": count_where(F.col("bowler_wicket")), "lb": count_where(is_legal())},
    )
    return (
        _with_season(per_match, m)
        .groupBy("season_year", "bowler")
        .agg(F.sum("w").alias("wickets"), F.sum("lb").alias("legal_balls"))
        .orderBy(F.col("season_year").asc(), F.col("wickets").desc(), F.col("bowler").asc())
    )


def phase_run_rates(b: DataFrame, m: DataFrame) -> DataFrame:
    """Runs per six legal balls per season in powerplay, middle and death overs.

    Innings 1 and 2 only; overs outside 1-20 are left out.
    """
    phase = (
        F.when(F.col("over_id").between(1, 6), F.lit("powerplay"))
        .when(F.col("over_id").between(7, 15), F.lit("middle"))
        .when(F.col("over_id").between(16, 20), F.lit("death"))
    )
    rows = b.filter(F.col("innings_no").isin(1, 2) & F.col("over_id").isNotNull()).withColumn(
        "phase", phase
    ).filter(F.col("phase").isNotNull())
    per_match = _per_match(
        rows, ["phase"], {"r": F.sum(runs_with_extras()), "lb": count_where(is_legal())}
    )
    return (
        _with_season(per_match, m)
        .groupBy("season_year", "phase")
        .agg(F.sum("r").alias("runs"), F.sum("lb").alias("legal_balls"))
        .withColumn("run_rate", null_safe_ratio(F.col("runs"), F.col("legal_balls"), 6))
    )


def dismissal_type_counts(b: DataFrame, m: DataFrame) -> DataFrame:
    """Dismissals per season and kind (``out_type`` trimmed and lower-cased)."""
    per_match = _per_match(b, ["out_type"], {"n": F.count(F.lit(1))}).withColumn(
        "kind", F.lower(F.trim(F.col("out_type")))
    )
    return (
        _with_season(per_match.filter(F.col("kind").isNotNull() & (F.col("kind") != "not applicable")), m)
        .groupBy("season_year", "kind")
        .agg(F.sum("n").alias("dismissals"))
    )


def extras_conceded_by_team(b: DataFrame, m: DataFrame) -> DataFrame:
    """Extras conceded per bowling team and season, by kind (0 when none)."""
    parts = ["wides", "noballs", "byes", "legbyes", "penalty"]
    per_match = _per_match(
        b, ["team_bowling"], {**{c: F.sum(c) for c in parts}, "extras": F.sum("extra_runs")}
    )
    return (
        _with_season(per_match, m)
        .groupBy("season_year", team_key("team_bowling").alias("team"))
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in parts + ["extras"]])
    )


def boundary_counts(b: DataFrame, m: DataFrame) -> DataFrame:
    """Fours and sixes per batter and season (no-balls included)."""
    per_match = _per_match(
        b,
        ["striker"],
        {"f": count_where(F.col("runs_scored") == 4), "s": count_where(F.col("runs_scored") == 6)},
    )
    return (
        _with_season(per_match, m)
        .groupBy("season_year", "striker")
        .agg(F.sum("f").alias("fours"), F.sum("s").alias("sixes"))
    )


def runs_pivot_by_over(b: DataFrame, m: DataFrame) -> DataFrame:
    """Runs per batting team and season, one column per over 1 to 20.

    The pivot over the twenty known overs is done as twenty conditional
    sums in the per-match aggregate, so each match contributes one row per
    batting team (not one per over) to the join with the match table.
    Every season and team with a joined row gets a line; rows of other or
    NULL overs add nothing, and an over without rows is 0.
    """
    r = runs_with_extras()
    per_match = _per_match(
        b,
        ["team_batting"],
        {f"_o{o}": F.sum(F.when(F.col("over_id") == o, r)) for o in OVERS},
    )
    return (
        _with_season(per_match, m)
        .groupBy("season_year", team_key("team_batting").alias("team"))
        .agg(*[F.coalesce(F.sum(f"_o{o}"), F.lit(0)).cast("bigint").alias(f"over_{o}") for o in OVERS])
    )


def season_team_runs_rollup(b: DataFrame, m: DataFrame) -> DataFrame:
    """Runs by season and batting team with season subtotals and a grand total.

    ``level`` is 'team', 'season' or 'all'.  A ROLLUP computes the team
    season and grand-total levels in one aggregation (``grouping_id`` tells
    them apart even if a key were NULL).  A rollup of no rows has no grand
    total, so an 'all' row without runs is added to it.
    """
    per_match = _per_match(b, ["team_batting"], {"r": F.sum(runs_with_extras())})
    joined = _with_season(per_match, m).withColumn("team", team_key("team_batting"))
    rolled = joined.rollup("season_year", "team").agg(
        F.sum("r").alias("runs"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "team").when(F.col("_gid") == 3, "all").otherwise("season")
    rows = rolled.select(level.alias("level"), "season_year", "team", "runs")
    total = b.sparkSession.createDataFrame([("all", None, None, None)], rows.schema)
    return rows.unionByName(total).groupBy("level", "season_year", "team").agg(F.sum("runs").alias("runs"))


def veteran_batting_comparison(b: DataFrame, pm: DataFrame, min_age: int = 35) -> DataFrame:
    """Runs per ball faced by veterans against other batters."""
    per_match = (
        legal_deliveries(b)
        .groupBy("match_id", F.col("striker").alias("player_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("runs_scored").alias("r"))
    )
    status = F.when(F.col("age_as_on_match") >= min_age, F.lit("Veteran")).otherwise(
        F.lit("Non-Veteran")
    )
    apps = pm.select("match_id", "player_id", status.alias("veteran_status"))
    return (
        per_match.join(apps, ["match_id", "player_id"])
        .groupBy("veteran_status")
        .agg(F.sum("n").alias("balls"), F.sum("r").alias("runs"))
        .withColumn("runs_per_ball", null_safe_ratio(F.col("runs"), F.col("balls")))
    )


def batting_hand_comparison(b: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """Runs per ball faced by left- and right-handed batters.

    The style is classified as player enrichment does: case-sensitive
    'left' in the batting hand, NULL read as 'unknown'.
    """
    from crease.functions import batting_style

    per_match = (
        legal_deliveries(b)
        .groupBy("match_id", F.col("striker").alias("player_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("runs_scored").alias("r"))
    )
    styles = p.select(
        "player_id",
        batting_style(F.coalesce(F.col("batting_hand"), F.lit("unknown"))).alias("batting_style"),
    )
    return (
        per_match.join(pm.select("match_id", "player_id"), ["match_id", "player_id"])
        .join(styles, "player_id")
        .groupBy("batting_style")
        .agg(F.sum("n").alias("balls"), F.sum("r").alias("runs"))
        .withColumn("runs_per_ball", null_safe_ratio(F.col("runs"), F.col("balls")))
    )


def player_career_span(pm: DataFrame) -> DataFrame:
    """Per player id: first and last season, seasons, matches and teams.

    Appearances are reduced to distinct (player, season, match, team)
    first, so repeated rows make no difference and a busy player's
    appearances are combined in each task before the shuffle.
    """
    slim = pm.select(
        "player_id", "season_year", "match_id", team_key("player_team").alias("team")
    ).distinct()
    return slim.groupBy("player_id").agg(
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.countDistinct("season_year").alias("seasons"),
        F.countDistinct("match_id").alias("matches"),
        F.countDistinct("team").alias("teams"),
    )


def years_since_first_season(pm: DataFrame, as_of=None) -> DataFrame:
    """Per appearance: the as-of year minus the player's first season."""
    from crease.operators.enrich import years_since_season

    return years_since_season(pm, as_of, from_debut=True).select(
        "player_match_sk", "match_id", "player_id", "season_year", "years_since_debut"
    )


def batting_averages(b: DataFrame, m: DataFrame) -> DataFrame:
    """Season batting figures per batter: runs, balls, innings, outs, average, strike rate.

    ``innings`` counts the match innings in which the batter faced a row;
    ``dismissals`` counts rows with the batter as ``player_out`` (a
    non-striker run out included); ``average`` = runs / dismissals and
    ``strike_rate`` = 100 * runs / balls faced, NULL when the divisor is 0.
    Only batters who faced a row get a line.  Both sides are aggregated per
    match before the season join.
    """
    per_innings = b.groupBy("match_id", "innings_no", F.col("striker").alias("player")).agg(
        F.sum("runs_scored").alias("r"), count_where(F.col("wides") == 0).alias("bf")
    )
    per_match = per_innings.groupBy("match_id", "player").agg(
        F.sum("r").alias("r"), F.sum("bf").alias("bf"), F.count(F.lit(1)).alias("inn")
    )
    batting = (
        _with_season(per_match, m)
        .groupBy("season_year", "player")
        .agg(
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("runs"),
            F.sum("bf").alias("balls_faced"),
            F.sum("inn").alias("innings"),
        )
    )
    outs_per_match = (
        b.filter(F.col("player_out").isNotNull())
        .groupBy("match_id", F.col("player_out").alias("player"))
        .agg(F.count(F.lit(1)).alias("o"))
    )
    outs = _with_season(outs_per_match, m).groupBy("season_year", "player").agg(F.sum("o").alias("outs"))
    return batting.join(outs, ["season_year", "player"], "left").select(
        "season_year",
        F.col("player").alias("striker"),
        "runs",
        "balls_faced",
        "innings",
        F.coalesce(F.col("outs"), F.lit(0)).alias("dismissals"),
        F.try_divide(F.col("runs").cast("double"), F.col("outs").cast("double")).alias("average"),
        null_safe_ratio(F.col("runs"), F.col("balls_faced"), 100).alias("strike_rate"),
    )


def bowling_averages(b: DataFrame, m: DataFrame) -> DataFrame:
    """Season bowling figures per bowler: balls, runs, wickets, average, economy, strike rate.

    ``runs_conceded`` is runs off the bat plus wides and no-balls (NULL
    parts as 0); ``wickets`` counts true ``bowler_wicket``; ``average`` =
    runs / wickets, ``economy`` = 6 * runs / legal balls and
    ``strike_rate`` = legal balls / wickets, NULL when the divisor is 0.
    """
    conceded = (
        F.coalesce(F.col("runs_scored"), F.lit(0))
        + F.coalesce(F.col("wides"), F.lit(0))
        + F.coalesce(F.col("noballs"), F.lit(0))
    )
    per_match = _per_match(
        b,
        ["bowler"],
        {"lb": count_where(is_legal()), "rc": F.sum(conceded), "w": count_where(F.col("bowler_wicket"))},
    )
    totals = (
        _with_season(per_match, m)
        .groupBy("season_year", "bowler")
        .agg(F.sum("lb").alias("legal_balls"), F.sum("rc").alias("runs_conceded"), F.sum("w").alias("wickets"))
    )
    return totals.select(
        "season_year",
        "bowler",
        "legal_balls",
        "runs_conceded",
        "wickets",
        null_safe_ratio(F.col("runs_conceded"), F.col("wickets")).alias("average"),
        null_safe_ratio(F.col("runs_conceded"), F.col("legal_balls"), 6).alias("economy"),
        null_safe_ratio(F.col("legal_balls"), F.col("wickets")).alias("strike_rate"),
    )


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL
# --------------------------------------------------------------------------

_TEAM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def team_sql(column: str) -> str:
    """DuckDB form of the team-name key: outer white space trimmed, lower-cased."""
    return _TEAM.format(c=column)


_BM = "ball_by_ball b JOIN matches m ON b.match_id = m.match_id"

SEASON_BOWLING_LEADERS_SQL = f"""
SELECT m.season_year, b.bowler, CAST(COUNT(*) FILTER (WHERE b.bowler_wicket) AS BIGINT) AS wickets,
       CAST(COUNT(*) FILTER (WHERE b.wides = 0 AND b.noballs = 0) AS BIGINT) AS legal_balls
FROM {_BM} GROUP BY 1, 2
"""

PHASE_RUN_RATES_SQL = f"""
SELECT season_year, phase, runs, legal_balls,
       CASE WHEN legal_balls = 0 THEN NULL ELSE 6.0 * runs / legal_balls END AS run_rate
FROM (
  SELECT m.season_year,
         CASE WHEN b.over_id BETWEEN 1 AND 6 THEN 'powerplay'
              WHEN b.over_id BETWEEN 7 AND 15 THEN 'middle'
              WHEN b.over_id BETWEEN 16 AND 20 THEN 'death' END AS phase,
         CAST(SUM(COALESCE(b.runs_scored, 0) + COALESCE(b.extra_runs, 0)) AS BIGINT) AS runs,
         CAST(COUNT(*) FILTER (WHERE b.wides = 0 AND b.noballs = 0) AS BIGINT) AS legal_balls
  FROM {_BM} WHERE b.innings_no IN (1, 2) AND b.over_id IS NOT NULL
  GROUP BY 1, 2
) WHERE phase IS NOT NULL
"""

DISMISSAL_TYPE_COUNTS_SQL = f"""
SELECT m.season_year, lower(trim(b.out_type)) AS kind, COUNT(*) AS dismissals
FROM {_BM}
WHERE lower(trim(b.out_type)) IS NOT NULL AND lower(trim(b.out_type)) <> 'not applicable'
GROUP BY 1, 2
"""

EXTRAS_CONCEDED_BY_TEAM_SQL = f"""
SELECT m.season_year, {team_sql('b.team_bowling')} AS team,
       CAST(COALESCE(SUM(b.wides), 0) AS BIGINT) AS wides,
       CAST(COALESCE(SUM(b.noballs), 0) AS BIGINT) AS noballs,
       CAST(COALESCE(SUM(b.byes), 0) AS BIGINT) AS byes,
       CAST(COALESCE(SUM(b.legbyes), 0) AS BIGINT) AS legbyes,
       CAST(COALESCE(SUM(b.penalty), 0) AS BIGINT) AS penalty,
       CAST(COALESCE(SUM(b.extra_runs), 0) AS BIGINT) AS extras
FROM {_BM} GROUP BY 1, 2
"""

BOUNDARY_COUNTS_SQL = f"""
SELECT m.season_year, b.striker, CAST(COUNT(*) FILTER (WHERE b.runs_scored = 4) AS BIGINT) AS fours,
       CAST(COUNT(*) FILTER (WHERE b.runs_scored = 6) AS BIGINT) AS sixes
FROM {_BM} GROUP BY 1, 2
"""

RUNS_PIVOT_BY_OVER_SQL = (
    f"SELECT m.season_year, {team_sql('b.team_batting')} AS team, "
    + ", ".join(
        f"CAST(COALESCE(SUM(CASE WHEN b.over_id = {o} THEN COALESCE(b.runs_scored, 0) "
        f"+ COALESCE(b.extra_runs, 0) END), 0) AS BIGINT) AS over_{o}"
        for o in OVERS
    )
    + f" FROM {_BM} GROUP BY 1, 2"
)

SEASON_TEAM_RUNS_ROLLUP_SQL = f"""
WITH t AS (
  SELECT m.season_year, {team_sql('b.team_batting')} AS team,
         COALESCE(b.runs_scored, 0) + COALESCE(b.extra_runs, 0) AS r
  FROM {_BM}
)
SELECT 'team' AS level, season_year, team, CAST(SUM(r) AS BIGINT) AS runs FROM t GROUP BY 2, 3
UNION ALL
SELECT 'season', season_year, NULL, CAST(SUM(r) AS BIGINT) FROM t GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(r) AS BIGINT) FROM t
"""

VETERAN_BATTING_COMPARISON_SQL = """
SELECT veteran_status, COUNT(*) AS balls, CAST(SUM(runs_scored) AS BIGINT) AS runs,
       SUM(runs_scored) / COUNT(*) AS runs_per_ball
FROM (
  SELECT b.runs_scored,
         CASE WHEN pm.age_as_on_match >= 35 THEN 'Veteran' ELSE 'Non-Veteran' END AS veteran_status
  FROM ball_by_ball b JOIN player_match pm ON b.match_id = pm.match_id AND b.striker = pm.player_id
  WHERE b.wides = 0 AND b.noballs = 0
) GROUP BY 1
"""

BATTING_HAND_COMPARISON_SQL = """
SELECT batting_style, COUNT(*) AS balls, CAST(SUM(runs_scored) AS BIGINT) AS runs,
       SUM(runs_scored) / COUNT(*) AS runs_per_ball
FROM (
  SELECT b.runs_scored,
         CASE WHEN contains(COALESCE(p.batting_hand, 'unknown'), 'left') THEN 'Left-Handed'
              ELSE 'Right-Handed' END AS batting_style
  FROM ball_by_ball b JOIN player_match pm ON b.match_id = pm.match_id AND b.striker = pm.player_id
  JOIN players p ON pm.player_id = p.player_id
  WHERE b.wides = 0 AND b.noballs = 0
) GROUP BY 1
"""

PLAYER_CAREER_SPAN_SQL = f"""
SELECT player_id, MIN(season_year) AS first_season, MAX(season_year) AS last_season,
       COUNT(DISTINCT season_year) AS seasons, COUNT(DISTINCT match_id) AS matches,
       COUNT(DISTINCT {team_sql('player_team')}) AS teams
FROM player_match GROUP BY 1
"""


def years_since_first_season_sql(as_of_year: int) -> str:
    """DuckDB statement of the years-since-first-season report for a fixed year."""
    return f"""
SELECT player_match_sk, match_id, player_id, season_year,
       CAST({as_of_year} - MIN(season_year) OVER (PARTITION BY player_id) AS INTEGER)
         AS years_since_debut
FROM player_match
"""

BATTING_AVERAGES_SQL = f"""
WITH bat AS (
  SELECT m.season_year, b.striker AS player,
         CAST(COALESCE(SUM(b.runs_scored), 0) AS BIGINT) AS runs,
         COUNT(*) FILTER (WHERE b.wides = 0) AS balls_faced
  FROM {_BM} GROUP BY 1, 2
), inn AS (
  SELECT m.season_year, t.player, COUNT(*) AS innings
  FROM (SELECT DISTINCT match_id, innings_no, striker AS player FROM ball_by_ball) t
  JOIN matches m ON t.match_id = m.match_id GROUP BY 1, 2
), outs AS (
  SELECT m.season_year, b.player_out AS player, COUNT(*) AS outs
  FROM {_BM} WHERE b.player_out IS NOT NULL GROUP BY 1, 2
)
SELECT bat.season_year, bat.player AS striker, bat.runs, bat.balls_faced, inn.innings,
       COALESCE(outs.outs, 0) AS dismissals,
       CASE WHEN COALESCE(outs.outs, 0) = 0 THEN NULL ELSE bat.runs / outs.outs END AS average,
       CASE WHEN bat.balls_faced = 0 THEN NULL ELSE 100.0 * bat.runs / bat.balls_faced END AS strike_rate
FROM bat JOIN inn ON bat.season_year = inn.season_year AND bat.player = inn.player
LEFT JOIN outs ON bat.season_year = outs.season_year AND bat.player = outs.player
"""

BOWLING_AVERAGES_SQL = f"""
WITH t AS (
  SELECT m.season_year, b.bowler,
         COUNT(*) FILTER (WHERE b.wides = 0 AND b.noballs = 0) AS legal_balls,
         CAST(SUM(COALESCE(b.runs_scored, 0) + COALESCE(b.wides, 0) + COALESCE(b.noballs, 0)) AS BIGINT)
           AS runs_conceded,
         COUNT(*) FILTER (WHERE b.bowler_wicket) AS wickets
  FROM {_BM} GROUP BY 1, 2
)
SELECT season_year, bowler, legal_balls, runs_conceded, wickets,
       CASE WHEN wickets = 0 THEN NULL ELSE runs_conceded / wickets END AS average,
       CASE WHEN legal_balls = 0 THEN NULL ELSE 6.0 * runs_conceded / legal_balls END AS economy,
       CASE WHEN wickets = 0 THEN NULL ELSE legal_balls / wickets END AS strike_rate
FROM t
"""
