"""Match-level reports: standings, head-to-heads, toss and venue effects.

These read the match and appearance tables only.  Exactly repeated match
rows count once: the table promises that rows sharing ``match_sk`` are
copies, so de-duplicating the projected columns together with ``match_sk``
removes exactly the copies while the scan reads only the columns a report
needs.  Team names are compared in their key form (outer white space
trimmed, lower-cased).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import count_where, null_safe_ratio, team_key, trim_space, win_margin_band
from crease.plans.seasons import team_sql


def distinct_matches(m: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct match row, keeping only ``columns``."""
    return m.select("match_sk", *columns).distinct()


def head_to_head_records(m: DataFrame) -> DataFrame:
    """Results between each unordered pair of distinct teams that met."""
    rows = distinct_matches(m, "team1", "team2", "match_winner").select(
        team_key("team1").alias("t1"),
        team_key("team2").alias("t2"),
        team_key("match_winner").alias("w"),
    ).filter(F.col("t1") != F.col("t2"))
    pairs = rows.select(
        F.least("t1", "t2").alias("team_a"), F.greatest("t1", "t2").alias("team_b"), "w"
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(F.col("w") == F.col("team_a")).alias("wins_a"),
        count_where(F.col("w") == F.col("team_b")).alias("wins_b"),
        count_where(F.col("w").isNull()).alias("no_result"),
    )


def team_season_standings(m: DataFrame) -> DataFrame:
    """League table per season: played, won, lost, no result and points.

    Each match counts once for each of its two sides (two rows via
    ``stack``, no join).  Points are 2 per win and 1 per no result; a
    winner naming neither team is a loss for both.
    """
    rows = distinct_matches(m, "season_year", "team1", "team2", "match_winner")
    sides = rows.select(
        "season_year",
        team_key("match_winner").alias("w"),
        F.col("match_winner").isNull().alias("nr"),
        F.explode(F.array(team_key("team1"), team_key("team2"))).alias("team"),
    )
    agg = sides.groupBy("season_year", "team").agg(
        F.count(F.lit(1)).alias("played"),
        count_where(F.col("w") == F.col("team")).alias("won"),
        count_where(F.col("nr")).alias("no_result"),
    )
    return agg.select(
        "season_year",
        "team",
        "played",
        "won",
        (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"),
        "no_result",
        (2 * F.col("won") + F.col("no_result")).alias("points"),
    )


def toss_decision_by_venue(m: DataFrame) -> DataFrame:
    """How often the toss winner wins, per venue and toss decision."""
    rows = distinct_matches(m, "venue_name", "toss_name", "toss_winner", "match_winner").filter(
        F.col("toss_name").isNotNull() & F.col("match_winner").isNotNull()
    )
    return (
        rows.groupBy("venue_name", "toss_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            count_where(team_key("toss_winner") == team_key("match_winner")).alias("toss_winner_won"),
        )
        .withColumn("win_rate", null_safe_ratio(F.col("toss_winner_won"), F.col("matches")))
    )


def batting_first_win_share_by_venue(m: DataFrame) -> DataFrame:
    """Per venue: decided matches and how often the side batting first won."""
    rows = distinct_matches(
        m, "venue_name", "toss_name", "toss_winner", "team1", "team2", "match_winner"
    ).filter(F.col("toss_name").isin("bat", "field") & F.col("match_winner").isNotNull())
    tw, t1, t2 = team_key("toss_winner"), team_key("team1"), team_key("team2")
    bat_first = (
        F.when(F.col("toss_name") == "bat", tw)
        .when(tw == t1, t2)
        .when(tw == t2, t1)
    )
    decided = rows.select(
        "venue_name", bat_first.alias("bat_first"), team_key("match_winner").alias("w")
    ).filter(F.col("bat_first").isNotNull())
    return (
        decided.groupBy("venue_name")
        .agg(
            F.count(F.lit(1)).alias("decided"),
            count_where(F.col("w") == F.col("bat_first")).alias("bat_first_wins"),
        )
        .withColumn("bat_first_win_share", null_safe_ratio(F.col("bat_first_wins"), F.col("decided")))
    )


def captain_records(pm: DataFrame, m: DataFrame) -> DataFrame:
    """Matches led and won per captain name (trimmed, case kept).

    A leadership is a distinct (match, team, captain).  Wins come from a
    left join with the distinct (match, winner) pairs, so a leadership of a
    match without a match row still counts as led.
    """
    led = (
        pm.filter(F.col("player_captain").isNotNull())
        .select(
            "match_id",
            team_key("player_team").alias("team"),
            trim_space("player_captain").alias("captain"),
        )
        .distinct()
    )
    winners = (
        m.filter(F.col("match_winner").isNotNull())
        .select("match_id", team_key("match_winner").alias("team"))
        .distinct()
        .withColumn("_won", F.lit(True))
    )
    return (
        led.join(winners, ["match_id", "team"], "left")
        .groupBy("captain")
        .agg(F.count(F.lit(1)).alias("matches"), count_where(F.col("_won")).alias("wins"))
    )


def man_of_match_awards(m: DataFrame) -> DataFrame:
    """Player-of-the-match awards per awarded name (trimmed, case kept)."""
    return (
        distinct_matches(m, "manofmach")
        .select(trim_space("manofmach").alias("player_name"))
        .filter(F.col("player_name").isNotNull())
        .groupBy("player_name")
        .agg(F.count(F.lit(1)).alias("awards"))
    )


def monthly_match_calendar(m: DataFrame) -> DataFrame:
    """Matches and venues in use per calendar month (NULL dates one group)."""
    rows = distinct_matches(m, "match_date", "venue_name")
    return (
        rows.groupBy(F.year("match_date").alias("year"), F.month("match_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("matches"), F.countDistinct("venue_name").alias("venues"))
    )


def win_margin_distribution(m: DataFrame) -> DataFrame:
    """Matches per result type and win-margin band."""
    rows = distinct_matches(m, "win_type", "win_margin")
    return rows.groupBy("win_type", win_margin_band("win_margin").alias("win_margin_category")).agg(
        F.count(F.lit(1)).alias("matches")
    )


def team_name_variants(
    teams: DataFrame, m: DataFrame, pm: DataFrame, b: DataFrame
) -> DataFrame:
    """Team name spellings in the feeds that are not an exact registered name.

    Every team-name cell of the match, appearance and delivery tables is
    counted per distinct text (each table aggregated on its own first, so
    the delivery table contributes one row per text and task), then texts
    equal to a registered name are removed with an anti join and the rest
    matched to the registered name with the same key.
    """

    def texts(df: DataFrame, *cols: str) -> DataFrame:
        return (
            df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_name"))
            .filter(F.col("raw_name").isNotNull())
            .groupBy("raw_name")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    counted = (
        texts(m, "team1", "team2", "toss_winner", "match_winner")
        .unionByName(texts(pm, "player_team", "opposit_team"))
        .unionByName(texts(b, "team_batting", "team_bowling"))
        .groupBy("raw_name")
        .agg(F.sum("n").alias("occurrences"))
    )
    registered = teams.select(F.col("team_name").alias("raw_name")).distinct()
    canonical = teams.groupBy(team_key("team_name").alias("_key")).agg(
        F.min("team_name").alias("canonical")
    )
    return (
        counted.join(registered, "raw_name", "left_anti")
        .withColumn("_key", team_key("raw_name"))
        .join(canonical, "_key", "left")
        .select("raw_name", "canonical", "occurrences")
    )


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL
# --------------------------------------------------------------------------

_DM = "(SELECT DISTINCT * FROM matches)"

HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH r AS (
  SELECT {team_sql('team1')} AS t1, {team_sql('team2')} AS t2, {team_sql('match_winner')} AS w
  FROM {_DM}
), p AS (SELECT least(t1, t2) AS team_a, greatest(t1, t2) AS team_b, w FROM r WHERE t1 <> t2)
SELECT team_a, team_b, COUNT(*) AS matches, CAST(COUNT(*) FILTER (WHERE w = team_a) AS BIGINT) AS wins_a,
       CAST(COUNT(*) FILTER (WHERE w = team_b) AS BIGINT) AS wins_b,
       CAST(COUNT(*) FILTER (WHERE w IS NULL) AS BIGINT) AS no_result
FROM p GROUP BY 1, 2
"""

TEAM_SEASON_STANDINGS_SQL = f"""
WITH s AS (
  SELECT season_year, {team_sql('team1')} AS team, {team_sql('match_winner')} AS w FROM {_DM}
  UNION ALL
  SELECT season_year, {team_sql('team2')}, {team_sql('match_winner')} FROM {_DM}
), g AS (
  SELECT season_year, team, COUNT(*) AS played, CAST(COUNT(*) FILTER (WHERE w = team) AS BIGINT) AS won,
         CAST(COUNT(*) FILTER (WHERE w IS NULL) AS BIGINT) AS no_result
  FROM s GROUP BY 1, 2
)
SELECT season_year, team, played, won, played - won - no_result AS lost, no_result,
       2 * won + no_result AS points
FROM g
"""

TOSS_DECISION_BY_VENUE_SQL = f"""
SELECT venue_name, toss_name, COUNT(*) AS matches,
       CAST(COUNT(*) FILTER (WHERE {team_sql('toss_winner')} = {team_sql('match_winner')}) AS BIGINT)
         AS toss_winner_won,
       COUNT(*) FILTER (WHERE {team_sql('toss_winner')} = {team_sql('match_winner')}) / COUNT(*) AS win_rate
FROM {_DM} WHERE toss_name IS NOT NULL AND match_winner IS NOT NULL
GROUP BY 1, 2
"""

BATTING_FIRST_WIN_SHARE_BY_VENUE_SQL = f"""
WITH k AS (
  SELECT venue_name, toss_name, {team_sql('toss_winner')} AS tw, {team_sql('team1')} AS t1,
         {team_sql('team2')} AS t2, {team_sql('match_winner')} AS w
  FROM {_DM} WHERE toss_name IN ('bat', 'field') AND match_winner IS NOT NULL
), f AS (
  SELECT venue_name, w, CASE WHEN toss_name = 'bat' THEN tw WHEN tw = t1 THEN t2
                             WHEN tw = t2 THEN t1 END AS bat_first
  FROM k
)
SELECT venue_name, COUNT(*) AS decided,
       CAST(COUNT(*) FILTER (WHERE w = bat_first) AS BIGINT) AS bat_first_wins,
       COUNT(*) FILTER (WHERE w = bat_first) / COUNT(*) AS bat_first_win_share
FROM f WHERE bat_first IS NOT NULL GROUP BY 1
"""

CAPTAIN_RECORDS_SQL = f"""
WITH led AS (
  SELECT DISTINCT match_id, {team_sql('player_team')} AS team,
         regexp_replace(player_captain, '^\\s+|\\s+$', '', 'g') AS captain
  FROM player_match WHERE player_captain IS NOT NULL
), won AS (
  SELECT DISTINCT match_id, {team_sql('match_winner')} AS team FROM matches
  WHERE match_winner IS NOT NULL
)
SELECT l.captain, COUNT(*) AS matches, CAST(COUNT(w.match_id) AS BIGINT) AS wins
FROM led l LEFT JOIN won w ON l.match_id = w.match_id AND l.team = w.team
GROUP BY 1
"""

MAN_OF_MATCH_AWARDS_SQL = f"""
SELECT regexp_replace(manofmach, '^\\s+|\\s+$', '', 'g') AS player_name, COUNT(*) AS awards
FROM {_DM} WHERE manofmach IS NOT NULL GROUP BY 1
"""

MONTHLY_MATCH_CALENDAR_SQL = f"""
SELECT CAST(year(match_date) AS INTEGER) AS year, CAST(month(match_date) AS INTEGER) AS month,
       COUNT(*) AS matches, COUNT(DISTINCT venue_name) AS venues
FROM {_DM} GROUP BY 1, 2
"""

WIN_MARGIN_DISTRIBUTION_SQL = f"""
SELECT win_type, CASE WHEN win_margin >= 100 THEN 'High'
                      WHEN win_margin >= 50 AND win_margin < 100 THEN 'Medium' ELSE 'Low' END
         AS win_margin_category, COUNT(*) AS matches
FROM {_DM} GROUP BY 1, 2
"""

TEAM_NAME_VARIANTS_SQL = f"""
WITH cells AS (
  SELECT team1 AS raw_name FROM matches UNION ALL SELECT team2 FROM matches
  UNION ALL SELECT toss_winner FROM matches UNION ALL SELECT match_winner FROM matches
  UNION ALL SELECT player_team FROM player_match UNION ALL SELECT opposit_team FROM player_match
  UNION ALL SELECT team_batting FROM ball_by_ball UNION ALL SELECT team_bowling FROM ball_by_ball
), c AS (
  SELECT raw_name, COUNT(*) AS occurrences FROM cells WHERE raw_name IS NOT NULL GROUP BY 1
)
SELECT c.raw_name,
       (SELECT MIN(t.team_name) FROM teams t WHERE {team_sql('t.team_name')} = {team_sql('c.raw_name')})
         AS canonical,
       c.occurrences
FROM c WHERE c.raw_name NOT IN (SELECT team_name FROM teams)
"""
