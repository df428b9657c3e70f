"""What players did in each season, against expectation, and lately.

Every report scans the deliveries once.  A delivery becomes one event for
each player who has a part in it; events are added up per match and player
before anything is joined, so a player who is in every match is never a hot
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import is_legal, null_safe_ratio
from crease.operators.versions import distinct_deliveries, in_small_tasks, match_seasons

BATTING = ["runs", "balls_faced", "outs"]
BOWLING = ["legal_balls", "runs_conceded", "wickets"]
FIELDING = ["catches", "stumpings", "run_outs"]


def _zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0))


def _one(condition: Column) -> Column:
    """1 where the condition is true, else 0, also for NULL."""
    return F.when(condition, 1).otherwise(0)


def player_events(b: DataFrame, counted: dict[str, dict[str, Column]], *columns: str) -> DataFrame:
    """One row per delivery and part that a player has in it.

    ``counted`` gives, for each column that holds a player, what to count for
    that player; other counts are 0.  ``columns`` are kept.
    """
    names = sorted({name for counts in counted.values() for name in counts})
    events = [
        F.struct(F.col(player).alias("player_id"), *[counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in names])
        for player, counts in counted.items()
    ]
    return b.select(*columns, F.explode(F.array(*events)).alias("_event")).select(*columns, "_event.*").filter(F.col("player_id").isNotNull())


def _batting() -> dict[str, Column]:
    return {"runs": _zero("runs_scored"), "balls_faced": _one(F.col("wides") == 0)}


def _bowling() -> dict[str, Column]:
    return {
        "legal_balls": _one(is_legal()),
        "runs_conceded": _zero("runs_scored") + _zero("wides") + _zero("noballs"),
        "wickets": _one(F.col("bowler_wicket")),
    }


def player_season_profiles(b: DataFrame, m: DataFrame, pm: DataFrame) -> DataFrame:
    """Appearances, awards, batting, bowling and fielding per player and season.

    A catch off one's own bowling that also names the bowler as fielder
    counts once.
    """
    columns = ["match_id", "striker", "bowler", "player_out", "fielders", "runs_scored", "wides", "noballs",
               "bowler_wicket", "retired_hurt", "caught", "caught_and_bowled", "stumped", "run_out"]
    caught = F.coalesce(F.col("caught") & (F.col("fielders") == F.col("bowler")), F.lit(False))
    events = player_events(
        distinct_deliveries(b, *columns),
        {
            "striker": _batting(),
            "bowler": {**_bowling(), "catches": _one(F.col("caught_and_bowled") & ~caught)},
            "player_out": {"outs": _one(~F.coalesce("retired_hurt", F.lit(False)))},
            "fielders": {"catches": _one(F.col("caught")), "stumpings": _one(F.col("stumped")), "run_outs": _one(F.col("run_out"))},
        },
        "match_id",
    )
    played = BATTING + BOWLING + FIELDING
    per_match = events.groupBy("match_id", "player_id").agg(*[F.sum(c).alias(c) for c in played])
    listed = pm.groupBy("match_id", "player_id").agg(F.max(_one(F.col("is_manofthematch"))).cast("bigint").alias("awards"))
    listed = listed.withColumn("matches", F.lit(1).cast("bigint"))
    rows = per_match.unionByName(listed, allowMissingColumns=True).join(match_seasons(m), "match_id")
    counts = ["matches", "awards", *played]
    return rows.groupBy("season_year", "player_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def runs_versus_expected(b: DataFrame, m: DataFrame) -> DataFrame:
    """Each batter's and bowler's runs against the season's mean in the same overs.

    The mean is taken over the summed events of both roles, in which every
    delivery counts twice and so changes nothing; both uses share one
    aggregate.
    """
    used = distinct_deliveries(b, "match_id", "over_id", "striker", "bowler", "runs_scored", "wides", "noballs").filter(
        is_legal() & F.col("over_id").isNotNull() & F.col("runs_scored").isNotNull()
    )
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(player).alias("player_id")) for role, player in (("batter", "striker"), ("bowler", "bowler"))])
    events = used.select("match_id", "over_id", "runs_scored", F.explode(roles).alias("_part")).select("match_id", "over_id", "runs_scored", "_part.*")
    per_match = events.groupBy("match_id", "over_id", "role", "player_id").agg(F.count(F.lit(1)).alias("balls"), F.sum("runs_scored").alias("runs"))
    per_over = (
        per_match.join(match_seasons(m), "match_id")
        .groupBy("season_year", "over_id", "role", "player_id")
        .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
    )
    usual = per_over.groupBy("season_year", "over_id").agg((F.sum("runs") / F.sum("balls")).alias("_mean"))
    found = per_over.join(usual, ["season_year", "over_id"]).groupBy("season_year", "role", "player_id").agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs"), F.sum(F.col("balls") * F.col("_mean")).alias("expected_runs")
    )
    return found.withColumn("ratio", null_safe_ratio(F.col("runs"), F.col("expected_runs")))


def player_recent_form(b: DataFrame, pm: DataFrame, days: int = 90) -> DataFrame:
    """Batting and bowling of every player in the ``days`` before each match listed for them.

    A match's date is the earliest on its deliveries.  Matches of the same
    date don't count, nor does the match itself.  Deliveries are summed per
    striker and bowler of a match where their copies are dropped, so that only
    sums are shuffled again.  They end up per player and date, so the window
    over a player is as long as their career in days.
    """
    columns = ["match_id", "match_date", "striker", "bowler", "runs_scored", "wides", "noballs", "bowler_wicket"]
    pair = ("match_id", "striker", "bowler")
    counts = ["runs", "balls_faced", *BOWLING]
    known = F.col("striker").isNotNull() | F.col("bowler").isNotNull()
    sums = [F.sum(c).alias(name) for name, c in {**_batting(), **_bowling()}.items()]
    pairs = distinct_deliveries(b, *columns, by=pair).filter(known).groupBy(*pair).agg(F.min("match_date").alias("_date"), *sums)
    pairs = pairs.withColumn("match_date", F.min("_date").over(Window.partitionBy("match_id")))
    parts = {"striker": ["runs", "balls_faced"], "bowler": BOWLING}
    events = player_events(pairs, {player: {c: F.col(c) for c in names} for player, names in parts.items()}, "match_date")
    dates = b.filter(known).groupBy("match_id").agg(F.min("match_date").alias("match_date"))
    listed = pm.select("match_id", "player_id").distinct().join(dates, "match_id")
    # A date with a listed match has a row, also if the player did nothing on it.
    daily = events.unionByName(listed.drop("match_id"), allowMissingColumns=True)
    daily = daily.groupBy("player_id", "match_date").agg(*[F.sum(c).alias(c) for c in counts])
    before = Window.partitionBy("player_id").orderBy(F.unix_date("match_date")).rangeBetween(-days, -1)
    form = daily.select("player_id", "match_date", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in counts])
    return listed.join(form, ["player_id", "match_date"]).select(
        "match_id",
        "player_id",
        "match_date",
        "runs",
        "balls_faced",
        null_safe_ratio(F.col("runs"), F.col("balls_faced"), 100).alias("strike_rate"),
        *BOWLING,
        null_safe_ratio(F.col("runs_conceded"), F.col("legal_balls"), 6).alias("economy"),
    )


# --------------------------------------------------------------------------
# One person under several ids
# --------------------------------------------------------------------------


def _parts(length: Column) -> list[tuple[Column, Column]]:
    """Where each third of a name of that length begins (from 0), and its length."""
    third = F.floor(length / 3).cast("int")
    return [(F.lit(0), third), (third, third), (2 * third, length - 2 * third)]


def _near_names(names: DataFrame) -> DataFrame:
    """Pairs of ``dob`` and ``name`` at most two edits apart, the same name included.

    Two edits leave one third of the shorter name as it is, moved by two
    places at most.  Joining on such thirds finds all pairs without comparing
    everyone born on a day.
    """
    part = lambda length, number, text: F.struct(length.alias("_length"), F.lit(number).alias("_number"), text.alias("_text"))
    length = F.length("name")
    own = [part(length, at, F.substr("name", start + 1, size)) for at, (start, size) in enumerate(_parts(length))]
    found = [
        part(length - less, at, F.substr("name", start + moved + 1, size))
        for less in range(3)
        for at, (start, size) in enumerate(_parts(length - less))
        for moved in range(-2, 3)
    ]
    keys = ["dob", "_length", "_number", "_text"]
    shorter = names.select("dob", F.col("name").alias("other"), F.explode(F.array(*own)).alias("_part")).select("dob", "other", "_part.*")
    longer = names.select("dob", "name", F.explode(F.array_distinct(F.array(*found))).alias("_part")).select("dob", "name", "_part.*")
    pairs = longer.join(shorter, keys).select("dob", "name", "other").distinct()
    return pairs.filter(F.levenshtein("name", "other", 2) >= 0)


def player_identity_links(p: DataFrame, pm: DataFrame) -> DataFrame:
    """Player ids that are probably one person, each with the smallest id it is linked to.

    Two ids are linked if they have the same birth date and names at most two
    edits apart on some of their rows, and never played in the same match.
    Names are compared as lower-case letters and digits of any script.

    Appearances compress so well that Spark takes them for a small table; they
    are merged, as a hash table of them would fill a task's memory.
    """
    name = F.regexp_replace(F.lower("player_name"), r"[^\p{L}\p{Nd}]", "").alias("name")
    records = p.select("player_id", "dob", name).unionByName(pm.select("player_id", "dob", name)).distinct()
    records = records.filter(F.col("dob").isNotNull() & (F.col("name") != ""))
    pairs = _near_names(records.select("dob", "name").distinct())
    ids = lambda name, player: records.select("dob", F.col("name").alias(name), F.col("player_id").alias(player))
    linked = pairs.join(ids("name", "one"), ["dob", "name"]).join(ids("other", "two"), ["dob", "other"]).filter("one <> two")
    linked = linked.select(F.greatest("one", "two").alias("player_id"), F.least("one", "two").alias("same_player_id")).distinct()
    played = in_small_tasks(pm.select("match_id", "player_id"), "match_id").distinct().hint("merge")
    together = linked.join(played, "player_id").join(played.withColumnRenamed("player_id", "same_player_id"), ["match_id", "same_player_id"])
    apart = linked.join(together.select("player_id", "same_player_id").distinct(), ["player_id", "same_player_id"], "left_anti")
    return apart.groupBy("player_id").agg(F.min("same_player_id").alias("same_player_id"))


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL
# --------------------------------------------------------------------------

_SEASONS = "(SELECT match_id, arg_max(season_year, match_sk) AS season_year FROM matches GROUP BY 1)"
_ROWS = "(SELECT DISTINCT * FROM ball_by_ball)"

PLAYER_SEASON_PROFILES_SQL = f"""
WITH b AS (SELECT b.*, m.season_year FROM {_ROWS} b JOIN {_SEASONS} m ON b.match_id = m.match_id),
a AS (SELECT pm.*, m.season_year AS y FROM player_match pm JOIN {_SEASONS} m ON pm.match_id = m.match_id),
listed AS (SELECT y AS season_year, player_id, COUNT(DISTINCT match_id) AS matches,
             COUNT(DISTINCT CASE WHEN is_manofthematch THEN match_id END) AS awards FROM a GROUP BY 1, 2),
bat AS (SELECT season_year, striker AS player_id, SUM(COALESCE(runs_scored, 0)) AS runs,
          COUNT(*) FILTER (WHERE wides = 0) AS balls_faced FROM b GROUP BY 1, 2),
gone AS (SELECT season_year, player_out AS player_id, COUNT(*) FILTER (WHERE retired_hurt IS NOT TRUE) AS outs
         FROM b WHERE player_out IS NOT NULL GROUP BY 1, 2),
bowl AS (SELECT season_year, bowler AS player_id, COUNT(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal_balls,
           SUM(COALESCE(runs_scored, 0) + COALESCE(wides, 0) + COALESCE(noballs, 0)) AS runs_conceded,
           COUNT(*) FILTER (WHERE bowler_wicket) AS wickets,
           COUNT(*) FILTER (WHERE caught_and_bowled AND NOT COALESCE(caught AND fielders = bowler, FALSE)) AS own
         FROM b GROUP BY 1, 2),
field AS (SELECT season_year, fielders AS player_id, COUNT(*) FILTER (WHERE caught) AS catches,
            COUNT(*) FILTER (WHERE stumped) AS stumpings, COUNT(*) FILTER (WHERE run_out) AS run_outs
          FROM b WHERE fielders IS NOT NULL GROUP BY 1, 2)
SELECT season_year, player_id, COALESCE(matches, 0) AS matches, COALESCE(awards, 0) AS awards,
       CAST(COALESCE(runs, 0) AS BIGINT) AS runs, COALESCE(balls_faced, 0) AS balls_faced, COALESCE(outs, 0) AS outs,
       COALESCE(legal_balls, 0) AS legal_balls, CAST(COALESCE(runs_conceded, 0) AS BIGINT) AS runs_conceded,
       COALESCE(wickets, 0) AS wickets, COALESCE(catches, 0) + COALESCE(own, 0) AS catches,
       COALESCE(stumpings, 0) AS stumpings, COALESCE(run_outs, 0) AS run_outs
FROM listed FULL JOIN bat USING (season_year, player_id) FULL JOIN gone USING (season_year, player_id)
FULL JOIN bowl USING (season_year, player_id) FULL JOIN field USING (season_year, player_id)
"""

RUNS_VERSUS_EXPECTED_SQL = f"""
WITH b AS (
  SELECT m.season_year, b.striker, b.bowler, b.runs_scored,
         AVG(b.runs_scored) OVER (PARTITION BY m.season_year, b.over_id) AS expected
  FROM {_ROWS} b JOIN {_SEASONS} m ON b.match_id = m.match_id
  WHERE wides = 0 AND noballs = 0 AND over_id IS NOT NULL AND runs_scored IS NOT NULL
), r AS (
  SELECT season_year, 'batter' AS role, striker AS player_id, runs_scored, expected FROM b
  UNION ALL SELECT season_year, 'bowler', bowler, runs_scored, expected FROM b
)
SELECT season_year, role, player_id, COUNT(*) AS balls, CAST(SUM(runs_scored) AS BIGINT) AS runs,
       SUM(expected) AS expected_runs,
       CASE WHEN SUM(expected) <> 0 THEN SUM(runs_scored) / SUM(expected) END AS ratio
FROM r GROUP BY 1, 2, 3
"""

PLAYER_RECENT_FORM_SQL = f"""
WITH d AS (SELECT match_id, MIN(match_date) AS match_date FROM ball_by_ball GROUP BY 1),
e AS (
  SELECT striker AS player_id, d.match_date, COALESCE(runs_scored, 0) AS runs, CAST(COALESCE(wides = 0, FALSE) AS INT) AS faced,
         0 AS legal, 0 AS conceded, 0 AS wickets FROM {_ROWS} b JOIN d ON b.match_id = d.match_id
  UNION ALL
  SELECT bowler, d.match_date, 0, 0, CAST(COALESCE(wides = 0 AND noballs = 0, FALSE) AS INT),
         COALESCE(runs_scored, 0) + COALESCE(wides, 0) + COALESCE(noballs, 0), CAST(COALESCE(bowler_wicket, FALSE) AS INT)
  FROM {_ROWS} b JOIN d ON b.match_id = d.match_id
), s AS (SELECT player_id, match_date, SUM(runs) AS runs, SUM(faced) AS faced, SUM(legal) AS legal,
           SUM(conceded) AS conceded, SUM(wickets) AS wickets FROM e GROUP BY 1, 2),
t AS (SELECT DISTINCT pm.match_id, pm.player_id, d.match_date FROM player_match pm JOIN d ON pm.match_id = d.match_id)
SELECT t.match_id, t.player_id, t.match_date, CAST(COALESCE(SUM(runs), 0) AS BIGINT) AS runs,
       CAST(COALESCE(SUM(faced), 0) AS BIGINT) AS balls_faced,
       CASE WHEN SUM(faced) > 0 THEN 100.0 * SUM(runs) / SUM(faced) END AS strike_rate,
       CAST(COALESCE(SUM(legal), 0) AS BIGINT) AS legal_balls, CAST(COALESCE(SUM(conceded), 0) AS BIGINT) AS runs_conceded,
       CAST(COALESCE(SUM(wickets), 0) AS BIGINT) AS wickets,
       CASE WHEN SUM(legal) > 0 THEN 6.0 * SUM(conceded) / SUM(legal) END AS economy
FROM t LEFT JOIN s ON s.player_id = t.player_id AND t.match_date - s.match_date BETWEEN 1 AND 90
GROUP BY 1, 2, 3
"""

PLAYER_IDENTITY_LINKS_SQL = r"""
WITH r AS (
  SELECT DISTINCT player_id, dob, regexp_replace(lower(player_name), '[^\p{L}\p{Nd}]', '', 'g') AS name
  FROM (SELECT player_id, dob, player_name FROM players UNION ALL SELECT player_id, dob, player_name FROM player_match)
  WHERE dob IS NOT NULL AND player_name IS NOT NULL
), k AS (
  SELECT DISTINCT a.player_id, b.player_id AS other FROM r a JOIN r b ON a.dob = b.dob AND b.player_id < a.player_id
  WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 2
)
SELECT player_id, MIN(other) AS same_player_id FROM k
WHERE NOT EXISTS (SELECT 1 FROM player_match x JOIN player_match y ON x.match_id = y.match_id
                  WHERE x.player_id = k.player_id AND y.player_id = k.other)
GROUP BY 1
"""
