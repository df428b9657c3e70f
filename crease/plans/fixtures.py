"""Teams before and after their matches: history, net run rates, partnership records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import count_where, is_legal, null_safe_ratio, runs_with_extras, team_key
from crease.operators.versions import distinct_deliveries, latest_rows, match_seasons
from crease.plans.seasons import team_sql


def is_dismissal() -> Column:
    """A batter is out; one who retires hurt isn't."""
    return F.col("player_out").isNotNull() & ~F.coalesce("retired_hurt", F.lit(False))


def pre_match_features(m: DataFrame) -> DataFrame:
    """What was known about each side before each match, and whether it won.

    Only matches of earlier dates count.  They are summed per date before
    they are added up along the calendar, so a team's history is as long as
    its number of match days.
    """
    columns = ["match_id", "match_sk", "match_date", "season_year", "team1", "team2", "match_winner", "venue_name"]
    rows = latest_rows(m.select(*columns), ["match_id"], "match_sk").select(
        "match_id", "match_date", "season_year", team_key("match_winner").alias("_winner"), team_key("venue_name").alias("_venue"),
        F.array(team_key("team1"), team_key("team2")).alias("_teams"),
    )
    rows = rows.filter(F.col("match_date").isNotNull() & (F.col("_teams")[0] != F.col("_teams")[1]))
    sides = rows.select("*", F.posexplode("_teams").alias("_side", "team")).withColumn("opponent", F.col("_teams")[1 - F.col("_side")])
    sides = sides.withColumn("won", F.col("_winner") == F.col("team"))

    def with_history(sides: DataFrame, keys: list[str], matches: str, wins: str, last: str | None = None) -> DataFrame:
        """Add the number of earlier matches with the same ``keys``, of those won, and the last one's date."""
        daily = sides.groupBy(*keys, "match_date").agg(F.count(F.lit(1)).alias("_n"), count_where(F.col("won")).alias("_w"))
        before = Window.partitionBy(*keys).orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
        found = {matches: F.coalesce(F.sum("_n").over(before), F.lit(0)), wins: F.coalesce(F.sum("_w").over(before), F.lit(0))}
        if last:
            found[last] = F.max("match_date").over(before)
        history = daily.select(*keys, "match_date", *[value.alias(name) for name, value in found.items()])
        return sides.join(history, [*keys, "match_date"], "left")

    sides = with_history(sides, ["team"], "_matches", "_wins", "_last")
    sides = with_history(sides, ["team", "season_year"], "season_matches", "season_wins")
    sides = with_history(sides, ["team", "opponent"], "meetings", "meeting_wins")
    sides = with_history(sides, ["team", "_venue"], "venue_matches", "venue_wins")  # a NULL venue joins nothing
    return sides.select(
        "match_id", "team", "opponent", "match_date", "season_year", "won",
        F.datediff("match_date", "_last").alias("rest_days"), "season_matches", "season_wins", "meetings", "meeting_wins",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("venue_matches", "venue_wins")],
    )


def team_net_run_rates(b: DataFrame, m: DataFrame) -> DataFrame:
    """Runs per over scored less those conceded, per team and season.

    A side that is all out counts as having faced all its 120 balls.
    Matches without a winner and super overs are left out.
    """
    decided = latest_rows(m.select("match_id", "match_sk", "season_year", "match_winner"), ["match_id"], "match_sk").filter("match_winner IS NOT NULL")
    columns = ["match_id", "innings_no", "team_batting", "team_bowling", "runs_scored", "extra_runs", "wides", "noballs", "player_out", "retired_hurt"]
    innings = (
        distinct_deliveries(b, *columns)
        .filter(F.col("innings_no").isin(1, 2))
        .groupBy("match_id", "innings_no", team_key("team_batting").alias("_bats"), team_key("team_bowling").alias("_bowls"))
        .agg(F.sum(runs_with_extras()).alias("_runs"), count_where(is_legal()).alias("_balls"), count_where(is_dismissal()).alias("_outs"))
        .withColumn("_balls", F.when(F.col("_outs") >= 10, F.lit(120)).otherwise(F.col("_balls")))
        .join(decided.select("match_id", "season_year"), "match_id")
    )
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("_bats").alias("team"), F.col("_runs").alias("runs_for"), F.col("_balls").alias("balls_faced"), none.alias("runs_against"), none.alias("balls_bowled")),
        F.struct(F.col("_bowls").alias("team"), none.alias("runs_for"), none.alias("balls_faced"), F.col("_runs").alias("runs_against"), F.col("_balls").alias("balls_bowled")),
    )
    sums = ["runs_for", "balls_faced", "runs_against", "balls_bowled"]
    found = innings.select("season_year", F.explode(sides).alias("_side")).select("season_year", "_side.*")
    found = found.groupBy("season_year", "team").agg(*[F.sum(c).alias(c) for c in sums])
    rate = null_safe_ratio(F.col("runs_for"), F.col("balls_faced"), 6) - null_safe_ratio(F.col("runs_against"), F.col("balls_bowled"), 6)
    return found.withColumn("net_run_rate", rate)


def batting_partnership_records(b: DataFrame, m: DataFrame) -> DataFrame:
    """The highest partnership for each wicket in each season; all that tie.

    The ball that takes a wicket belongs to the partnership it ends.  Runs
    count for the pair that is in, whoever faces.
    """
    columns = ["match_id", "innings_no", "over_id", "ball_id", "striker", "non_striker", "player_out", "retired_hurt", "runs_scored", "extra_runs"]
    innings = ["match_id", "innings_no"]
    pair = F.struct(F.least("striker", "non_striker").alias("batter_a"), F.greatest("striker", "non_striker").alias("batter_b"), runs_with_extras().alias("_runs"))
    balls = (
        distinct_deliveries(b, *columns)
        .filter(F.col("over_id").isNotNull())
        .groupBy(*innings, "over_id", "ball_id")
        .agg(F.count_distinct(F.when(is_dismissal(), F.col("player_out"))).alias("_outs"), F.collect_list(pair).alias("_pairs"))
    )
    before = Window.partitionBy(*innings).orderBy("over_id", "ball_id").rowsBetween(Window.unboundedPreceding, -1)
    balls = balls.withColumn("wicket", 1 + F.coalesce(F.sum("_outs").over(before), F.lit(0)))
    stands = balls.select(*innings, "wicket", F.inline("_pairs")).groupBy(*innings, "wicket", "batter_a", "batter_b").agg(F.sum("_runs").alias("runs"))
    best = Window.partitionBy("season_year", "wicket").orderBy(F.desc("runs"))
    ranked = stands.join(match_seasons(m), "match_id").withColumn("_rank", F.rank().over(best)).filter(F.col("_rank") == 1)
    return ranked.select("season_year", "wicket", *innings, "batter_a", "batter_b", "runs")


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL
# --------------------------------------------------------------------------

_LATEST = "(SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_sk DESC) = 1)"
_OUT = "player_out IS NOT NULL AND retired_hurt IS NOT TRUE"

PRE_MATCH_FEATURES_SQL = f"""
WITH m AS (SELECT match_id, match_date, season_year, {team_sql("team1")} AS a, {team_sql("team2")} AS b,
             {team_sql("match_winner")} AS w, {team_sql("venue_name")} AS v FROM {_LATEST} WHERE match_date IS NOT NULL),
s AS (SELECT match_id, match_date, season_year, a AS team, b AS opponent, w, v FROM m WHERE a <> b
      UNION ALL SELECT match_id, match_date, season_year, b, a, w, v FROM m WHERE a <> b)
SELECT s.match_id, s.team, s.opponent, s.match_date, s.season_year, s.w = s.team AS won,
       CAST(s.match_date - MAX(e.match_date) AS INT) AS rest_days,
       COUNT(*) FILTER (WHERE e.season_year = s.season_year) AS season_matches,
       COUNT(*) FILTER (WHERE e.season_year = s.season_year AND e.w = s.team) AS season_wins,
       COUNT(*) FILTER (WHERE e.opponent = s.opponent) AS meetings,
       COUNT(*) FILTER (WHERE e.opponent = s.opponent AND e.w = s.team) AS meeting_wins,
       COUNT(*) FILTER (WHERE e.v = s.v) AS venue_matches,
       COUNT(*) FILTER (WHERE e.v = s.v AND e.w = s.team) AS venue_wins
FROM s LEFT JOIN s e ON e.team = s.team AND e.match_date < s.match_date
GROUP BY s.match_id, s.team, s.opponent, s.match_date, s.season_year, s.w, s.v
"""

TEAM_NET_RUN_RATES_SQL = f"""
WITH i AS (
  SELECT m.season_year, {team_sql("b.team_batting")} AS bats, {team_sql("b.team_bowling")} AS bowls,
         SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS runs,
         CASE WHEN COUNT(*) FILTER (WHERE {_OUT}) >= 10 THEN 120
              ELSE COUNT(*) FILTER (WHERE wides = 0 AND noballs = 0) END AS balls
  FROM (SELECT DISTINCT * FROM ball_by_ball) b JOIN {_LATEST} m ON b.match_id = m.match_id
  WHERE m.match_winner IS NOT NULL AND b.innings_no IN (1, 2)
  GROUP BY b.match_id, b.innings_no, m.season_year, bats, bowls
), s AS (SELECT season_year, bats AS team, runs AS f, balls AS bf, 0 AS a, 0 AS bb FROM i
         UNION ALL SELECT season_year, bowls, 0, 0, runs, balls FROM i)
SELECT season_year, team, CAST(SUM(f) AS BIGINT) AS runs_for, CAST(SUM(bf) AS BIGINT) AS balls_faced,
       CAST(SUM(a) AS BIGINT) AS runs_against, CAST(SUM(bb) AS BIGINT) AS balls_bowled,
       CASE WHEN SUM(bf) > 0 AND SUM(bb) > 0 THEN 6.0 * SUM(f) / SUM(bf) - 6.0 * SUM(a) / SUM(bb) END AS net_run_rate
FROM s GROUP BY 1, 2
"""

BATTING_PARTNERSHIP_RECORDS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM ball_by_ball WHERE over_id IS NOT NULL),
o AS (SELECT DISTINCT match_id, innings_no, over_id, ball_id, player_out FROM b WHERE {_OUT}),
n AS (SELECT match_id, innings_no, over_id, ball_id, COUNT(*) AS outs FROM o GROUP BY 1, 2, 3, 4),
w AS (SELECT b.*, 1 + CAST(COALESCE((SELECT SUM(outs) FROM n WHERE n.match_id = b.match_id AND n.innings_no = b.innings_no
        AND (n.over_id, n.ball_id) < (b.over_id, b.ball_id)), 0) AS BIGINT) AS wicket FROM b),
p AS (SELECT match_id, innings_no, wicket, least(striker, non_striker) AS batter_a, greatest(striker, non_striker) AS batter_b,
        CAST(SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS BIGINT) AS runs FROM w GROUP BY 1, 2, 3, 4, 5)
SELECT m.season_year, p.wicket, p.match_id, p.innings_no, p.batter_a, p.batter_b, p.runs
FROM p JOIN {_LATEST} m ON p.match_id = m.match_id
QUALIFY rank() OVER (PARTITION BY m.season_year, p.wicket ORDER BY p.runs DESC) = 1
"""
