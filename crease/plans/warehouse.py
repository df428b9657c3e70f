"""Loading the raw feed into clean tables whose keys hold.

The feed declares no keys: dimension rows come in several versions,
deliveries repeat, and some point to matches or players that are nowhere.
A load keeps one version per key, sorts every delivery into a kept or a
rejected table, and writes all of it to a new folder.  Joins on the written
tables neither drop nor multiply deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import team_key
from crease.operators.versions import in_small_tasks, latest_rows
from crease.plans.quality import OPEN_FILES
from crease.plans.seasons import team_sql
from crease.session import changed_setting
from crease.sources.schemas import DELIVERY_COLUMNS

SHOWN = [
    "innings_no", "over_id", "ball_id", "batting_team_id", "bowling_team_id", "striker", "non_striker",
    "bowler", "player_out", "runs_scored", "extra_runs", "wides", "noballs", "bowler_wicket",
]


@dataclass(frozen=True)
class Warehouse:
    """The written tables; ``rejected`` has the deliveries left out and their ``reason``."""

    matches: DataFrame
    players: DataFrame
    appearances: DataFrame
    deliveries: DataFrame
    rejected: DataFrame


def linked_appearances(pm: DataFrame, matches: DataFrame, players: DataFrame) -> DataFrame:
    """The latest appearance per match and player, if both of them have a row."""
    latest = latest_rows(pm, ["match_id", "player_id"], "player_match_sk")
    return latest.join(matches.select("match_id"), "match_id", "left_semi").join(
        players.select("player_id"), "player_id", "left_semi"
    ).select(*pm.columns)


def sorted_deliveries(b: DataFrame, matches: DataFrame, appearances: DataFrame) -> DataFrame:
    """Distinct deliveries with the first ``reason`` to reject them, NULL for none.

    The match and both players are checked once for each pair of striker and
    bowler in a match, where the match's two squads travel as one array.  Whole
    deliveries are shuffled once, by that pair: copies meet there, and so does
    the reason.  A match that was sent many times is spread over as many tasks
    as it has pairs.  Reasons are looked up in a hash table, as a merge would
    sort whole deliveries in memory.
    """
    squads = appearances.groupBy("match_id").agg(F.collect_set("player_id").alias("_squads"))
    known = matches.select("match_id").join(squads, "match_id", "left")
    known = known.select(F.col("match_id").alias("_match"), F.coalesce("_squads", F.array().cast("array<bigint>")).alias("_squads"))
    reason = (
        F.when(F.col("_match").isNull(), F.lit("match"))
        .when(~F.array_contains("_squads", F.col("striker")), F.lit("striker"))
        .when(~F.array_contains("_squads", F.col("bowler")), F.lit("bowler"))
    )
    pair = F.struct("match_id", "striker", "bowler").alias("_pair")  # equal also where a part is NULL
    pairs = in_small_tasks(b.select("match_id", "striker", "bowler"), "match_id").distinct()
    rejected = pairs.join(known, pairs["match_id"] == known["_match"], "left").select(pair, reason.alias("reason")).filter("reason IS NOT NULL")
    rows = in_small_tasks(b.select(*DELIVERY_COLUMNS, pair), "_pair").distinct()
    return rows.join(rejected.hint("shuffle_hash"), "_pair", "left").select(*DELIVERY_COLUMNS, "reason")


def write_warehouse(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame, path: str) -> Warehouse:
    """Clean and link the feed's tables and write them below ``path``, which must not exist yet.

    Kept and rejected deliveries are two tables, ``deliveries/outcome=kept`` and
    ``deliveries/outcome=rejected``, written in one pass; together they are all
    distinct deliveries.  Loading the same feed again, or with every row
    twice, gives the same tables.
    """

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")

    matches = written(latest_rows(m, ["match_id"], "match_sk"), "matches")
    players = written(latest_rows(p, ["player_id"], "player_sk"), "players")
    appearances = written(linked_appearances(pm, matches, players), "appearances")
    rows = sorted_deliveries(b, matches, appearances)
    outcome = F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    rows = rows.withColumn("outcome", outcome)
    # Both outcomes' files stay open at once, or a task would sort its deliveries by outcome.
    with changed_setting(b.sparkSession, OPEN_FILES, "2"):
        rows.write.mode("errorifexists").partitionBy("outcome").parquet(f"{path}/deliveries")
    both = b.sparkSession.read.schema(rows.schema).parquet(f"{path}/deliveries")
    return Warehouse(
        matches,
        players,
        appearances,
        both.filter(F.col("outcome") == "kept").drop("outcome", "reason"),
        both.filter(F.col("outcome") == "rejected").drop("outcome"),
    )


def warehouse_deliveries(warehouse: Warehouse, teams: DataFrame) -> DataFrame:
    """Kept deliveries with their match's season and their teams' ids.

    Team names match the register without regard to case and outer white
    space; of several ids the smallest counts, and NULL stands for none.
    """
    ids = teams.groupBy(team_key("team_name").alias("_name")).agg(F.min("team_id").alias("_id"))

    def with_team(rows: DataFrame, side: str) -> DataFrame:
        named = ids.select(F.col("_name").alias(f"_{side}"), F.col("_id").alias(f"{side}_team_id"))
        return rows.join(named, team_key(f"team_{side}") == F.col(f"_{side}"), "left")

    seasons = warehouse.matches.select("match_id", "season_year")
    narrow = [c for c in SHOWN if c in DELIVERY_COLUMNS]
    rows = warehouse.deliveries.select("match_id", "team_batting", "team_bowling", *narrow)
    rows = with_team(with_team(rows, "batting"), "bowling")
    return rows.join(seasons, "match_id").select("match_id", "season_year", *SHOWN)


CLEAN_WAREHOUSE_LOAD_SQL = f"""
WITH m AS (SELECT match_id, arg_max(season_year, match_sk) AS season_year FROM matches GROUP BY 1),
a AS (SELECT DISTINCT match_id, player_id FROM player_match
      WHERE match_id IN (SELECT match_id FROM m) AND player_id IN (SELECT player_id FROM players)),
t AS (SELECT {team_sql("team_name")} AS name, MIN(team_id) AS id FROM teams GROUP BY 1),
b AS (SELECT DISTINCT * FROM ball_by_ball)
SELECT b.match_id, m.season_year, b.innings_no, b.over_id, b.ball_id, bat.id AS batting_team_id,
       bowl.id AS bowling_team_id, b.striker, b.non_striker, b.bowler, b.player_out, b.runs_scored,
       b.extra_runs, b.wides, b.noballs, b.bowler_wicket
FROM b JOIN m ON b.match_id = m.match_id
JOIN a AS s ON s.match_id = b.match_id AND s.player_id = b.striker
JOIN a AS o ON o.match_id = b.match_id AND o.player_id = b.bowler
LEFT JOIN t AS bat ON bat.name = {team_sql("b.team_batting")}
LEFT JOIN t AS bowl ON bowl.name = {team_sql("b.team_bowling")}
"""
