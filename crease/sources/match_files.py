"""Match files: one nested document per match, read into flat deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from crease.sources.schemas import DELIVERY_SCHEMA

BALL_COLUMNS = [
    "ball_id", "match_date", "team_batting", "team_bowling", "striker", "non_striker", "bowler", "runs_scored", "extra_runs",
    "wides", "noballs", "byes", "legbyes", "penalty", "out_type", "player_out", "fielders", "bowler_wicket",
]


def _struct(*columns: str) -> StructType:
    return StructType([DELIVERY_SCHEMA[c] for c in columns])


OVER_SCHEMA = _struct("over_id").add("deliveries", ArrayType(_struct(*BALL_COLUMNS)))
INNINGS_SCHEMA = _struct("innings_no").add("overs", ArrayType(OVER_SCHEMA))
MATCH_FILE_SCHEMA = _struct("match_id").add("innings", ArrayType(INNINGS_SCHEMA))


def read_match_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per delivery of the match documents (JSON, one per line) in ``path``.

    A document has a ``match_id`` and ``innings``; an innings its
    ``innings_no`` and ``overs``; an over its ``over_id`` and ``deliveries``.
    All may stand in any order.  A missing field is NULL, while an empty text
    stays empty.  A document without deliveries gives no rows.
    """
    documents = spark.read.schema(MATCH_FILE_SCHEMA).json(path)
    innings = documents.select("match_id", F.explode("innings").alias("i"))
    overs = innings.select("match_id", "i.innings_no", F.explode("i.overs").alias("o"))
    balls = overs.select("match_id", "innings_no", "o.over_id", F.explode("o.deliveries").alias("b"))
    return balls.select("match_id", "innings_no", "over_id", "b.*")
