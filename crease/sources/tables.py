"""Loading the feed's tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crease.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The schema is supplied, not inferred, so the scan reads only the columns
    a query uses and pushes filters into the Parquet reader.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """The feed's tables as lazy DataFrames."""

    deliveries: DataFrame
    matches: DataFrame
    appearances: DataFrame
    players: DataFrame
    teams: DataFrame | None


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Bind the tables of ``data_dir``; nothing is read until an action.

    The four feed tables are required.  The team register is optional, as
    many feeds have none: ``teams`` is None when it is missing, and only
    the reports that need it fail.
    """
    try:
        teams = read_table(spark, data_dir, "teams")
    except AnalysisException:
        teams = None
    return Tables(
        deliveries=read_table(spark, data_dir, "ball_by_ball"),
        matches=read_table(spark, data_dir, "matches"),
        appearances=read_table(spark, data_dir, "player_match"),
        players=read_table(spark, data_dir, "players"),
        teams=teams,
    )
