"""CSV readers for the feed's exports.

The strict readers mirror how the exports are usually loaded: a headered
CSV folder read with the declared schema.  Columns bind by position (the
header names are ignored), an empty cell is NULL, and a cell that does not
parse as its column's type becomes NULL without failing the job.

The lenient reader is for exports whose cells may hold free text: every
cell is read as text and converted column by column with a per-cell
fallback to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from crease.sources.schemas import (
    APPEARANCE_SCHEMA,
    DELIVERY_SCHEMA,
    MATCH_SCHEMA,
    PLAYER_SCHEMA,
    TEAM_SCHEMA,
)


def read_csv_export(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read a headered CSV export with a declared schema, never inferring one.

    ``PERMISSIVE`` mode turns an unparseable cell into NULL and keeps the
    row; extra reader options are passed through unchanged.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_deliveries(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Ball-by-ball export to its 48 typed columns."""
    return read_csv_export(spark, path, DELIVERY_SCHEMA, **options)


def read_matches(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Match export to its 17 typed columns."""
    return read_csv_export(spark, path, MATCH_SCHEMA, **options)


def read_appearances(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Player appearance export to its 22 typed columns, one decimal(20,0)."""
    return read_csv_export(spark, path, APPEARANCE_SCHEMA, **options)


def read_players(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Player export to its 7 typed columns."""
    return read_csv_export(spark, path, PLAYER_SCHEMA, **options)


def read_teams(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Team register export to its 4 typed columns."""
    return read_csv_export(spark, path, TEAM_SCHEMA, **options)


def _as_text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


# What a cell must look like to be converted; a cast alone would also take
# tabs around a value, and yes or t for true.  The line end is one that a quoted
# cell may hold.
INTEGER = r"^ *[+-]?[0-9]+\r?\n? *\z"
BOOLEAN = r"(?i)^ *(true|false|0|1) *\z"
DATE = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
MISSING = r"(?i)^( *null *)?\z"


def _convert_cell(raw: Column, data_type) -> Column:
    """Convert one text cell to ``data_type``; NULL when it cannot be read.

    One pattern and one cast per cell keep the code generated for a whole
    delivery below 8,000 bytes.  The JVM never compiles a longer method, and
    interpreting it takes several times as long.
    """
    if isinstance(data_type, (IntegerType, LongType)):
        return F.when(raw.rlike(INTEGER), raw.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(raw.rlike(BOOLEAN), raw.try_cast(data_type))
    if isinstance(data_type, DateType):
        return F.when(raw.rlike(DATE), raw.try_cast(data_type))
    return F.when(~raw.rlike(MISSING), raw if isinstance(data_type, StringType) else F.trim(raw).try_cast(data_type))


def read_lenient(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read every cell as text, then convert each with a fallback to NULL.

    Integers and ``yyyy-MM-dd`` dates may carry outer spaces; booleans are
    true/false/1/0 in any case; the text NULL (any case) or an empty cell is
    NULL in every column, strings included.  The job never fails on a cell
    and keeps every data line.
    """
    reader = spark.read.schema(_as_text_schema(schema)).option("header", "true").option(
        "mode", "PERMISSIVE"
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    text = reader.csv(path)
    return text.select(
        *[_convert_cell(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    )


def lenient_delivery_reader(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Ball-by-ball export with possibly malformed cells, read leniently."""
    return read_lenient(spark, path, DELIVERY_SCHEMA, **options)
