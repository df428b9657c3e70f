"""A delivery table kept current from exports that may send matches again.

Each export is added as a new load, and nothing already stored is touched; a
match is read from the last load that contains it.  So a load costs as much as
its export, whatever the table's size, a failed one leaves no trace, and
readers see either all of a load or none of it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.schemas import DELIVERY_COLUMNS, DELIVERY_SCHEMA


def _loads(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored rows with the number of their ``load``; None before the first."""
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/load=*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def load_export(export: DataFrame, path: str) -> int:
    """Store an export; each match in it replaces that match's rows.

    Loading the same export once more changes nothing in what is read.
    Returns the number of the load.  Loads must run one after the other.
    """
    stored = _loads(export.sparkSession, path)
    last = stored.agg(F.max("load")).first()[0] if stored is not None else None
    load = (last or 0) + 1
    export.select(*DELIVERY_COLUMNS).write.mode("errorifexists").parquet(f"{path}/load={load}")
    return load


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table as it stands: every match as its last export has it, repeated rows included."""
    stored = _loads(spark, path)
    if stored is None:
        return spark.createDataFrame([], DELIVERY_SCHEMA)
    # Nothing replaces the last load, so only earlier rows have to meet their match's newest load.
    last = stored.agg(F.max("load")).first()[0]
    newest = stored.groupBy("match_id").agg(F.max("load").alias("load"))
    earlier = stored.filter(F.col("load") < F.lit(last)).join(newest, ["match_id", "load"], "left_semi")
    current = stored.filter((F.col("load") == F.lit(last)) & F.col("match_id").isNotNull())
    return current.select(*DELIVERY_COLUMNS).unionByName(earlier.select(*DELIVERY_COLUMNS))


def compact(spark: SparkSession, path: str, new_path: str) -> str:
    """Write the current rows as the first load of a new table, so that reads skip replaced ones."""
    read_current(spark, path).write.mode("errorifexists").parquet(f"{new_path}/load=1")
    return new_path
