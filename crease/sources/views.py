"""Registering DataFrames as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(**tables: DataFrame) -> dict[str, DataFrame]:
    """Register each DataFrame as a temporary view under its keyword name.

    Only the tables given are registered, so a missing table (for example a
    team table no report reads) cannot stop a run.  Views are logical plans,
    not stored copies.
    """
    for name, df in tables.items():
        if df is not None:
            df.createOrReplaceTempView(name)
    return {name: df for name, df in tables.items() if df is not None}
