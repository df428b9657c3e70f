"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept,
and the data folder.  All but the last return the columns of ``documents``;
each result is written as Parquet and reread by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import exact_copies, language, near_copies, packing, queries
from crease.llm.support import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return language.drop_unknown_languages(docs, declared=F.col("lang"), host=F.col("source"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    return near_copies.drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return queries.pseudonymise(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left; one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("pseudonyms", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
