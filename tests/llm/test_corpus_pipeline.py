"""The stages of the corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")


def test_stages_keep_the_columns_and_pack_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, distinct = docs.columns, docs.select("text").distinct().count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
    kept = {row.doc_id for row in docs.select("doc_id").collect()}
    assert 0 < len(kept) <= distinct
    pieces = corpus_pipeline.run(spark, small_dir)
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == kept


def test_pipeline_on_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0
