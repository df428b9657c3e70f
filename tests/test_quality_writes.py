"""Cleaning jobs that write tables keep their promises."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from crease.plans import quality
from crease.sources.schemas import DELIVERY_COLUMNS, DELIVERY_SCHEMA
from crease.sources.tables import read_table
from tests.compare import rows_of_spark


def test_deduplication_is_idempotent_and_repeatable(spark, data_root):
    b = read_table(spark, f"{data_root}/odd", "ball_by_ball")
    base = tempfile.mkdtemp(prefix="crease-dedup-")
    first = quality.write_deduplicated_deliveries(b, os.path.join(base, "first"))
    once = spark.read.schema(DELIVERY_SCHEMA).parquet(first)
    once_rows = Counter(rows_of_spark(once))
    assert sum(once_rows.values()) == b.distinct().count() < b.count()
    assert max(once_rows.values()) == 1
    second = quality.write_deduplicated_deliveries(once, os.path.join(base, "second"))
    twice = spark.read.schema(DELIVERY_SCHEMA).parquet(second)
    assert Counter(rows_of_spark(twice)) == once_rows
    rerun = quality.write_deduplicated_deliveries(b, os.path.join(base, "rerun"))
    again = spark.read.schema(DELIVERY_SCHEMA).parquet(rerun)
    assert Counter(rows_of_spark(again)) == once_rows


def test_writers_never_replace_an_existing_folder(spark, small_dir):
    import pytest
    from pyspark.errors import AnalysisException

    b = read_table(spark, small_dir, "ball_by_ball")
    taken = tempfile.mkdtemp(prefix="crease-taken-")
    with pytest.raises(AnalysisException):
        quality.write_deduplicated_deliveries(b, taken)
    with pytest.raises(AnalysisException):
        quality.write_quarantine_split(b, taken)


def test_quarantine_split_puts_every_row_in_one_table(spark, data_root):
    b = read_table(spark, f"{data_root}/odd", "ball_by_ball")
    clean_path, bad_path = quality.write_quarantine_split(
        b, os.path.join(tempfile.mkdtemp(prefix="crease-quarantine-"), "split")
    )
    clean = spark.read.parquet(clean_path)
    bad = spark.read.parquet(bad_path)
    assert clean.filter(F.col("reason").isNotNull()).count() == 0
    assert bad.filter(F.col("reason").isNull()).count() == 0
    both = rows_of_spark(clean.select(*DELIVERY_COLUMNS)) + rows_of_spark(bad.select(*DELIVERY_COLUMNS))
    assert Counter(both) == Counter(rows_of_spark(b))
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "null_runs", "range", "extras"} and "extras" in reasons


def test_quarantine_rule_order(spark):
    from tests import golden

    # Made-up deliveries, each breaking one or more rules.
    cols = ["match_id", "innings_no", "over_id", "ball_id", "runs_scored", "extra_runs", "wides",
            "noballs", "byes", "legbyes", "penalty"]
    rows = [
        (1, 1, None, 1, None, 0, 0, 0, 0, 0, 0),
        (1, 1, 1, 1, None, 0, 0, 0, 0, 0, 0),
        (1, 1, 21, 1, 9, 5, 0, 0, 0, 0, 0),
        (1, 1, 2, 1, 1, 3, 1, 0, 0, 0, 0),
        (1, 1, 2, 2, 1, 1, 1, 0, 0, 0, 0),
    ]
    b = golden.frame(spark, DELIVERY_SCHEMA, cols, rows)
    got = [r.reason for r in quality.flag_deliveries(b).orderBy("over_id", "ball_id", "runs_scored").collect()]
    assert sorted(got, key=str) == sorted(["null_key", "null_runs", "range", "extras", None], key=str)


def test_quarantine_of_clean_and_of_bad_feeds(spark, small_dir, tmp_path):
    b = read_table(spark, small_dir, "ball_by_ball")
    flagged = quality.flag_deliveries(b)
    for name, condition in (("clean", "reason is null"), ("bad", "reason is not null"), ("none", "false")):
        feed = flagged.filter(condition).drop("reason")
        quality.write_quarantine_split(feed, str(tmp_path / name))
        expected = feed.count() if name == "bad" else 0
        assert quality.read_quarantine(feed, str(tmp_path / name)).count() == expected


def test_deduplication_spreads_rows_over_enough_tasks(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    b = read_table(spark, f"{data_root}/sf0.001", "ball_by_ball")
    quality.write_deduplicated_deliveries(b, str(tmp_path / "once"))
    assert len(list((tmp_path / "once").glob("part-*"))) > b.count() // 200


def test_quarantine_split_writes_without_sorting(spark, small_dir, tmp_path, monkeypatch):
    seen = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) or write(self, path))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    quality.write_quarantine_split(read_table(spark, small_dir, "ball_by_ball"), str(tmp_path / "split"))
    assert seen == ["2"] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
