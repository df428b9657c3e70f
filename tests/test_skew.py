"""Results stay exact when one match holds over a third of all deliveries.

The skewed tables copy one match's deliveries many times.  Broadcasts are
switched off and the skew thresholds set tiny, so the shuffle joins and
adaptive skew splitting that large inputs would use run here too.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crease.plans import jobs, quality, reports, scorecards, seasons, warehouse
from crease.sources.tables import read_table
from tests.compare import assert_same_rows, duck

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="crease-skew-"), "tables")
    b = read_table(spark, small_dir, "ball_by_ball")
    hot = b.agg(F.min("match_id")).first()[0]
    copies = b.filter(F.col("match_id") == hot).withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(60))))
    skewed = b.unionByName(copies.drop("_c"))
    skewed.write.parquet(f"{out}/ball_by_ball.parquet")
    for name in ("matches", "player_match", "players", "teams"):
        read_table(spark, small_dir, name).write.parquet(f"{out}/{name}.parquet")
    total = spark.read.parquet(f"{out}/ball_by_ball.parquet")
    share = total.filter(F.col("match_id") == hot).count() / total.count()
    assert share > 1 / 3
    return out


@pytest.fixture
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = {
    "season_batting_leaders": reports.SEASON_BATTING_LEADERS_SQL,
    "batting_in_wins": reports.BATTING_IN_WINS_SQL,
    "powerplay_economy": reports.POWERPLAY_ECONOMY_SQL,
    "venue_scoring": reports.VENUE_SCORING_SQL,
    "enrich_deliveries": None,
    "batting_scorecard": scorecards.BATTING_SCORECARD_SQL,
    "season_team_runs_rollup": seasons.SEASON_TEAM_RUNS_ROLLUP_SQL,
    "delivery_key_repeats": quality.DELIVERY_KEY_REPEATS_SQL,
    "orphan_deliveries": quality.ORPHAN_DELIVERIES_SQL,
    "deduplicate_deliveries": quality.DEDUPLICATE_DELIVERIES_SQL,
    "clean_warehouse_load": warehouse.CLEAN_WAREHOUSE_LOAD_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_skew(spark, skewed_dir, skew_conf, name):
    from crease.operators.enrich import ENRICH_DELIVERIES_SQL

    sql = CASES[name] or ENRICH_DELIVERIES_SQL
    assert_same_rows(getattr(jobs, name)(spark, skewed_dir), duck(skewed_dir), sql)


def final_plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_hot_match_is_split_in_the_join_back(spark, skewed_dir, skew_conf):
    df = jobs.enrich_deliveries(spark, skewed_dir)
    df.collect()
    plan = final_plan(df)
    assert "isFinalPlan=true" in plan and "skew=true" in plan


def test_hot_match_is_collapsed_before_player_joins(spark, skewed_dir, skew_conf):
    df = jobs.season_batting_leaders(spark, skewed_dir)
    df.collect()
    plan = final_plan(df)
    # The per-match aggregate leaves no hot partition for the joins to split.
    assert "isFinalPlan=true" in plan and "skew=true" not in plan
