"""Physical plans: pushdown, pruning, no Python, no cross products, top-k."""

from __future__ import annotations

import pytest

from crease.operators import versions
from crease.plans import jobs, warehouse
from crease.sources.tables import load_tables


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    "season_batting_leaders", "powerplay_economy", "toss_outcomes", "batting_in_wins",
    "venue_scoring", "team_toss_performance", "batting_scorecard", "season_team_runs_rollup",
    "team_name_variants", "orphan_deliveries", "delivery_key_repeats", "phase_run_rates",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cross_product(spark, sf_dir, name):
    text = formatted(getattr(jobs, name)(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


@pytest.mark.parametrize("name", ["season_batting_leaders", "powerplay_economy", "batting_in_wins", "venue_scoring"])
def test_default_reports_use_no_window(spark, sf_dir, name):
    assert "Window" not in formatted(getattr(jobs, name)(spark, sf_dir))


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    text = formatted(jobs.powerplay_economy(spark, sf_dir))
    assert "EqualTo(wides,0)" in text and "EqualTo(noballs,0)" in text
    assert "LessThanOrEqual(over_id,6)" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<match_id")][0]
    assert "team_batting" not in scan and "out_type" not in scan


def test_deliveries_are_aggregated_before_the_player_join(spark, sf_dir):
    text = formatted(jobs.season_batting_leaders(spark, sf_dir))
    assert "partial_sum(runs_scored" in text


@pytest.mark.parametrize(
    "name", ["powerplay_economy_top5", "most_economical_bowlers", "top_scorers_in_wins", "toss_outcomes_first5"]
)
def test_top_k_is_take_ordered(spark, sf_dir, name):
    assert "TakeOrderedAndProject" in formatted(getattr(jobs, name)(spark, sf_dir))


@pytest.mark.parametrize("name", ["orphan_deliveries", "data_quality_summary"])
def test_quality_reports_scan_deliveries_twice(spark, sf_dir, name):
    plan = formatted(getattr(jobs, name)(spark, sf_dir))
    assert len([x for x in plan.splitlines() if x.startswith("Location") and "ball_by_ball" in x]) == 2


def test_quality_summary_never_shuffles_whole_deliveries(spark, sf_dir):
    lines = formatted(jobs.data_quality_summary(spark, sf_dir)).splitlines()
    shuffled = [lines[at + 1] for at, line in enumerate(lines) if "Exchange" in line and at + 1 < len(lines) and lines[at + 1].startswith("Input")]
    assert shuffled and not any("keeper_catch" in line for line in shuffled)


def test_repeats_are_counted_without_shuffling_whole_deliveries(spark, sf_dir):
    lines = formatted(jobs.delivery_key_repeats(spark, sf_dir)).splitlines()
    shuffled = [lines[at + 1] for at, line in enumerate(lines) if "Exchange" in line and at + 1 < len(lines) and lines[at + 1].startswith("Input")]
    assert shuffled and not any("keeper_catch" in line for line in shuffled)


@pytest.mark.parametrize("name", ["orphan_deliveries", "data_quality_summary", "player_season_profiles"])
def test_deliveries_are_dealt_into_tasks_of_bounded_size(spark, sf_dir, name, monkeypatch):
    monkeypatch.setattr(versions, "TASK_ROWS", 1000)
    tasks = spark.read.parquet(f"{sf_dir}/ball_by_ball.parquet").count() // 1000
    assert f", {tasks}), REPARTITION_BY_NUM" in formatted(getattr(jobs, name)(spark, sf_dir))


@pytest.fixture
def no_broadcast(spark):
    """Plans as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_running_totals_reach_whole_deliveries_without_sorting_them(spark, sf_dir, no_broadcast):
    plan = formatted(jobs.enrich_deliveries(spark, sf_dir))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_load_shuffles_whole_deliveries_once(spark, sf_dir, no_broadcast, monkeypatch):
    monkeypatch.setattr(versions, "TASK_ROWS", 1000)
    t = load_tables(spark, sf_dir)
    lines = formatted(warehouse.sorted_deliveries(t.deliveries, t.matches, t.appearances)).splitlines()
    shuffled = [lines[at + 1] for at, line in enumerate(lines[:-1]) if ") Exchange" in line and lines[at + 1].startswith("Input")]
    assert len([line for line in shuffled if "keeper_catch" in line]) == 1


def test_a_load_never_sorts_whole_deliveries(spark, sf_dir, no_broadcast):
    t = load_tables(spark, sf_dir)
    lines = formatted(warehouse.sorted_deliveries(t.deliveries, t.matches, t.appearances)).splitlines()
    assert not any(") Sort" in line and "keeper_catch" in lines[at + 1] for at, line in enumerate(lines[:-1]))


def test_appearances_are_never_broadcast_to_find_who_played_together(spark, sf_dir):
    lines = formatted(jobs.player_identity_links(spark, sf_dir)).splitlines()
    sent = [lines[at + 1] for at, line in enumerate(lines[:-1]) if ") BroadcastExchange" in line and lines[at + 1].startswith("Input")]
    assert not any("match_id" in line for line in sent)


def test_recent_form_deals_out_deliveries_once(spark, sf_dir):
    assert formatted(jobs.player_recent_form(spark, sf_dir)).count("REPARTITION_BY_NUM") == 1
