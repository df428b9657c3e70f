"""The whole job from CSV exports: SQL reports equal the DataFrame reports."""

from __future__ import annotations

import os
import tempfile

import pytest

from crease.plans import analysis_run, reports
from crease.sources.tables import load_tables
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def run(spark, small_dir):
    base = tempfile.mkdtemp(prefix="crease-run-")
    t = load_tables(spark, small_dir)
    paths = {}
    for name, df in [("b", t.deliveries), ("m", t.matches), ("pm", t.appearances), ("p", t.players)]:
        paths[name] = os.path.join(base, name)
        df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false"
        ).csv(paths[name])
    return t, analysis_run.full_analysis_run(spark, paths["b"], paths["m"], paths["pm"], paths["p"])


def test_views_are_registered_without_a_team_table(spark, run):
    names = {t.name for t in spark.catalog.listTables()}
    assert {"ball_by_ball", "match", "player_match", "player"} <= names


def test_sql_reports_equal_dataframe_reports(run):
    t, result = run
    expected = {
        "season_batting_leaders": reports.season_batting_leaders(t.deliveries, t.matches, t.appearances, t.players),
        "powerplay_economy": reports.powerplay_economy(t.deliveries, t.appearances, t.players),
        "toss_outcomes": reports.toss_outcomes(t.matches),
        "batting_in_wins": reports.batting_in_wins(t.deliveries, t.matches, t.appearances, t.players),
        "venue_scoring": reports.venue_scoring(t.deliveries, t.matches),
        "team_toss_performance": reports.team_toss_performance(t.matches),
    }
    for name, df in expected.items():
        got = result.reports[name]
        assert got.columns == df.columns, name
        assert [f.dataType for f in got.schema.fields] == [f.dataType for f in df.schema.fields], name
        # Both are sorted with the same keys and tie-breakers.
        assert rows_of_spark(got) == rows_of_spark(df), name


def test_summary_counts_every_report(run):
    _, result = run
    summary = {r.report: r.rows for r in result.summary.collect()}
    assert summary == {name: df.count() for name, df in result.reports.items()}


def test_delivery_reports_scan_the_deliveries_once(spark, run):
    t, result = run
    for name in ("season_batting_leaders", "powerplay_economy", "batting_in_wins", "venue_scoring"):
        plan = result.reports[name]._jdf.queryExecution().optimizedPlan().toString()
        scans = [line for line in plan.splitlines() if "Relation" in line and "runs_scored" in line]
        assert len(scans) == 1, (name, plan)
