"""Session helpers and the command-line runner."""

from __future__ import annotations

import os
import tempfile

from crease.__main__ import main
from crease.plans.analysis_run import REPORT_SQL
from crease.session import new_output_dir, shared_dir
from crease.sources.tables import read_table


def test_output_dirs_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert first != second
    assert first.startswith(base.rstrip("/")) and second.startswith(base.rstrip("/"))


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "venue_scoring" in listed and "team_season_ratings" in listed


def test_cli_writes_a_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="crease-cli-"), "venues")
    assert main(["venue_scoring", small_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["venue_name", "average_score", "highest_score"]
    assert written.count() > 0


def test_cli_runs_a_streaming_job_in_a_given_folder(spark, small_dir):
    base = tempfile.mkdtemp(prefix="crease-cli-")
    for run in ("first", "second"):
        args = ["stream_innings_totals", small_dir, "--work-dir", f"{base}/work", "--output", f"{base}/{run}"]
        assert main(args) == 0
    first, second = (spark.read.parquet(f"{base}/{run}") for run in ("first", "second"))
    assert first.count() > 0 and first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_cli_runs_the_whole_analysis_on_csv_exports(spark, small_dir):
    base = tempfile.mkdtemp(prefix="crease-cli-")
    exports = []
    for name in ("ball_by_ball", "matches", "player_match", "players"):
        exports.append(f"{base}/{name}")
        read_table(spark, small_dir, name).write.option("header", "true").csv(exports[-1])
    assert main(["full_analysis_run", "--csv", *exports, "--output", f"{base}/out"]) == 0
    assert sorted(os.listdir(f"{base}/out")) == sorted(REPORT_SQL)
    assert spark.read.parquet(f"{base}/out/venue_scoring").count() > 0
