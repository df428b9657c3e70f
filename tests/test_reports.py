"""Reports against DuckDB statements of the expected result on the sf0.01 tables."""

from __future__ import annotations

import pytest

from crease.plans import jobs, reports
from tests.compare import assert_same_rows, duck

CASES = {
    "season_batting_leaders": (jobs.season_batting_leaders, reports.SEASON_BATTING_LEADERS_SQL),
    "season_batting_leaders_by_player": (
        jobs.season_batting_leaders_by_player,
        reports.SEASON_BATTING_LEADERS_BY_PLAYER_SQL,
    ),
    "season_top_batsmen": (jobs.season_top_batsmen, reports.SEASON_TOP_BATSMEN_SQL),
    "powerplay_economy": (jobs.powerplay_economy, reports.POWERPLAY_ECONOMY_SQL),
    "powerplay_economy_true_wickets": (
        jobs.powerplay_economy_true_wickets,
        reports.POWERPLAY_ECONOMY_TRUE_WICKETS_SQL,
    ),
    "death_overs_economy": (jobs.death_overs_economy, reports.DEATH_OVERS_ECONOMY_SQL),
    "powerplay_economy_top5": (jobs.powerplay_economy_top5, reports.POWERPLAY_ECONOMY_TOP5_SQL),
    "most_economical_bowlers": (jobs.most_economical_bowlers, reports.MOST_ECONOMICAL_BOWLERS_SQL),
    "toss_outcomes": (jobs.toss_outcomes, reports.TOSS_OUTCOMES_SQL),
    "toss_outcomes_first5": (jobs.toss_outcomes_first5, reports.TOSS_OUTCOMES_FIRST5_SQL),
    "toss_outcome_counts": (jobs.toss_outcome_counts, reports.TOSS_OUTCOME_COUNTS_SQL),
    "team_toss_performance": (jobs.team_toss_performance, reports.TEAM_TOSS_PERFORMANCE_SQL),
    "toss_performance_either_side": (
        jobs.toss_performance_either_side,
        reports.TOSS_PERFORMANCE_EITHER_SIDE_SQL,
    ),
    "batting_in_wins": (jobs.batting_in_wins, reports.BATTING_IN_WINS_SQL),
    "batting_in_wins_per_innings": (
        jobs.batting_in_wins_per_innings,
        reports.BATTING_IN_WINS_PER_INNINGS_SQL,
    ),
    "batting_in_wins_top5": (jobs.batting_in_wins_top5, reports.BATTING_IN_WINS_TOP5_SQL),
    "top_scorers_in_wins": (jobs.top_scorers_in_wins, reports.TOP_SCORERS_IN_WINS_SQL),
    "match_run_totals": (jobs.match_run_totals, reports.MATCH_RUN_TOTALS_SQL),
    "venue_scoring": (jobs.venue_scoring, reports.VENUE_SCORING_SQL),
    "innings_runs": (jobs.innings_runs, reports.INNINGS_RUNS_SQL),
    "innings_runs_all_deliveries": (
        jobs.innings_runs_all_deliveries,
        reports.INNINGS_RUNS_ALL_DELIVERIES_SQL,
    ),
    "running_totals_per_ball": (jobs.running_totals_per_ball, reports.RUNNING_TOTALS_PER_BALL_SQL),
}


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf_dir, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), con, sql)


@pytest.mark.parametrize("name", ["powerplay_economy", "batting_in_wins", "season_batting_leaders"])
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck(odd), sql)
