"""Property test: on random small leagues, reports equal their DuckDB statements.

The generated tables are made up for the test and deliberately dirty:
repeated match, appearance and player rows, orphan keys, NULL runs, NULL
extras flags and NULL wicket flags, so the per-match pre-aggregation of the
reports is checked against a plain row-by-row statement of the result.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crease.operators import enrich
from crease.plans import jobs, quality, reports, scorecards, seasons, teams
from crease.sources.schemas import APPEARANCE_SCHEMA, DELIVERY_SCHEMA, MATCH_SCHEMA, PLAYER_SCHEMA
from tests import golden
from tests.compare import assert_same_rows, duck

MATCHES = st.integers(1, 3)
PLAYERS = st.integers(1, 5)
maybe = st.one_of(st.none(), st.integers(0, 1))

delivery = st.tuples(
    MATCHES, st.integers(1, 2), st.integers(1, 8), st.integers(1, 3), PLAYERS, PLAYERS,
    st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 2), maybe, maybe,
    st.one_of(st.none(), st.booleans()), st.one_of(st.none(), PLAYERS),
    st.sampled_from(["A", "a ", "B"]), st.sampled_from(["caught", " Bowled", "Not Applicable", None]),
)
match = st.tuples(MATCHES, st.sampled_from(["North", "South"]), st.sampled_from(["A", "B", None]))
appearance = st.tuples(MATCHES, PLAYERS, st.sampled_from(["A", "B", "A "]), st.one_of(st.none(), st.integers(18, 40)))
player = st.tuples(PLAYERS, st.sampled_from(["Al Ray", "AL-RAY", "Bo 2", "Zoë", None]))


def write_league(spark, deliveries, matches, appearances, players) -> str:
    folder = os.path.join(tempfile.mkdtemp(prefix="crease-prop-"), "t")
    b_cols = ["match_id", "innings_no", "over_id", "ball_id", "striker", "bowler", "runs_scored",
              "extra_runs", "wides", "noballs", "bowler_wicket", "player_out", "team_batting", "out_type"]
    b_rows = [r + (r[5] + 10, "X", dt.date(2020, 1, 1)) for r in deliveries]
    golden.frame(spark, DELIVERY_SCHEMA, b_cols + ["non_striker", "team_bowling", "match_date"], b_rows).write.parquet(
        f"{folder}/ball_by_ball.parquet"
    )
    m_rows = [(i, mid, "A", "B", venue, "A", winner, "bat", 2020 + mid) for i, (mid, venue, winner) in enumerate(matches)]
    golden.frame(
        spark, MATCH_SCHEMA,
        ["match_sk", "match_id", "team1", "team2", "venue_name", "toss_winner", "match_winner", "toss_name", "season_year"],
        m_rows,
    ).write.parquet(f"{folder}/matches.parquet")
    pm_rows = [(i, mid, pid, team, age, 2020) for i, (mid, pid, team, age) in enumerate(appearances)]
    golden.frame(
        spark, APPEARANCE_SCHEMA,
        ["player_match_sk", "match_id", "player_id", "player_team", "age_as_on_match", "season_year"],
        pm_rows,
    ).write.parquet(f"{folder}/player_match.parquet")
    p_rows = [(i, pid, name) for i, (pid, name) in enumerate(players)]
    golden.frame(spark, PLAYER_SCHEMA, ["player_sk", "player_id", "player_name"], p_rows).write.parquet(
        f"{folder}/players.parquet"
    )
    return folder


CASES = [
    (jobs.season_batting_leaders, reports.SEASON_BATTING_LEADERS_SQL),
    (jobs.batting_in_wins, reports.BATTING_IN_WINS_SQL),
    (jobs.batting_in_wins_per_innings, reports.BATTING_IN_WINS_PER_INNINGS_SQL),
    (jobs.venue_scoring, reports.VENUE_SCORING_SQL),
    (jobs.running_totals_per_ball, reports.RUNNING_TOTALS_PER_BALL_SQL),
    (jobs.batting_scorecard, scorecards.BATTING_SCORECARD_SQL),
    (jobs.bowler_spells, scorecards.BOWLER_SPELLS_SQL),
    (jobs.batting_averages, seasons.BATTING_AVERAGES_SQL),
    (jobs.veteran_batting_comparison, seasons.VETERAN_BATTING_COMPARISON_SQL),
    (jobs.extras_conceded_by_team, seasons.EXTRAS_CONCEDED_BY_TEAM_SQL),
    (jobs.enrich_deliveries, enrich.ENRICH_DELIVERIES_SQL),
    (jobs.innings_summary, scorecards.INNINGS_SUMMARY_SQL),
    (jobs.innings_over_progression, scorecards.INNINGS_OVER_PROGRESSION_SQL),
    (jobs.runs_pivot_by_over, seasons.RUNS_PIVOT_BY_OVER_SQL),
    (jobs.season_team_runs_rollup, seasons.SEASON_TEAM_RUNS_ROLLUP_SQL),
    (jobs.delivery_key_repeats, quality.DELIVERY_KEY_REPEATS_SQL),
    (jobs.orphan_deliveries, quality.ORPHAN_DELIVERIES_SQL),
    (jobs.orphan_appearances, quality.ORPHAN_APPEARANCES_SQL),
    (jobs.duplicate_dimension_keys, quality.DUPLICATE_DIMENSION_KEYS_SQL),
    (jobs.merged_player_names, quality.MERGED_PLAYER_NAMES_SQL),
    (jobs.bowling_scorecard, scorecards.BOWLING_SCORECARD_SQL),
    (jobs.high_impact_summary, scorecards.HIGH_IMPACT_SUMMARY_SQL),
    (jobs.batter_bowler_matchups, scorecards.BATTER_BOWLER_MATCHUPS_SQL),
    (jobs.season_bowling_leaders, seasons.SEASON_BOWLING_LEADERS_SQL),
    (jobs.bowling_averages, seasons.BOWLING_AVERAGES_SQL),
    (jobs.boundary_counts, seasons.BOUNDARY_COUNTS_SQL),
    (jobs.phase_run_rates, seasons.PHASE_RUN_RATES_SQL),
    (jobs.dismissal_type_counts, seasons.DISMISSAL_TYPE_COUNTS_SQL),
    (jobs.innings_runs, reports.INNINGS_RUNS_SQL),
    (jobs.match_run_totals, reports.MATCH_RUN_TOTALS_SQL),
    (jobs.data_quality_summary, quality.DATA_QUALITY_SUMMARY_SQL),
]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    deliveries=st.lists(delivery, min_size=1, max_size=40),
    matches=st.lists(match, min_size=1, max_size=5),
    appearances=st.lists(appearance, min_size=1, max_size=12),
    players=st.lists(player, min_size=1, max_size=7),
)
def test_reports_equal_their_statements_on_random_leagues(spark, deliveries, matches, appearances, players):
    folder = write_league(spark, deliveries, matches, appearances, players)
    con = duck(folder)
    for job, sql in CASES:
        assert_same_rows(job(spark, folder), con, sql)


TEAM_TEXT = st.sampled_from(["A", "a ", "B", " b", "C"])
match_row = st.tuples(
    st.integers(1, 4),
    st.sampled_from(["North", "South", None]),
    TEAM_TEXT,
    TEAM_TEXT,
    TEAM_TEXT,
    st.one_of(st.none(), TEAM_TEXT),
    st.sampled_from(["bat", "field", None]),
    st.one_of(st.none(), st.integers(0, 150)),
    st.sampled_from(["runs", "wickets", None]),
    st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2020, 12, 31))),
    st.sampled_from(["P One", " P One", "Q", None]),
)
captain_row = st.tuples(st.integers(1, 4), PLAYERS, TEAM_TEXT, st.sampled_from(["Cap A", "Cap A ", "cap b", None]))

MATCH_CASES = [
    (jobs.toss_outcomes, reports.TOSS_OUTCOMES_SQL),
    (jobs.toss_outcome_counts, reports.TOSS_OUTCOME_COUNTS_SQL),
    (jobs.team_toss_performance, reports.TEAM_TOSS_PERFORMANCE_SQL),
    (jobs.toss_performance_either_side, reports.TOSS_PERFORMANCE_EITHER_SIDE_SQL),
    (jobs.head_to_head_records, teams.HEAD_TO_HEAD_RECORDS_SQL),
    (jobs.team_season_standings, teams.TEAM_SEASON_STANDINGS_SQL),
    (jobs.toss_decision_by_venue, teams.TOSS_DECISION_BY_VENUE_SQL),
    (jobs.batting_first_win_share_by_venue, teams.BATTING_FIRST_WIN_SHARE_BY_VENUE_SQL),
    (jobs.captain_records, teams.CAPTAIN_RECORDS_SQL),
    (jobs.man_of_match_awards, teams.MAN_OF_MATCH_AWARDS_SQL),
    (jobs.monthly_match_calendar, teams.MONTHLY_MATCH_CALENDAR_SQL),
    (jobs.win_margin_distribution, teams.WIN_MARGIN_DISTRIBUTION_SQL),
    (jobs.match_result_consistency, quality.MATCH_RESULT_CONSISTENCY_SQL),
    (jobs.player_career_span, seasons.PLAYER_CAREER_SPAN_SQL),
]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(matches=st.lists(match_row, min_size=1, max_size=10), captains=st.lists(captain_row, min_size=1, max_size=10))
def test_match_reports_equal_their_statements(spark, matches, captains):
    folder = os.path.join(tempfile.mkdtemp(prefix="crease-prop-"), "t")
    m_cols = ["match_id", "venue_name", "team1", "team2", "toss_winner", "match_winner", "toss_name",
              "win_margin", "win_type", "match_date", "manofmach"]
    m_rows = [(i,) + r + (2019 + r[0] % 2,) for i, r in enumerate(matches)]
    # The first row is repeated exactly, as the feed repeats match rows.
    m_rows.append(m_rows[0])
    golden.frame(spark, MATCH_SCHEMA, ["match_sk"] + m_cols + ["season_year"], m_rows).write.parquet(
        f"{folder}/matches.parquet"
    )
    pm_rows = [(i, mid, pid, team, cap, 2019 + mid % 2) for i, (mid, pid, team, cap) in enumerate(captains)]
    golden.frame(
        spark, APPEARANCE_SCHEMA,
        ["player_match_sk", "match_id", "player_id", "player_team", "player_captain", "season_year"],
        pm_rows,
    ).write.parquet(f"{folder}/player_match.parquet")
    con = duck(folder)
    for job, sql in MATCH_CASES:
        assert_same_rows(job(spark, folder), con, sql)
