"""Hand-computed results on the tiny league of tests/golden.py."""

from __future__ import annotations

import pytest

from crease.operators import aggregates, enrich
from crease.plans import reports
from tests import golden


@pytest.fixture(scope="module")
def t(spark):
    class T:
        b = golden.deliveries(spark)
        m = golden.matches(spark)
        pm = golden.appearances(spark)
        p = golden.players(spark)

    return T


def in_order(df, *cols):
    return [tuple(r) if len(cols) > 1 else r[0] for r in df.orderBy("season").select(*cols).collect()]


def test_legal_deliveries_keep_positions(t):
    assert in_order(enrich.legal_deliveries(t.b), "season") == [1, 2, 4, 5, 6, 8, 9, 10]


def test_running_total_by_over(t):
    out = enrich.running_total_runs(enrich.legal_deliveries(t.b))
    assert in_order(out, "running_total_runs") == [7, 7, 7, 13, 2, 4, 7, None]


def test_running_total_per_ball_shares_ties(t):
    out = enrich.running_total_runs(enrich.legal_deliveries(t.b), per_ball=True)
    assert in_order(out, "running_total_runs") == [1, 7, 7, 13, 2, 4, 7, None]


def test_high_impact(t):
    out = enrich.flag_high_impact(enrich.legal_deliveries(t.b))
    assert in_order(out, "high_impact") == [False, False, True, True, False, False, False, False]


def test_match_enrichment(t):
    rows = enrich.enrich_matches(t.m).orderBy("match_id").collect()
    assert [(r.year, r.month, r.day) for r in rows] == [
        (2016, 4, 9), (2016, 2, 29), (2017, 12, 31), (None, None, None), (2017, 5, 1)
    ]
    assert [r.win_margin_category for r in rows] == ["High", "Medium", "Low", "Low", "Medium"]
    assert [r.toss_match_winner for r in rows] == ["Yes", "Yes", "No", "No", "Yes"]


def test_player_enrichment(t):
    rows = enrich.enrich_players(t.p).orderBy("player_id").collect()
    assert [r.player_name for r in rows] == ["alray", "alray", "zokim", "bo2"]
    assert [(r.batting_hand, r.bowling_skill) for r in rows] == [
        ("Left-hand bat", "unknown"), ("left-hand bat", "Spin"), ("unknown", "Pace"), ("Right-hand bat", "Pace")
    ]
    assert [r.batting_style for r in rows] == ["Right-Handed", "Left-Handed", "Right-Handed", "Right-Handed"]
    folded = enrich.enrich_players(t.p, ignore_case=True).orderBy("player_id").collect()
    assert [r.batting_style for r in folded] == ["Left-Handed", "Left-Handed", "Right-Handed", "Right-Handed"]


def test_cleaning_is_idempotent(t):
    once = enrich.normalize_player_names(t.p)
    twice = enrich.normalize_player_names(once)
    assert once.collect() == twice.collect()


def test_appearance_enrichment(t):
    rows = enrich.enrich_appearances(t.pm, as_of="2020-01-01").orderBy("player_match_sk").collect()
    assert [r.veteran_status for r in rows] == [
        "Veteran", "Non-Veteran", "Non-Veteran", "Non-Veteran", "Veteran", "Veteran", "Non-Veteran"
    ]
    assert [r.years_since_debut for r in rows] == [4, 4, 4, 4, 4, 3, 3]
    debut = enrich.enrich_appearances(t.pm, as_of="2020-01-01", from_debut=True)
    got = {(r.player_match_sk, r.years_since_debut) for r in debut.collect()}
    assert got == {(1, 4), (2, 4), (3, 4), (4, 4), (5, 4), (6, 4), (7, 4)}


def test_innings_runs(t):
    rows = {tuple(r) for r in aggregates.innings_runs(t.b).collect()}
    assert rows == {(1, 1, 13, 3.25), (1, 2, 2, 2.0), (2, 1, 7, 3.5), (3, 1, None, None)}


def test_last_running_total_equals_innings_total(t):
    from pyspark.sql import functions as F

    totals = {(r.match_id, r.innings_no): r.total_runs for r in aggregates.innings_runs(t.b).collect()}
    enriched = enrich.enrich_deliveries(t.b)
    last = enriched.groupBy("match_id", "innings_no").agg(F.max_by("running_total_runs", "over_id").alias("x"))
    assert {(r.match_id, r.innings_no): r.x for r in last.collect()} == totals


def test_toss_outcome_counts(t):
    rows = {tuple(r) for r in aggregates.toss_outcome_counts(t.m).collect()}
    assert rows == {("A", "Won", 1), ("B", "Lost", 1), ("B", "Won", 2)}
    assert sum(r[2] for r in rows) == reports.toss_outcomes(t.m).count()


def test_season_batting_leaders(t):
    rows = [tuple(r) for r in reports.season_batting_leaders(t.b, t.m, t.pm, t.p).collect()]
    assert rows == [("alray", 2016, 13), ("bo2", 2016, 4), ("zokim", 2016, 2), ("alray", 2017, None)]


def test_season_batting_leaders_by_id_keeps_namesakes_apart(t):
    rows = {tuple(r) for r in reports.season_batting_leaders(t.b, t.m, t.pm, t.p, by_id=True).collect()}
    assert (1, "alray", 2016, 7) in rows and (2, "alray", 2016, 6) in rows


def test_powerplay_economy_thresholds(t):
    two = [tuple(r) for r in reports.powerplay_economy(t.b, t.pm, t.p, balls_over=2).collect()]
    assert two == [("zokim", 2.3333333333333335, 4), ("alray", 3.0, 2)]
    three = [tuple(r) for r in reports.powerplay_economy(t.b, t.pm, t.p, balls_over=3).collect()]
    assert three == [("zokim", 2.3333333333333335, 4)]
    true_only = [tuple(r) for r in reports.powerplay_economy(t.b, t.pm, t.p, balls_over=2, true_wickets=True).collect()]
    assert true_only == [("zokim", 2.3333333333333335, 1), ("alray", 3.0, 0)]


def test_toss_outcomes(t):
    rows = [tuple(r) for r in reports.toss_outcomes(t.m).collect()]
    assert rows == [
        (1, "A", "bat", "A", "Won"),
        (2, "B", "field", "B", "Won"),
        (3, "B", "bat", None, "Lost"),
        (5, "B", "field", "B", "Won"),
    ]


def test_batting_in_wins(t):
    rows = [tuple(r) for r in reports.batting_in_wins(t.b, t.m, t.pm, t.p).collect()]
    assert rows == [("bo2", 4.0, 1), ("alray", 3.25, 4)]


def test_batting_in_wins_per_innings(t):
    rows = {tuple(r) for r in reports.batting_in_wins_per_innings(t.b, t.m, t.pm, t.p).collect()}
    # alray: players 1 and 2 each bat one innings in match 1 (7 and 6 runs).
    assert rows == {("bo2", 4.0, 1), ("alray", 6.5, 2)}


def test_venue_scoring(t):
    rows = [tuple(r) for r in reports.venue_scoring(t.b, t.m).collect()]
    assert rows == [("North", 11.0, 15), ("South", None, None)]


def test_team_toss_performance(t):
    rows = {tuple(r) for r in reports.team_toss_performance(t.m).collect()}
    assert rows == {("A", 2, 1), ("B", 2, 1)}
    either = {tuple(r) for r in reports.toss_performance_either_side(t.m).collect()}
    assert either == {("A", 2, 1), ("B", 3, 2)}


def test_bowler_spells_split_on_gaps(spark):
    from crease.plans.scorecards import bowler_spells
    from crease.sources.schemas import DELIVERY_SCHEMA

    # Made-up innings: bowler 7 bowls overs 1, 3, 5, 9 and 11; bowler 8 overs 2 and 4.
    cols = ["match_id", "innings_no", "over_id", "ball_id", "bowler", "runs_scored", "wides", "noballs",
            "bowler_wicket"]
    rows = [(1, 1, o, 1, 7, 1, 0, 0, o == 9) for o in (1, 3, 5, 9, 11)]
    rows += [(1, 1, 3, 2, 7, 4, 1, 0, False), (1, 1, None, 1, 7, 6, 0, 0, True)]
    rows += [(1, 1, o, 1, 8, 2, 0, 0, None) for o in (2, 4)]
    b = golden.frame(spark, DELIVERY_SCHEMA, cols, rows)
    got = {(r.bowler, r.spell): (r.first_over, r.last_over, r.overs, r.balls, r.legal_balls,
                                 r.runs_conceded, r.wickets) for r in bowler_spells(b).collect()}
    assert got == {
        (7, 1): (1, 5, 3, 4, 3, 8, 0),
        (7, 2): (9, 11, 2, 2, 2, 2, 1),
        (8, 1): (2, 4, 2, 2, 2, 4, 0),
    }


def test_runs_pivot_keeps_teams_without_counted_overs(spark):
    from crease.plans.seasons import runs_pivot_by_over
    from crease.sources.schemas import DELIVERY_SCHEMA

    # Made-up rows: team Y batted only in a NULL over and an over 21.
    cols = ["match_id", "innings_no", "over_id", "ball_id", "team_batting", "runs_scored", "extra_runs"]
    rows = [(1, 1, 1, 1, "X ", 4, 1), (1, 2, None, 1, "Y", 6, 0), (1, 2, 21, 1, "y", 2, 0)]
    b = golden.frame(spark, DELIVERY_SCHEMA, cols, rows)
    got = {r.team: r for r in runs_pivot_by_over(b, golden.matches(spark)).collect()}
    assert set(got) == {"x", "y"}
    assert got["x"].over_1 == 5 and got["x"].over_2 == 0
    assert all(got["y"][f"over_{o}"] == 0 for o in range(1, 21))
