"""Reports on small written-out tables, with results worked out by hand.

All teams, players and scores are made up for the tests.
"""

from __future__ import annotations

from crease.plans import quality, scorecards, teams
from crease.sources.schemas import APPEARANCE_SCHEMA, DELIVERY_SCHEMA, MATCH_SCHEMA, PLAYER_SCHEMA
from tests.golden import frame

MATCH = ["match_sk", "match_id", "team1", "team2", "season_year", "match_winner"]
MATCHES = [
    (1, 1, " Lions", "Bears", 2020, "Lions"),
    (1, 1, " Lions", "Bears", 2020, "Lions"),  # an exact repeat counts once
    (2, 2, "Bears", "Lions", 2020, None),
    (3, 3, "Lions", "Bears", 2020, "Owls"),  # the winner did not play
    (4, 4, "Lions", "Owls", 2021, "owls "),
]
APPEARANCE = ["match_id", "player_id", "player_team", "player_captain"]
APPEARANCES = [
    (1, 1, "Lions", " Ada "),
    (1, 2, "lions", "Ada"),
    (1, 4, "Bears", None),
    (2, 1, "Lions", "Ada"),
    (4, 1, "Lions", "Ada"),
    (4, 3, "Owls", "Bo"),
    (9, 3, "Owls", "Bo"),  # match 9 has no row
]
BALL = ["match_id", "innings_no", "over_id", "ball_id", "striker", "bowler", "runs_scored",
        "wides", "noballs", "player_out", "bowler_wicket"]
BALLS = [
    (1, 1, 1, 1, 10, 20, 4, 0, 0, None, False),
    (1, 1, 1, 1, 10, 20, 4, 0, 0, None, False),
    (1, 1, 1, 2, 10, 20, 0, 2, 0, None, False),
    (1, 1, 1, 3, 11, 20, 6, 0, 1, None, False),
    (1, 1, 1, 4, 11, 20, None, None, 0, None, None),
    (1, 1, 1, 5, 10, 20, 0, 0, 0, 11, False),  # the non-striker is run out
    (1, 1, 2, 1, 10, 21, 1, 0, 0, 10, True),
    (1, 1, 2, 2, 12, 21, 0, 1, 0, None, False),
]


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_standings(spark):
    table = rows(teams.team_season_standings(frame(spark, MATCH_SCHEMA, MATCH, MATCHES)))
    assert table == {
        (2020, "lions", 3, 1, 1, 1, 3),
        (2020, "bears", 3, 0, 2, 1, 1),
        (2021, "lions", 1, 0, 1, 0, 0),
        (2021, "owls", 1, 1, 0, 0, 2),
    }


def test_head_to_head(spark):
    table = rows(teams.head_to_head_records(frame(spark, MATCH_SCHEMA, MATCH, MATCHES)))
    assert table == {("bears", "lions", 3, 0, 1, 1), ("lions", "owls", 1, 0, 1, 0)}


def test_captains(spark):
    appearances = frame(spark, APPEARANCE_SCHEMA, APPEARANCE, APPEARANCES)
    table = rows(teams.captain_records(appearances, frame(spark, MATCH_SCHEMA, MATCH, MATCHES)))
    assert table == {("Ada", 3, 1), ("Bo", 2, 1)}


def test_scorecards(spark):
    balls = frame(spark, DELIVERY_SCHEMA, BALL, BALLS)
    assert rows(scorecards.batting_scorecard(balls)) == {
        (1, 1, 10, 9, 4, 2, 0, True, 225.0),
        (1, 1, 11, 6, 1, 0, 1, True, 600.0),
        (1, 1, 12, 0, 0, 0, 0, False, None),
    }
    assert rows(scorecards.bowling_scorecard(balls)) == {
        (1, 1, 20, 3, 17, 0, 34.0),
        (1, 1, 21, 1, 2, 1, 12.0),
    }


def test_key_repeats(spark):
    unplaced = [(2, 1, 1, None, 10, 20, runs) for runs in (1, 2, 2)]
    table = rows(quality.delivery_key_repeats(frame(spark, DELIVERY_SCHEMA, BALL, BALLS + unplaced)))
    assert table == {(1, 1, 1, 1, 2, 1), (2, 1, 1, None, 3, 2)}


def test_orphans(spark):
    keys = [(1, 1, 2), (1, 1, 9), (1, 1, 9), (9, 3, 3), (None, 1, 2), (1, None, 2)]
    balls = frame(spark, DELIVERY_SCHEMA, ["match_id", "striker", "bowler"], keys)
    found = quality.orphan_deliveries(
        balls,
        frame(spark, MATCH_SCHEMA, MATCH, MATCHES),
        frame(spark, APPEARANCE_SCHEMA, APPEARANCE, APPEARANCES),
    )
    got = sorted(((r.match_id, r.striker, r.bowler, r.missing) for r in found.collect()), key=str)
    assert got == sorted(
        [
            (1, 1, 9, "bowler"),
            (1, 1, 9, "bowler"),
            (9, 3, 3, "match"),
            (None, 1, 2, "match"),
            (None, 1, 2, "striker"),
            (None, 1, 2, "bowler"),
            (1, None, 2, "striker"),
        ],
        key=str,
    )


def test_quality_summary_of_clean_and_of_empty_tables(spark):
    ball = BALL + ["extra_runs", "byes", "legbyes", "penalty"]
    match = MATCH + ["toss_winner"]
    clean = [
        frame(spark, DELIVERY_SCHEMA, ball, [(1, 1, 1, 1, 1, 2, 4, 0, 0, None, False, 0, 0, 0, 0)]),
        frame(spark, MATCH_SCHEMA, match, [(1, 1, "Lions", "Bears", 2020, "Lions", "Bears")]),
        frame(spark, APPEARANCE_SCHEMA, APPEARANCE, [(1, 1, "Lions", "Ada"), (1, 2, "Bears", "Bo")]),
        frame(spark, PLAYER_SCHEMA, ["player_id", "player_name"], [(1, "Ada"), (2, "Bo")]),
    ]
    for tables in (clean, [t.limit(0) for t in clean]):
        checks = {r.check: r.rows for r in quality.data_quality_summary(*tables).collect()}
        assert len(checks) == 17 and set(checks.values()) == {0}
