"""Player reports, clean loads, stored exports and milestones on small written-out rows.

All teams, players and scores are made up for the tests.
"""

from __future__ import annotations

import os
import random
import string
import tempfile
from collections import Counter

import pytest

from crease.plans import fixtures, players, warehouse
from crease.sources import delivery_store
from crease.sources.schemas import APPEARANCE_SCHEMA, DELIVERY_SCHEMA, MATCH_SCHEMA, PLAYER_SCHEMA, TEAM_SCHEMA
from crease.sources.tables import read_table
from tests.golden import D, frame

BALL = ["match_id", "innings_no", "over_id", "ball_id", "striker", "non_striker", "bowler", "runs_scored", "wides", "noballs",
        "player_out", "fielders", "caught", "caught_and_bowled", "bowler_wicket", "match_date", "team_batting"]
MATCH = ["match_sk", "match_id", "season_year", "match_date", "team1", "team2", "match_winner", "venue_name"]
APPEARANCE = ["player_match_sk", "match_id", "player_id", "player_name", "dob", "is_manofthematch"]


def ball(match=1, over=1, ball=1, striker=1, bowler=2, runs=0, innings=1, wides=0, noballs=0, other=9, date="2020-01-01", team="A", **more):
    row = {"match_id": match, "innings_no": innings, "over_id": over, "ball_id": ball, "striker": striker, "non_striker": other, "bowler": bowler,
           "runs_scored": runs, "wides": wides, "noballs": noballs, "match_date": D(date), "team_batting": team} | more
    return tuple(row.get(c) for c in BALL)


def rows(df):
    return {tuple(row) for row in df.collect()}


def test_profiles_count_every_part_of_a_player(spark):
    balls = [
        ball(runs=4), ball(runs=4),  # an exact repeat
        ball(ball=2, player_out=1, fielders=2, caught=True, caught_and_bowled=True, bowler_wicket=True),  # one catch for the bowler
        ball(ball=3, player_out=9, fielders=3, caught=True, caught_and_bowled=True),  # one for each
        ball(ball=4, runs=None, wides=1),
        ball(match=7, runs=6),  # its match has no row
    ]
    matches = [(1, 1, 2019, None, "A", "B", "A", None), (2, 1, 2020, None, "A", "B", "A", None)]
    listed = [(1, 1, 1, "x", None, False), (2, 1, 1, "x", None, True), (3, 1, 5, "y", None, None)]
    found = players.player_season_profiles(frame(spark, DELIVERY_SCHEMA, BALL, balls), frame(spark, MATCH_SCHEMA, MATCH, matches), frame(spark, APPEARANCE_SCHEMA, APPEARANCE, listed))
    assert rows(found) == {
        (2020, 1, 1, 1, 4, 3, 1, 0, 0, 0, 0, 0, 0),
        (2020, 2, 0, 0, 0, 0, 0, 3, 5, 1, 2, 0, 0),
        (2020, 3, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0),
        (2020, 5, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (2020, 9, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0),
    }


def test_form_leaves_out_the_day_itself(spark):
    balls = [ball(match=i, runs=i, date=date) for i, date in ((1, "2020-01-01"), (2, "2020-01-02"), (3, "2020-01-02"), (4, "2020-03-31"), (5, "2020-04-01"))]
    listed = [(i, i, 1, "x", None, None) for i in range(1, 7)]
    found = players.player_recent_form(frame(spark, DELIVERY_SCHEMA, BALL, balls), frame(spark, APPEARANCE_SCHEMA, APPEARANCE, listed))
    assert {row.match_id: row.runs for row in found.collect()} == {1: 0, 2: 1, 3: 1, 4: 6, 5: 9}


def test_form_with_missing_players_and_repeats(spark):
    balls = [
        ball(runs=4, date="2020-01-03"), ball(runs=4, date="2020-01-03"),  # an exact repeat
        ball(ball=2, striker=None, runs=2, date="2020-01-02"),
        ball(ball=3, striker=None, bowler=None, date="2019-06-01"),  # nobody's, so it doesn't date the match
        ball(match=2, striker=None, bowler=None, date="2020-01-01"),
        ball(match=None, runs=6, date="2020-01-04"), ball(match=None, striker=3, date="2020-01-01"),
        ball(match=3, bowler=1, date="2020-02-01"),
    ]
    listed = [(i, match, player, "x", None, None) for i, (match, player) in enumerate([(1, 1), (1, 1), (2, 1), (3, 1), (3, 2), (3, None), (None, 1)])]
    found = players.player_recent_form(frame(spark, DELIVERY_SCHEMA, BALL, balls), frame(spark, APPEARANCE_SCHEMA, APPEARANCE, listed))
    assert sorted(tuple(row) for row in found.collect()) == [
        (1, 1, D("2020-01-02"), 6, 1, 600.0, 0, 0, 0, None),
        (3, 1, D("2020-02-01"), 10, 2, 500.0, 0, 0, 0, None),
        (3, 2, D("2020-02-01"), 0, 0, None, 4, 12, 0, 18.0),
    ]


def test_expected_runs_add_up(spark):
    random.seed(2)
    balls = [ball(match=i % 5, over=random.choice((1, 2, None)), ball=i, striker=i % 7, bowler=i % 4, runs=random.choice((0, 1, 4, None))) for i in range(300)]
    matches = [(i, i, 2020 + i % 2, None, "A", "B", "A", None) for i in range(5)]
    found = players.runs_versus_expected(frame(spark, DELIVERY_SCHEMA, BALL, balls), frame(spark, MATCH_SCHEMA, MATCH, matches)).collect()
    for season in (2020, 2021):
        for role in ("batter", "bowler"):
            own = [row for row in found if (row.season_year, row.role) == (season, role)]
            assert sum(row.runs for row in own) == pytest.approx(sum(row.expected_runs for row in own))


def test_misspelt_players_are_linked(spark):
    """Everyone is born on one of three days; half have a second id with up to two typing errors."""
    random.seed(11)
    people, truth = [], {}
    for i in range(400):
        name = "".join(random.choices(string.ascii_lowercase + "éλ", k=random.randrange(6, 16)))
        birth = D(f"2000-01-0{1 + i % 3}")
        people.append((i, i, name.title(), birth))
        if i % 2:
            typed = list(name)
            for _ in range(random.randrange(3)):
                at = random.randrange(len(typed))
                typed[at : at + random.randrange(2)] = random.choice(("", "q"))
            people.append((1000 + i, 1000 + i, " " + "".join(typed).upper() + ".", birth))
            truth[1000 + i] = i
    columns = ["player_sk", "player_id", "player_name", "dob"]
    listed = [(1, 1, 1, None, None, None), (2, 1, 1001, None, None, None), (3, 2, 5000, people[0][2] + "s", people[0][3], None)]
    found = players.player_identity_links(frame(spark, PLAYER_SCHEMA, columns, people), frame(spark, APPEARANCE_SCHEMA, APPEARANCE, listed))
    del truth[1001]  # both played in match 1
    truth[5000] = 0  # not in the register
    assert rows(found) == set(truth.items())


def test_history_before_a_match(spark):
    matches = [
        (1, 1, 2020, D("2020-01-01"), "A", "B ", "a", "Park"),
        (2, 2, 2020, D("2020-01-05"), "B", "A", None, "park "),
        (3, 3, 2020, D("2020-01-05"), "A", "C", "A", None),  # the same day: neither counts for the other
        (4, 4, 2021, D("2021-01-05"), "A", "B", "B", "Park"),
        (5, 5, 2021, None, "A", "B", "B", "Park"),
        (6, 6, 2021, D("2021-02-05"), "A", "a ", "a", "Park"),
    ]
    found = {(row.match_id, row.team): tuple(row)[5:] for row in fixtures.pre_match_features(frame(spark, MATCH_SCHEMA, MATCH, matches)).collect()}
    assert len(found) == 8
    assert found[1, "a"] == (True, None, 0, 0, 0, 0, 0, 0)
    assert found[2, "a"] == (None, 4, 1, 1, 1, 1, 1, 1)
    assert found[3, "a"] == (True, 4, 1, 1, 0, 0, 0, 0)
    assert found[4, "a"] == (False, 366, 0, 0, 2, 1, 2, 1)


def test_partnership_of_a_wicket_includes_its_ball(spark):
    balls = [
        ball(runs=1), ball(ball=2, runs=2, striker=9, other=1), ball(ball=3, runs=3, player_out=1), ball(ball=4, striker=5, runs=6),
        ball(ball=4, striker=5, runs=6, player_out=9),  # another row at that position: both belong to its partnership
        ball(innings=2, runs=6, player_out=1),
    ]
    matches = frame(spark, MATCH_SCHEMA, MATCH, [(1, 1, 2020, None, "A", "B", "A", None)])
    found = fixtures.batting_partnership_records(frame(spark, DELIVERY_SCHEMA, BALL, balls), matches)
    assert rows(found) == {(2020, 1, 1, 1, 1, 9, 6), (2020, 1, 1, 2, 1, 9, 6), (2020, 2, 1, 1, 5, 9, 12)}


# ---- loads ----------------------------------------------------------------


def test_loading_everything_twice_changes_nothing(spark):
    balls = [ball(), ball(), ball(ball=2, team=" b "), ball(match=8), ball(striker=7), ball(bowler=7), ball(match=2, striker=7, bowler=7)]
    tables = [
        frame(spark, DELIVERY_SCHEMA, BALL, balls),
        frame(spark, MATCH_SCHEMA, MATCH, [(1, 1, 2019, None, "A", "B", "A", None), (5, 1, 2020, None, "A", "B", "A", None), (3, 2, 2020, None, "A", "B", "A", None)]),
        frame(spark, APPEARANCE_SCHEMA, APPEARANCE, [(1, 1, 1, "old", None, None), (2, 1, 1, "new", None, None), (3, 1, 2, "x", None, None), (4, 1, 7, "unknown", None, None), (5, 8, 1, "x", None, None)]),
        frame(spark, PLAYER_SCHEMA, ["player_sk", "player_id", "player_name"], [(1, 1, "old"), (2, 1, "new"), (3, 2, "x")]),
    ]
    teams = frame(spark, TEAM_SCHEMA, ["team_id", "team_name"], [(5, "A"), (4, "a"), (6, "B")])
    results = []
    for times in (1, 2):
        path = f"{tempfile.mkdtemp(prefix='crease-load-')}/load"
        written = warehouse.write_warehouse(*(df if times == 1 else df.unionAll(df) for df in tables), path)
        results.append([Counter(map(tuple, df.collect())) for df in (written.matches, written.players, written.appearances, written.deliveries, written.rejected)])
        assert [(row.match_id, row.season_year, row.batting_team_id, row.ball_id) for row in warehouse.warehouse_deliveries(written, teams).orderBy("ball_id").collect()] == [(1, 2020, 4, 1), (1, 2020, 6, 2)]
        assert Counter(row.reason for row in written.rejected.collect()) == {"match": 1, "striker": 2, "bowler": 1}
        assert {(row.player_id, row.player_name) for row in written.appearances.collect()} == {(1, "new"), (2, "x")}
    assert results[0] == results[1]


def test_last_export_of_a_match_counts(spark):
    path = tempfile.mkdtemp(prefix="crease-store-")
    assert delivery_store.read_current(spark, path).count() == 0
    first = frame(spark, DELIVERY_SCHEMA, BALL, [ball(), ball(), ball(match=2)])
    second = frame(spark, DELIVERY_SCHEMA, BALL, [ball(match=2, runs=4), ball(match=3)])
    assert delivery_store.load_export(first, path) == 1
    expected = Counter(map(tuple, [*first.filter("match_id = 1").collect(), *second.collect()]))
    for load in (2, 3):  # once more changes nothing
        assert delivery_store.load_export(second, path) == load
        assert Counter(map(tuple, delivery_store.read_current(spark, path).collect())) == expected
    compacted = delivery_store.compact(spark, path, tempfile.mkdtemp(prefix="crease-store-"))
    assert Counter(map(tuple, delivery_store.read_current(spark, compacted).collect())) == expected


def test_the_last_export_is_read_without_a_join(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    balls = read_table(spark, small_dir, "ball_by_ball")
    delivery_store.load_export(balls.filter("innings_no = 1"), store)
    delivery_store.load_export(balls.filter("match_id % 2 <> 0"), store)
    plan = delivery_store.read_current(spark, store)._jdf.queryExecution().optimizedPlan().toString()
    whole, joined = plan.split("Join LeftSemi")
    assert "< 2" in joined and "= 2" in whole


def test_a_load_gives_reasons_also_where_keys_are_missing(spark):
    balls = [ball(), ball(), ball(match=None), ball(match=5), ball(striker=3), ball(bowler=3), ball(striker=None, bowler=3)]
    matches = frame(spark, MATCH_SCHEMA, MATCH, [(1, 1, 2019, None, "A", "B", "A", None)])
    listed = frame(spark, APPEARANCE_SCHEMA, APPEARANCE, [(1, 1, 1, "x", None, None), (2, 1, 2, "y", None, None)])
    found = warehouse.sorted_deliveries(frame(spark, DELIVERY_SCHEMA, BALL, balls), matches, listed)
    assert Counter((row.match_id, row.striker, row.bowler, row.reason) for row in found.collect()) == Counter(
        [(1, 1, 2, None), (None, 1, 2, "match"), (5, 1, 2, "match"), (1, 3, 2, "striker"), (1, 1, 3, "bowler"), (1, None, 3, "bowler")]
    )
