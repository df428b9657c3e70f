"""Statistical jobs against exact or brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest

from crease.plans import analytics
from crease.plans.scorecards import partnerships
from crease.sources.tables import read_table
from tests import golden
from tests.compare import duck


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return read_table(spark, sf_dir, "ball_by_ball"), read_table(spark, sf_dir, "matches")


def test_approx_distinct_batters_within_five_percent(tables, sf_dir):
    b, m = tables
    got = {r.season_year: r.batters for r in analytics.approx_distinct_batters_by_season(b, m).collect()}
    exact = dict(duck(sf_dir).execute(analytics.APPROX_DISTINCT_BATTERS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n


def test_approx_quantiles_rank_tolerance(tables, sf_dir):
    b, m = tables
    got = {r.venue_name: r for r in analytics.approx_innings_total_quantiles(b, m).collect()}
    totals = {}
    for venue, total in duck(sf_dir).execute(analytics.INNINGS_TOTALS_BY_VENUE_SQL).fetchall():
        totals.setdefault(venue, []).append(total)
    assert set(got) == set(totals)
    for venue, values in totals.items():
        values.sort()
        n = len(values)
        row = got[venue]
        assert row.innings == n
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_regression_matches_numpy(spark, sf_dir):
    b = read_table(spark, sf_dir, "ball_by_ball")
    row = analytics.innings_total_regression(b).collect()[0]
    pairs = duck(sf_dir).execute(analytics.INNINGS_TOTAL_REGRESSION_PARTS_SQL).fetchall()
    x = np.array([float(p[2]) for p in pairs])
    y = np.array([float(p[1]) for p in pairs])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert row.n == len(pairs)
    assert row.slope == pytest.approx(slope, rel=1e-9)
    assert row.intercept == pytest.approx(intercept, rel=1e-9)
    assert row.r2 == pytest.approx(r2, rel=1e-9)


def test_regression_with_constant_x_has_no_slope(spark):
    b = golden.deliveries(spark).filter("match_id = 2")
    row = analytics.innings_total_regression(b).collect()[0]
    assert row.n == 1 and row.slope is None and row.r2 is None and row.intercept == 7.0


def union_find_components(pairs):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    sides = {}
    for player, side in pairs:
        find(player)
        if side in sides:
            ra, rb = find(player), find(sides[side])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            sides[side] = player
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in members.values() for p in ms}


def test_teammate_components_match_union_find(spark, data_root):
    pm = read_table(spark, f"{data_root}/odd", "player_match")
    got = {r.player_id: (r.component, r.component_size) for r in analytics.teammate_components(pm).collect()}
    rows = pm.select("player_id", "match_id", "player_team").collect()
    pairs = [(r.player_id, (r.match_id, r.player_team.strip().lower())) for r in rows]
    assert got == union_find_components(pairs)


def test_teammate_components_on_built_graph(spark):
    # Made-up appearances: two separate squads joined only through player 5.
    from crease.sources.schemas import APPEARANCE_SCHEMA

    cols = ["player_match_sk", "match_id", "player_id", "player_team", "season_year"]
    rows = [(1, 1, 9, "X", 2020), (2, 1, 5, " x", 2020), (3, 2, 5, "Y", 2020), (4, 2, 2, "y ", 2020),
            (5, 3, 7, "Z", 2021), (6, 3, 8, "Z", 2021), (7, 3, 7, "Z", 2021)]
    pm = golden.frame(spark, APPEARANCE_SCHEMA, cols, rows)
    got = {r.player_id: (r.component, r.component_size) for r in analytics.teammate_components(pm).collect()}
    assert got == {9: (2, 3), 5: (2, 3), 2: (2, 3), 7: (7, 2), 8: (7, 2)}


def test_classifier_scores_held_out_seasons(spark, sf_dir):
    b = read_table(spark, sf_dir, "ball_by_ball")
    m = read_table(spark, sf_dir, "matches")
    rows = analytics.match_winner_classifier(m, b).collect()
    seasons = sorted(r.season_year for r in rows)
    assert len(seasons) == 3 and seasons == list(range(seasons[0], seasons[0] + 3))
    for r in rows:
        assert r.matches > 0 and 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.baseline_accuracy <= 1.0


def test_classifier_learns_a_deciding_toss(spark):
    # Made-up matches: whoever wins the toss and bats wins, whoever fields loses.
    from crease.sources.schemas import DELIVERY_SCHEMA, MATCH_SCHEMA

    cols = ["match_sk", "match_id", "season_year", "team1", "team2", "toss_winner", "toss_name", "match_winner"]
    rows = []
    for i in range(240):
        home, away = f"T{i % 5}", f"T{5 + i % 7}"
        toss = home if i % 3 else away
        bats = (i // 2) % 2 == 0
        winner = toss if bats else (away if toss == home else home)
        rows.append((i, i, 2015 + i % 6, home, away, toss, "bat" if bats else "field", winner))
    m = golden.frame(spark, MATCH_SCHEMA, cols, rows)
    scores = analytics.match_winner_classifier(m, spark.createDataFrame([], DELIVERY_SCHEMA)).collect()
    assert sorted(r.season_year for r in scores) == [2018, 2019, 2020]
    for r in scores:
        assert r.matches == 40 and r.accuracy > r.baseline_accuracy + 0.3 and r.auc > 0.95


def brute_force_partnerships(rows):
    """Plain Python partnerships: wickets fallen strictly before each position."""
    out = {}
    by_innings = {}
    for r in rows:
        by_innings.setdefault((r["match_id"], r["innings_no"]), []).append(r)

    def key(r):
        return (r["over_id"] is not None, r["over_id"] or 0, r["ball_id"] is not None, r["ball_id"] or 0)

    for (match, innings), balls in by_innings.items():
        for r in balls:
            before = len({(key(o), o["player_out"]) for o in balls
                          if key(o) < key(r) and o["player_out"] is not None and not o["retired_hurt"]})
            a, b_ = sorted((r["striker"], r["non_striker"]))
            k = (match, innings, before + 1, a, b_)
            runs = (r["runs_scored"] or 0) + (r["extra_runs"] or 0)
            legal = r["wides"] == 0 and r["noballs"] == 0
            total, count = out.get(k, (0, 0))
            out[k] = (total + runs, count + (1 if legal else 0))
    return out


def test_partnerships_match_brute_force(spark, data_root):
    b = read_table(spark, f"{data_root}/odd", "ball_by_ball")
    rows = [r.asDict() for r in b.collect()]
    got = {(r.match_id, r.innings_no, r.wicket, r.batter_a, r.batter_b): (r.runs, r.balls)
           for r in partnerships(b).collect()}
    assert got == brute_force_partnerships(rows)


def test_season_ratings_by_hand(spark):
    # Made-up matches: a repeated row, a winner naming neither team, no date, a team meeting itself.
    from crease.sources.schemas import MATCH_SCHEMA

    cols = ["match_sk", "match_id", "season_year", "team1", "team2", "match_date", "match_winner"]
    d = golden.D
    rows = [(1, 1, 2020, "A", "B ", d("2020-01-01"), "a"), (1, 1, 2020, "A", "B ", d("2020-01-01"), "a"),
            (2, 2, 2020, "A", "C", d("2020-01-02"), "X"), (3, 3, 2020, "B", "C", None, "B"),
            (4, 4, 2020, "A", "C", d("2020-01-03"), "A"), (5, 5, 2020, "D", "d ", d("2020-01-03"), "D"),
            (6, 6, 2021, "B", "A", d("2021-01-01"), "B")]
    got = {r.team: (r.rating, r.matches) for r in analytics.team_season_ratings(golden.frame(spark, MATCH_SCHEMA, cols, rows)).collect()}
    # 2020: a wins twice at even odds. 2021: b at 1490 beats a at 1520.
    gain = 20 * (1 - 1 / (1 + 10 ** (30 / 400)))
    expected = {"a": (1520 - gain, 3), "b": (1490 + gain, 2), "c": (1490, 1), "d": (1500, 1)}
    assert {team: matches for team, (_, matches) in got.items()} == {team: matches for team, (_, matches) in expected.items()}
    assert all(got[team][0] == pytest.approx(rating) for team, (rating, _) in expected.items())


def test_repeated_and_retired_rows_are_no_wickets(spark):
    # Made-up innings: a dismissal given twice, then a retirement, then a dismissal.
    from crease.sources.schemas import DELIVERY_SCHEMA

    cols = ["match_id", "innings_no", "over_id", "ball_id", "striker", "non_striker", "player_out", "retired_hurt", "runs_scored", "extra_runs", "wides", "noballs"]
    outs = [(1, 1, 2, 1, False), (1, 1, 2, 1, False), (2, 3, 2, 3, True), (3, 4, 2, 4, False), (4, 5, 2, None, False)]
    rows = [(1, 1, 1, ball, striker, other, out, hurt, 1, 0, 0, 0) for ball, striker, other, out, hurt in outs]
    got = sorted((r.wicket, r.batter_a, r.batter_b, r.runs) for r in partnerships(golden.frame(spark, DELIVERY_SCHEMA, cols, rows)).collect())
    assert got == [(1, 1, 2, 2), (2, 2, 3, 1), (2, 2, 4, 1), (3, 2, 5, 1)]


def test_teammate_components_refuse_to_stop_early(spark):
    from crease.sources.schemas import APPEARANCE_SCHEMA

    # Made-up chain 9 - 5 - 2 that needs more than one round.
    cols = ["player_match_sk", "match_id", "player_id", "player_team", "season_year"]
    rows = [(1, 1, 9, "X", 2020), (2, 1, 5, "X", 2020), (3, 2, 5, "Y", 2020), (4, 2, 2, "Y", 2020)]
    pm = golden.frame(spark, APPEARANCE_SCHEMA, cols, rows)
    with pytest.raises(RuntimeError):
        analytics.teammate_components(pm, max_iterations=1).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_teammate_components_match_statement(spark, data_root, folder):
    from tests.compare import assert_same_rows

    path = f"{data_root}/{folder}"
    pm = read_table(spark, path, "player_match")
    assert_same_rows(analytics.teammate_components(pm), duck(path), analytics.TEAMMATE_COMPONENTS_SQL)
