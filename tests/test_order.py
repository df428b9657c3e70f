"""Sorted reports come back in their stated order."""

from __future__ import annotations

import pytest

from crease.plans import jobs


def _key_desc(v):
    return (v is None, -(v or 0))


def _key_asc(v):
    return (v is not None, v or 0)


ORDERS = {
    # name: list of (column, direction) with Spark's NULL placement
    "season_batting_leaders": [("season_year", "asc"), ("total_runs", "desc")],
    "powerplay_economy": [("avg_runs_per_ball", "asc"), ("total_wickets", "desc")],
    "toss_outcomes": [("match_id", "asc")],
    "batting_in_wins": [("avg_runs_in_wins", "desc")],
    "venue_scoring": [("average_score", "desc")],
    "team_toss_performance": [("wins_after_toss", "desc")],
    "season_bowling_leaders": [("season_year", "asc"), ("wickets", "desc")],
    "most_economical_bowlers": [("avg_runs_per_ball", "asc_nulls_last"), ("total_wickets", "desc")],
    "top_scorers_in_wins": [("avg_runs_in_wins", "desc")],
}


def sort_key(row, spec):
    out = []
    for col, direction in spec:
        v = row[col]
        if direction == "asc":
            out.append(_key_asc(v))
        elif direction == "asc_nulls_last":
            out.append((v is None, v or 0))
        else:
            out.append(_key_desc(v))
    return tuple(out)


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_report_order(spark, sf_dir, name):
    rows = getattr(jobs, name)(spark, sf_dir).collect()
    assert rows
    keys = [sort_key(r, ORDERS[name]) for r in rows]
    assert keys == sorted(keys)
