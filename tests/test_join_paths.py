"""The row-by-row join operators and the pre-aggregated reports agree.

The reports sum deliveries per match and player before joining; composing
the plain joins and aggregates over every delivery must give the same rows,
including on tables with repeated keys, orphans and NULLs.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import aggregates, enrich, joins, ranking
from crease.plans import reports
from crease.sources.tables import load_tables
from tests.compare import rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark, data_root):
    return load_tables(spark, f"{data_root}/{request.param}")


def same(a, b):
    assert a.columns == b.columns
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_season_batting_leaders(t):
    b = enrich.legal_deliveries(t.deliveries)
    p = enrich.normalize_player_names(t.players)
    joined = joins.appearances_with_player(
        joins.deliveries_with_striker(joins.deliveries_with_match(b, t.matches, "season_year"), t.appearances),
        p,
    )
    same(aggregates.season_run_totals(joined), reports.season_batting_leaders(t.deliveries, t.matches, t.appearances, t.players))


def test_powerplay_economy(t):
    b = enrich.powerplay_deliveries(enrich.legal_deliveries(t.deliveries))
    p = enrich.normalize_player_names(t.players)
    joined = joins.appearances_with_player(joins.deliveries_with_bowler(b, t.appearances), p)
    same(aggregates.qualified_bowlers(joined), reports.powerplay_economy(t.deliveries, t.appearances, t.players))
    same(
        aggregates.qualified_bowlers(joined, true_wickets=True),
        reports.powerplay_economy_true_wickets(t.deliveries, t.appearances, t.players),
    )


def test_batting_in_wins(t):
    b = enrich.legal_deliveries(t.deliveries)
    p = enrich.normalize_player_names(t.players)
    joined = joins.appearances_with_match(
        joins.appearances_with_player(joins.deliveries_with_striker(b, t.appearances, "player_team"), p),
        t.matches,
    ).filter(F.col("player_team") == F.col("match_winner"))
    same(aggregates.batting_averages(joined), reports.batting_in_wins(t.deliveries, t.matches, t.appearances, t.players))


def test_venue_scoring(t):
    b = enrich.legal_deliveries(t.deliveries)
    totals = aggregates.match_totals(joins.deliveries_with_match(b, t.matches, "venue_name"))
    same(totals, reports.match_run_totals(t.deliveries, t.matches))
    same(aggregates.venue_summary(totals), reports.venue_scoring(t.deliveries, t.matches))


def test_ranking_helpers(t):
    report = reports.venue_scoring(t.deliveries, t.matches)
    ordered = ranking.order_report(report, "-average_score", "venue_name").collect()
    head = ranking.report_head(report, "-average_score", "venue_name", n=3).collect()
    assert head == ordered[:3]
