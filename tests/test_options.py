"""Each option changes the default result where the data calls for it."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.operators import aggregates, enrich
from crease.plans import reports
from crease.sources.tables import load_tables
from tests import golden


def test_legal_only_false_keeps_wides_and_no_balls(spark):
    b = golden.deliveries(spark)
    assert enrich.enrich_deliveries(b).count() == 8
    assert enrich.enrich_deliveries(b, legal_only=False).count() == 11
    every = {(r.match_id, r.innings_no): r.total_runs for r in aggregates.innings_runs(b, legal_only=False).collect()}
    assert every[(1, 1)] == 17 and every[(3, 1)] == 2


def test_top_k_per_season_is_gapless(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    top = reports.season_top_batsmen(t.deliveries, t.matches, t.appearances, t.players, k=3)
    per_season = top.groupBy("season_year").agg(F.collect_list("rank").alias("r")).collect()
    assert per_season and all(sorted(r.r) == [1, 2, 3] for r in per_season)


def test_death_overs_use_other_overs(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    pp = {r.player_name: r for r in reports.powerplay_economy(t.deliveries, t.appearances, t.players).collect()}
    death = {r.player_name: r for r in reports.death_overs_economy(t.deliveries, t.appearances, t.players).collect()}
    shared = set(pp) & set(death)
    assert shared and any(pp[n].avg_runs_per_ball != death[n].avg_runs_per_ball for n in shared)


def test_repartitioning_changes_nothing(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    base = reports.batting_in_wins(t.deliveries, t.matches, t.appearances, t.players).collect()
    spread = reports.batting_in_wins(
        t.deliveries.repartition(13, "striker"), t.matches.repartition(3), t.appearances, t.players
    ).collect()
    assert base == spread
