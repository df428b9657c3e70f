"""Runnable jobs: each takes a session and the folder holding the tables.

A job binds the Parquet tables in ``data_dir`` (``<name>.parquet`` each),
runs one report or operator over the whole tables and returns the result
as a lazy DataFrame; the caller chooses the action (``show``, ``write``,
``collect``...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease import session
from crease.operators import aggregates, enrich
from crease.plans import analytics, fixtures, players, quality, reports, scorecards, seasons, strengths, teams, warehouse
from crease.sources import schemas
from crease.sources.tables import load_tables, read_table, table_path
from crease.streaming import feeds, milestones


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


# ---- the analysis job's six reports -------------------------------------


def season_batting_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs off the bat per clean player name and season, sorted by season then runs."""
    t = _t(spark, data_dir)
    return reports.season_batting_leaders(t.deliveries, t.matches, t.appearances, t.players)


def powerplay_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per legal ball and wicket flags per bowler in overs 1-6, over 120 balls, most economical first."""
    t = _t(spark, data_dir)
    return reports.powerplay_economy(t.deliveries, t.appearances, t.players)


def toss_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match with a toss decision, labelled Won or Lost for the toss winner, by match id."""
    return reports.toss_outcomes(read_table(spark, data_dir, "matches"))


def batting_in_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runs per ball and balls faced per batter in matches the batter's team won."""
    t = _t(spark, data_dir)
    return reports.batting_in_wins(t.deliveries, t.matches, t.appearances, t.players)


def venue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and highest match run total per venue, highest average first."""
    t = _t(spark, data_dir)
    return reports.venue_scoring(t.deliveries, t.matches)


def team_toss_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tosses won as the team listed first, and matches then won, per team."""
    return reports.team_toss_performance(read_table(spark, data_dir, "matches"))


# ---- report variants, previews and top-k ---------------------------------


def season_batting_leaders_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season run totals per player id and clean name, keeping namesakes apart."""
    t = _t(spark, data_dir)
    return reports.season_batting_leaders_by_player(t.deliveries, t.matches, t.appearances, t.players)


def season_top_batsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest run scorers of each season with their rank."""
    t = _t(spark, data_dir)
    return reports.season_top_batsmen(t.deliveries, t.matches, t.appearances, t.players)


def powerplay_economy_true_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Powerplay economy counting only wickets the bowler took."""
    t = _t(spark, data_dir)
    return reports.powerplay_economy_true_wickets(t.deliveries, t.appearances, t.players)


def death_overs_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The economy measure for overs 16 to 20."""
    t = _t(spark, data_dir)
    return reports.death_overs_economy(t.deliveries, t.appearances, t.players)


def powerplay_economy_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of the powerplay economy report."""
    t = _t(spark, data_dir)
    return reports.powerplay_economy_top5(t.deliveries, t.appearances, t.players)


def most_economical_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten powerplay bowlers with the fewest runs per ball."""
    t = _t(spark, data_dir)
    return reports.most_economical_bowlers(t.deliveries, t.appearances, t.players)


def toss_outcomes_first5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five toss outcomes with the smallest match ids."""
    return reports.toss_outcomes_first5(read_table(spark, data_dir, "matches"))


def toss_performance_either_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tosses won and matches then won per toss winner, either side of the fixture."""
    return reports.toss_performance_either_side(read_table(spark, data_dir, "matches"))


def toss_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toss outcomes counted per toss winner and outcome (the toss-impact chart data)."""
    return aggregates.toss_outcome_counts(read_table(spark, data_dir, "matches"))


def batting_in_wins_per_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runs per innings in won matches per batter, counting innings."""
    t = _t(spark, data_dir)
    return reports.batting_in_wins_per_innings(t.deliveries, t.matches, t.appearances, t.players)


def batting_in_wins_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of the batting-in-wins report."""
    t = _t(spark, data_dir)
    return reports.batting_in_wins_top5(t.deliveries, t.matches, t.appearances, t.players)


def top_scorers_in_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten batters with the highest mean runs per ball in won matches."""
    t = _t(spark, data_dir)
    return reports.top_scorers_in_wins(t.deliveries, t.matches, t.appearances, t.players)


def match_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs off the bat per match and venue over legal deliveries."""
    t = _t(spark, data_dir)
    return reports.match_run_totals(t.deliveries, t.matches)


def innings_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean runs off the bat per match innings over legal deliveries."""
    return reports.innings_runs(read_table(spark, data_dir, "ball_by_ball"))


def innings_runs_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean runs off the bat per match innings over every delivery."""
    return reports.innings_runs_all_deliveries(read_table(spark, data_dir, "ball_by_ball"))


def running_totals_per_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running run total of each legal delivery through the delivery itself."""
    return reports.running_totals_per_ball(read_table(spark, data_dir, "ball_by_ball"))


# ---- enrichment ----------------------------------------------------------


def enrich_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal deliveries with running totals and high-impact flag, as view ``ball_by_ball``."""
    df = enrich.enrich_deliveries(read_table(spark, data_dir, "ball_by_ball"))
    df.createOrReplaceTempView("ball_by_ball")
    return df


def enrich_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with date parts, margin band and toss flag, as view ``match``."""
    df = enrich.enrich_matches(read_table(spark, data_dir, "matches"))
    df.createOrReplaceTempView("match")
    return df


def enrich_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with clean names, defaults and batting style, as view ``player``."""
    df = enrich.enrich_players(read_table(spark, data_dir, "players"))
    df.createOrReplaceTempView("player")
    return df


def enrich_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances with veteran status and years since season, as view ``player_match``."""
    df = enrich.enrich_appearances(read_table(spark, data_dir, "player_match"))
    df.createOrReplaceTempView("player_match")
    return df


def batting_style_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player with clean name, filled hand and case-insensitive style."""
    return enrich.enrich_players(read_table(spark, data_dir, "players"), ignore_case=True).select(
        "player_id", "player_name", "batting_hand", "batting_style"
    )


def years_since_first_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appearance, years from the player's first season to this year."""
    return seasons.years_since_first_season(read_table(spark, data_dir, "player_match"))


# ---- scorecards ----------------------------------------------------------


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting card per match innings and striker."""
    return scorecards.batting_scorecard(read_table(spark, data_dir, "ball_by_ball"))


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bowling card per match innings and bowler."""
    return scorecards.bowling_scorecard(read_table(spark, data_dir, "ball_by_ball"))


def innings_over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and wickets per over of each innings with running totals."""
    return scorecards.innings_over_progression(read_table(spark, data_dir, "ball_by_ball"))


def high_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, legal deliveries that were high impact, big hits and wickets."""
    return scorecards.high_impact_summary(read_table(spark, data_dir, "ball_by_ball"))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls, runs and dismissals for every batter against every bowler."""
    return scorecards.batter_bowler_matchups(read_table(spark, data_dir, "ball_by_ball"))


def innings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard header per match innings: team, runs, wickets, overs, extras, run rate."""
    return scorecards.innings_summary(read_table(spark, data_dir, "ball_by_ball"))


def bowler_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of overs a bowler bowls within an innings, with runs and wickets per spell."""
    return scorecards.bowler_spells(read_table(spark, data_dir, "ball_by_ball"))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and legal balls per batting pair between falls of wicket."""
    return scorecards.partnerships(read_table(spark, data_dir, "ball_by_ball"))


# ---- seasons -------------------------------------------------------------


def _bm(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "ball_by_ball"), read_table(spark, data_dir, "matches")


def season_bowling_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wickets and legal balls per bowler and season, by season then wickets."""
    return seasons.season_bowling_leaders(*_bm(spark, data_dir))


def phase_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per six legal balls per season in powerplay, middle and death overs."""
    return seasons.phase_run_rates(*_bm(spark, data_dir))


def dismissal_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismissals per season and kind of dismissal."""
    return seasons.dismissal_type_counts(*_bm(spark, data_dir))


def extras_conceded_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extras conceded per bowling team and season, by kind."""
    return seasons.extras_conceded_by_team(*_bm(spark, data_dir))


def boundary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fours and sixes per batter and season."""
    return seasons.boundary_counts(*_bm(spark, data_dir))


def runs_pivot_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per batting team and season, one column per over."""
    return seasons.runs_pivot_by_over(*_bm(spark, data_dir))


def season_team_runs_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs by season and batting team with season subtotals and a grand total."""
    return seasons.season_team_runs_rollup(*_bm(spark, data_dir))


def batting_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season batting figures per batter: runs, balls, innings, dismissals, average, strike rate."""
    return seasons.batting_averages(*_bm(spark, data_dir))


def bowling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season bowling figures per bowler: balls, runs, wickets, average, economy, strike rate."""
    return seasons.bowling_averages(*_bm(spark, data_dir))


def veteran_batting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per ball faced by veterans (35 and over) and other batters."""
    t = _t(spark, data_dir)
    return seasons.veteran_batting_comparison(t.deliveries, t.appearances)


def batting_hand_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per ball faced by left- and right-handed batters."""
    t = _t(spark, data_dir)
    return seasons.batting_hand_comparison(t.deliveries, t.appearances, t.players)


def player_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last season, seasons, matches and teams per player id."""
    return seasons.player_career_span(read_table(spark, data_dir, "player_match"))


# ---- teams and matches ---------------------------------------------------


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results between each pair of teams over all seasons."""
    return teams.head_to_head_records(read_table(spark, data_dir, "matches"))


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table per season: played, won, lost, no result and points."""
    return teams.team_season_standings(read_table(spark, data_dir, "matches"))


def toss_decision_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the toss winner wins, per venue and toss decision."""
    return teams.toss_decision_by_venue(read_table(spark, data_dir, "matches"))


def batting_first_win_share_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the side batting first wins, per venue."""
    return teams.batting_first_win_share_by_venue(read_table(spark, data_dir, "matches"))


def captain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches led and won per captain."""
    pm = read_table(spark, data_dir, "player_match")
    return teams.captain_records(pm, read_table(spark, data_dir, "matches"))


def man_of_match_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-of-the-match awards per awarded name."""
    return teams.man_of_match_awards(read_table(spark, data_dir, "matches"))


def monthly_match_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and venues in use per calendar month."""
    return teams.monthly_match_calendar(read_table(spark, data_dir, "matches"))


def win_margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per result type and win-margin band."""
    return teams.win_margin_distribution(read_table(spark, data_dir, "matches"))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team name spellings that are not a registered name, with the name they match."""
    t = _t(spark, data_dir)
    if t.teams is None:
        raise ValueError(f"team_name_variants needs a teams table in {data_dir}")
    return teams.team_name_variants(t.teams, t.matches, t.appearances, t.deliveries)


# ---- data quality --------------------------------------------------------


def deduplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated delivery table under the shared folder and read it back."""
    path = quality.write_deduplicated_deliveries(
        read_table(spark, data_dir, "ball_by_ball"),
        session.new_output_dir(spark, "deduplicated_deliveries"),
    )
    return _read_deliveries_table(spark, path)


def _read_deliveries_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DELIVERY_SCHEMA).parquet(path)


def delivery_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery positions held by more than one row, with the number of versions."""
    return quality.delivery_key_repeats(read_table(spark, data_dir, "ball_by_ball"))


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys of the match, appearance and player tables."""
    t = _t(spark, data_dir)
    return quality.duplicate_dimension_keys(t.matches, t.appearances, t.players)


def merged_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean names shared by several player ids, with the stored spellings."""
    return quality.merged_player_names(read_table(spark, data_dir, "players"))


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose match, striker or bowler has no row."""
    t = _t(spark, data_dir)
    return quality.orphan_deliveries(t.deliveries, t.matches, t.appearances)


def orphan_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances whose player or match has no row."""
    t = _t(spark, data_dir)
    return quality.orphan_appearances(t.appearances, t.players, t.matches)


def match_result_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows whose toss or match winner is neither team as written."""
    return quality.match_result_consistency(read_table(spark, data_dir, "matches"))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data-quality check with the number of rows it flags."""
    t = _t(spark, data_dir)
    return quality.data_quality_summary(t.deliveries, t.matches, t.appearances, t.players)


def quarantine_bad_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deliveries into clean and quarantine tables; return the quarantine."""
    deliveries = read_table(spark, data_dir, "ball_by_ball")
    path = session.new_output_dir(spark, "quarantine_split")
    quality.write_quarantine_split(deliveries, path)
    return quality.read_quarantine(deliveries, path)


# ---- clean tables --------------------------------------------------------


def clean_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as clean, linked tables and return the kept deliveries."""
    t = _t(spark, data_dir)
    path = session.new_output_dir(spark, "warehouse")
    written = warehouse.write_warehouse(t.deliveries, t.matches, t.appearances, t.players, path)
    return warehouse.warehouse_deliveries(written, t.teams)


# ---- players and fixtures ------------------------------------------------


def player_season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances, awards, batting, bowling and fielding per player and season."""
    t = _t(spark, data_dir)
    return players.player_season_profiles(t.deliveries, t.matches, t.appearances)


def runs_versus_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of each batter and bowler against the season's mean in the same overs."""
    return players.runs_versus_expected(*_bm(spark, data_dir))


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every player did in the 90 days before each match."""
    t = _t(spark, data_dir)
    return players.player_recent_form(t.deliveries, t.appearances)


def player_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids that are probably one person."""
    t = _t(spark, data_dir)
    return players.player_identity_links(t.players, t.appearances)


def pre_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest, season record, meetings and record at the ground of each side before each match."""
    return fixtures.pre_match_features(read_table(spark, data_dir, "matches"))


def team_net_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net run rate per team and season."""
    return fixtures.team_net_run_rates(*_bm(spark, data_dir))


def batting_partnership_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest partnership for each wicket in each season."""
    return fixtures.batting_partnership_records(*_bm(spark, data_dir))


# ---- analytics -----------------------------------------------------------


def approx_distinct_batters_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct batters per season."""
    return analytics.approx_distinct_batters_by_season(*_bm(spark, data_dir))


def approx_innings_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile innings total per venue."""
    return analytics.approx_innings_total_quantiles(*_bm(spark, data_dir))


def innings_total_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of first-innings total on powerplay runs."""
    return analytics.innings_total_regression(read_table(spark, data_dir, "ball_by_ball"))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of players connected by playing in the same side."""
    return analytics.teammate_components(read_table(spark, data_dir, "player_match"))


def match_winner_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toss-winner-wins classifier trained on early seasons, scored on later ones."""
    b, m = _bm(spark, data_dir)
    return analytics.match_winner_classifier(m, b)


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of each team per season, by whom it beat and lost to."""
    return strengths.team_strengths(read_table(spark, data_dir, "matches"))


def adjusted_matchup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per ball of batters and bowlers against an average opponent."""
    return strengths.adjusted_matchup_ratings(read_table(spark, data_dir, "ball_by_ball"))


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds of the side batting second after every ball."""
    return strengths.chase_win_probability(*_bm(spark, data_dir))


# ---- streaming -------------------------------------------------------------


def _feed(spark: SparkSession, data_dir: str):
    """The delivery table as a file stream, whether stored as a folder or one file.

    A table folder is streamed as it is.  A single Parquet file cannot be a
    stream source on its own, so its folder is streamed with a file-name
    filter instead.
    """
    import os

    path = table_path(data_dir, "ball_by_ball")
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return feeds.read_feed(spark, data_dir, file_glob="ball_by_ball.parquet")
    return feeds.read_feed(spark, path)


def _stream_dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    """Result and checkpoint folders; a job given its earlier ``work_dir`` resumes there."""
    base = (work_dir or session.new_output_dir(spark, name)).rstrip("/")
    return f"{base}/result", f"{base}/checkpoint"


def stream_innings_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the innings stream over the delivery table's file(s) to the end."""
    dirs = _stream_dirs(spark, "stream_innings_totals", work_dir)
    return feeds.stream_innings_totals(spark, _feed(spark, data_dir), *dirs)


def stream_over_summaries(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live over summaries from the delivery feed, run to the end of the feed."""
    dirs = _stream_dirs(spark, "stream_over_summaries", work_dir)
    return feeds.stream_over_summaries(spark, _feed(spark, data_dir), *dirs)


def stream_batter_season_runs(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live season runs per batter from the feed joined to matches."""
    return feeds.stream_batter_season_runs(
        spark,
        _feed(spark, data_dir),
        read_table(spark, data_dir, "matches"),
        *_stream_dirs(spark, "stream_batter_season_runs", work_dir),
    )


def stream_legal_deliveries_sink(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the feed's legal deliveries to a folder exactly once and read it back."""
    dirs = _stream_dirs(spark, "stream_legal_deliveries_sink", work_dir)
    return feeds.stream_legal_deliveries_sink(spark, _feed(spark, data_dir), *dirs)


def stream_milestones(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Announce every fifty, hundred and five-wicket haul of the feed once."""
    return milestones.stream_milestones(spark, _feed(spark, data_dir), *_stream_dirs(spark, "stream_milestones", work_dir))


def team_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team Elo ratings after the last season, updated season by season."""
    return analytics.team_season_ratings(read_table(spark, data_dir, "matches"))


def available_jobs() -> dict:
    """Every job of this module by name: functions of ``(spark, data_dir)``."""
    import inspect
    import sys

    module = sys.modules[__name__]
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == __name__ and not name.startswith("_") and name != "available_jobs"
    }
