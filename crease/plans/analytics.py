"""Statistical reports: sketches, a regression, a graph and a classifier.

* Approximate distinct counts and quantiles use Spark's mergeable sketches
  (HyperLogLog++ and the Greenwald-Khanna summary of ``percentile_approx``),
  which aggregate partially in every task, so a hot group costs one sketch
  per task rather than one task holding the group.
* The regression reduces each match to one (x, y) pair and the whole fit to
  six sums computed exactly in decimal arithmetic.
* Teammate components run label propagation over the bipartite graph of
  players and sides (match, team): each side takes the smallest label of
  its players and each player the smallest label of its sides, until no
  label changes.  A side is a star, never the pairs within it.
* The classifier trains a Spark ML pipeline on early seasons and scores the
  held-out later seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import runs_with_extras, team_key


def approx_distinct_batters_by_season(b: DataFrame, m: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct batters who faced a ball, per season.

    Deliveries are first reduced to distinct (match, striker) pairs, which
    is exact and far smaller; the per-season estimate is a HyperLogLog++
    sketch with relative standard deviation ``rsd``.
    """
    pairs = b.filter(F.col("striker").isNotNull()).select("match_id", "striker").distinct()
    return (
        pairs.join(m.select("match_id", "season_year"), "match_id")
        .groupBy("season_year")
        .agg(F.approx_count_distinct("striker", rsd).alias("batters"))
    )


def innings_totals(b: DataFrame) -> DataFrame:
    """Runs including extras per match innings over every delivery row."""
    return b.groupBy("match_id", "innings_no").agg(F.sum(runs_with_extras()).alias("total"))


def approx_innings_total_quantiles(
    b: DataFrame, m: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of innings totals per venue.

    ``innings`` is exact; the quantiles come from ``percentile_approx``
    whose rank error is at most 1/``accuracy`` of the group size.
    """
    joined = innings_totals(b).join(m.select("match_id", "venue_name"), "match_id")
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (
        joined.groupBy("venue_name")
        .agg(F.count(F.lit(1)).alias("innings"), q.alias("_q"))
        .select(
            "venue_name",
            "innings",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def innings_total_regression(b: DataFrame, powerplay_last_over: int = 6) -> DataFrame:
    """Least-squares line of first-innings total on powerplay runs.

    One (x, y) per match with first-innings rows, then one global
    aggregate of n, Σx, Σy, Σxy, Σx², Σy² in exact decimals, so the fit
    neither shuffles rows nor loses precision to cancellation.  ``slope``
    and ``r2`` are NULL when all x are equal; ``intercept`` is then the mean
    of y.
    """
    r = runs_with_extras()
    per_match = (
        b.filter(F.col("innings_no") == 1)
        .groupBy("match_id")
        .agg(
            F.sum(r).alias("y"),
            F.sum(F.when(F.col("over_id").between(1, powerplay_last_over), r).otherwise(0)).alias("x"),
        )
    )
    d = "decimal(38,0)"
    x, y = F.col("x").cast(d), F.col("y").cast(d)
    sums = per_match.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.sum(y * y).alias("syy"),
    )
    n = F.col("n").cast(d)
    sxx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    sxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    syy = n * F.col("syy") - F.col("sy") * F.col("sy")
    slope = F.when(sxx != 0, sxy.cast("double") / sxx.cast("double"))
    mean_x = F.col("sx").cast("double") / F.col("n").cast("double")
    mean_y = F.col("sy").cast("double") / F.col("n").cast("double")
    sxy_d, sxx_d, syy_d = sxy.cast("double"), sxx.cast("double"), syy.cast("double")
    r2 = F.when((sxx != 0) & (syy != 0), (sxy_d * sxy_d) / (sxx_d * syy_d))
    return sums.select(
        F.when(F.col("n") > 0, F.when(sxx != 0, mean_y - slope * mean_x).otherwise(mean_y)).alias(
            "intercept"
        ),
        slope.alias("slope"),
        r2.alias("r2"),
        F.col("n").cast("bigint").alias("n"),
    )


def teammate_components(pm: DataFrame, max_iterations: int | None = None) -> DataFrame:
    """Connected components of players linked by playing in the same side.

    A side is (match_id, team key).  Labels start as each player's own id
    and propagate player -> side -> player with ``min`` aggregates, which
    Spark combines inside each task before shuffling, until a round changes
    no label; the number of rounds follows the graph's diameter.  Each
    round's labels are checkpointed to the shared folder, which cuts the
    lineage and lets the convergence test (the sum of all labels) read them
    back cheaply.  ``max_iterations`` only guards against runaway jobs: if
    it is reached before convergence the job fails rather than return
    partial components.  Returns ``player_id``, ``component`` (smallest id
    reachable) and ``component_size``.
    """
    from crease.session import shared_dir

    shared_dir(pm.sparkSession)
    edges = pm.select("player_id", "match_id", team_key("player_team").alias("team")).distinct()
    edges = edges.checkpoint()
    labels = edges.select("player_id").distinct().withColumn("label", F.col("player_id"))

    def label_sum(df: DataFrame):
        return df.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]

    # A player's label never grows (it is one of the labels it takes the
    # minimum over), so an unchanged sum means no label changed.
    previous = label_sum(labels)
    rounds = 0
    while True:
        if max_iterations is not None and rounds >= max_iterations:
            raise RuntimeError(f"components did not converge in {max_iterations} rounds")
        rounds += 1
        side_label = (
            edges.join(labels, "player_id").groupBy("match_id", "team").agg(F.min("label").alias("s"))
        )
        labels = (
            edges.join(side_label, ["match_id", "team"])
            .groupBy("player_id")
            .agg(F.min("s").alias("label"))
        ).checkpoint()
        current = label_sum(labels)
        if current == previous:
            break
        previous = current
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "player_id", F.col("label").alias("component"), "component_size"
    )


def toss_winner_training_rows(m: DataFrame) -> DataFrame:
    """Decided matches with a toss decision, one row each, label = toss winner won."""
    rows = m.select(
        "match_sk", "season_year", "venue_name", "toss_name", "team1", "team2", "toss_winner", "match_winner"
    ).distinct().filter(F.col("toss_name").isNotNull() & F.col("match_winner").isNotNull())
    return rows.select(
        "season_year",
        F.coalesce(F.col("venue_name"), F.lit("unknown")).alias("venue"),
        "toss_name",
        team_key("toss_winner").alias("toss_team"),
        F.when(team_key("toss_winner") == team_key("team1"), team_key("team2"))
        .otherwise(team_key("team1"))
        .alias("other_team"),
        (team_key("toss_winner") == team_key("match_winner")).cast("double").alias("label"),
    )


def team_run_rates(m: DataFrame, b: DataFrame) -> DataFrame:
    """Runs per ball of each batting side in the season before ``season_year``."""
    per_match_team = b.groupBy("match_id", "team_batting").agg(
        F.sum(runs_with_extras()).alias("r"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_match_team.join(m.select("match_id", "season_year").distinct(), "match_id")
        .groupBy((F.col("season_year") + 1).alias("season_year"), team_key("team_batting").alias("team"))
        .agg((F.sum("r") / F.sum("n")).alias("rate"))
    )


def match_winner_classifier(m: DataFrame, b: DataFrame, held_out_seasons: int = 3) -> DataFrame:
    """Train a toss-winner-wins classifier and score held-out seasons.

    Features: toss decision, venue, both teams, season, and both teams' run
    rates in the season before (a missing rate takes the training mean).
    Names are hashed into the feature vector, so no list of them is ever
    gathered, and the L1 penalty leaves out features that do not help.  The
    run rates and the training rows, one per match, are each written once to
    the shared folder; training, scoring and the result read them from there.

    A logistic regression is fitted on all but the last ``held_out_seasons``
    seasons and scored on each held-out season: ``matches``, ``accuracy``,
    the majority-class ``baseline_accuracy`` and ``auc`` over all held-out
    seasons (NULL when there is none).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import FeatureHasher

    from crease.session import new_output_dir

    folder = new_output_dir(m.sparkSession, "match_winner_classifier")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    rates = stored(team_run_rates(m, b), "rates")
    rows = stored(
        toss_winner_training_rows(m)
        .join(rates.toDF("season_year", "toss_team", "toss_rate"), ["season_year", "toss_team"], "left")
        .join(rates.toDF("season_year", "other_team", "other_rate"), ["season_year", "other_team"], "left")
        .withColumn("season", F.col("season_year").cast("double")),
        "matches",
    )
    last = rows.agg(F.max("season_year")).first()[0]
    if last is None:
        raise ValueError("no decided matches to learn from")
    in_training = F.col("season_year") <= last - held_out_seasons
    means = rows.filter(in_training).agg(F.avg("label"), F.avg("toss_rate"), F.avg("other_rate")).first()
    if means[0] is None:
        raise ValueError("no seasons left to train on")
    features = FeatureHasher(
        inputCols=["toss_name", "venue", "toss_team", "other_team", "season", "toss_rate", "other_rate"],
        outputCol="features",
    ).transform(rows.fillna({"toss_rate": means[1] or 0.0, "other_rate": means[2] or 0.0}))
    model = LogisticRegression(maxIter=50, regParam=0.02, elasticNetParam=1.0).fit(features.filter(in_training))
    scored = model.transform(features.filter(~in_training))
    auc = BinaryClassificationEvaluator().evaluate(scored) if held_out_seasons > 0 else None
    return scored.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(float(means[0] >= 0.5))).cast("double")).alias("baseline_accuracy"),
        F.lit(auc).cast("double").alias("auc"),
    )


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL
# --------------------------------------------------------------------------

INNINGS_TOTAL_REGRESSION_PARTS_SQL = """
SELECT match_id,
       SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS y,
       SUM(CASE WHEN over_id BETWEEN 1 AND 6 THEN COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)
                ELSE 0 END) AS x
FROM ball_by_ball WHERE innings_no = 1 GROUP BY 1
"""

APPROX_DISTINCT_BATTERS_EXACT_SQL = """
SELECT m.season_year, COUNT(DISTINCT b.striker) AS batters
FROM ball_by_ball b JOIN matches m ON b.match_id = m.match_id GROUP BY 1
"""

INNINGS_TOTALS_BY_VENUE_SQL = """
SELECT m.venue_name, t.total FROM (
  SELECT match_id, innings_no, SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS total
  FROM ball_by_ball GROUP BY 1, 2
) t JOIN matches m ON t.match_id = m.match_id
"""


# --------------------------------------------------------------------------
# Team ratings
# --------------------------------------------------------------------------


def rated_matches(m: DataFrame) -> DataFrame:
    """Distinct matches with a date and a winner that is one of the two teams.

    Team names are in key form; ``winner`` and ``loser`` are the two sides.
    """
    from crease.plans.teams import distinct_matches

    rows = distinct_matches(m, "match_id", "match_date", "season_year", "team1", "team2", "match_winner").select(
        "match_sk",
        "match_id",
        "match_date",
        "season_year",
        team_key("team1").alias("t1"),
        team_key("team2").alias("t2"),
        team_key("match_winner").alias("winner"),
    )
    rows = rows.filter(
        F.col("match_date").isNotNull()
        & F.col("winner").isNotNull()
        & ((F.col("winner") == F.col("t1")) | (F.col("winner") == F.col("t2")))
    )
    return rows.select(
        "match_sk",
        "match_id",
        "match_date",
        "season_year",
        "winner",
        F.when(F.col("winner") == F.col("t1"), F.col("t2")).otherwise(F.col("t1")).alias("loser"),
    )


def team_season_ratings(m: DataFrame, start: float = 1500.0, k: float = 20.0) -> DataFrame:
    """Elo ratings updated once per season, one row per team in a used match.

    Every match of a season is rated against the ratings held before it:
    with ``E = 1 / (1 + 10^((Rl - Rw) / 400))`` the winner gains
    ``k * (1 - E)`` and the loser loses it, and a team's changes add up.
    A team that meets itself changes nothing.  Each season is one join and
    one aggregate; its ratings are written to the shared folder and only the
    list of seasons reaches the driver.  ``matches`` counts used matches.
    """
    from crease.session import new_output_dir

    spark = m.sparkSession
    used = rated_matches(m)
    sides = F.explode(F.array_distinct(F.array("winner", "loser"))).alias("team")
    ratings = used.select(sides).groupBy("team").agg(F.count(F.lit(1)).alias("matches"))
    ratings = ratings.select("team", F.lit(start).alias("rating"), "matches")
    folder = new_output_dir(spark, "season_ratings")
    for season in sorted(row.season_year for row in used.select("season_year").distinct().collect()):
        won = ratings.select(F.col("team").alias("winner"), F.col("rating").alias("rw"))
        lost = ratings.select(F.col("team").alias("loser"), F.col("rating").alias("rl"))
        played = used.filter(F.col("season_year") == season).groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("times"))
        gain = k * F.col("times") * (1 - 1 / (1 + F.pow(F.lit(10.0), (F.col("rl") - F.col("rw")) / 400)))
        rated = played.join(won, "winner").join(lost, "loser").withColumn("gain", gain)
        changes = rated.select(F.col("winner").alias("team"), "gain").unionByName(rated.select(F.col("loser").alias("team"), -F.col("gain")).toDF("team", "gain"))
        changes = changes.groupBy("team").agg(F.sum("gain").alias("change"))
        ratings = ratings.join(changes, "team", "left").select("team", (F.col("rating") + F.coalesce("change", F.lit(0.0))).alias("rating"), "matches")
        ratings.write.parquet(f"{folder}/{season}")
        ratings = spark.read.schema(ratings.schema).parquet(f"{folder}/{season}")
    return ratings


# Plain statement of the components for testing: every pair of teammates is a
# link and labels spread along links by recursion (fine for test tables; the
# job above never builds pairs).
TEAMMATE_COMPONENTS_SQL = """
WITH RECURSIVE sides AS (
  SELECT DISTINCT player_id, match_id,
         lower(regexp_replace(player_team, '^\\s+|\\s+$', '', 'g')) AS team
  FROM player_match
), links AS (
  SELECT DISTINCT a.player_id AS src, b.player_id AS dst
  FROM sides a JOIN sides b ON a.match_id = b.match_id AND a.team = b.team
), reach(player_id, label) AS (
  SELECT DISTINCT player_id, player_id FROM sides
  UNION
  SELECT l.dst, r.label FROM reach r JOIN links l ON r.player_id = l.src
), comp AS (
  SELECT player_id, MIN(label) AS component FROM reach GROUP BY player_id
)
SELECT player_id, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
