"""Data-quality checks and cleaning jobs for the feed.

The feed enforces no keys: deliveries repeat, dimension rows repeat or
conflict, and some keys point nowhere.  The reports' inner joins silently
drop orphans and multiply on repeated dimension keys; these jobs make both
visible, and write cleaned tables.

Duplicate counting never collects rows into a group: rows are first
collapsed to distinct full rows with a count (a hash aggregate that
combines copies inside each task, so a row copied a million times costs
one row per task), and only those are grouped by key.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.versions import TASK_ROWS, in_small_tasks, row_hash
from crease.session import changed_setting
from crease.sources.schemas import DELIVERY_COLUMNS

DELIVERY_KEY = ["match_id", "innings_no", "over_id", "ball_id"]
ORPHAN_KINDS = ["match", "striker", "bowler"]
QUARANTINE_REASONS = ["null_key", "null_runs", "range", "extras"]
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


# --------------------------------------------------------------------------
# Repeats
# --------------------------------------------------------------------------


def deduplicate_deliveries(b: DataFrame) -> DataFrame:
    """One row per distinct delivery row over all 48 columns (NULL equals NULL)."""
    return b.select(*DELIVERY_COLUMNS).distinct()


def write_deduplicated_deliveries(b: DataFrame, path: str) -> str:
    """Write :func:`deduplicate_deliveries` as a Parquet table at ``path``.

    ``path`` must not exist yet; nothing already stored is replaced.
    Running the job again over the same input into a new folder gives the
    same table, and running it on its own output changes nothing.

    Copies meet by position, in as many tasks as keep the rows that each holds
    in memory to about ``TASK_ROWS``.
    """
    parts = max(1, b.count() // TASK_ROWS)
    placed = b.repartition(parts, *DELIVERY_KEY)
    deduplicate_deliveries(placed).write.mode("errorifexists").parquet(path)
    return path


def _versions_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Per key: rows holding it and distinct full rows among them."""
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy(*key).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )


def delivery_key_repeats(b: DataFrame) -> DataFrame:
    """Delivery positions held by more than one row (NULL equals NULL).

    ``distinct_rows = 1`` marks exact repeats; more means conflicting
    records for one position.  Full rows are told apart by a hash of their 48
    columns, so only positions, hashes and counts are shuffled.
    """
    versions = b.select(*DELIVERY_KEY, row_hash().alias("_hash")).groupBy(*DELIVERY_KEY, "_hash").agg(F.count(F.lit(1)).alias("_n"))
    positions = versions.groupBy(*DELIVERY_KEY).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return positions.filter(F.col("rows") > 1)


def duplicate_dimension_keys(m: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """Keys of the dimension tables that occur on more than one row.

    ``key`` is the key as decimal digits, two parts joined by '|';
    ``versions`` counts distinct full rows among the rows holding it.
    NULL keys are left out.
    """

    def dupes(name: str, df: DataFrame, key: list[str]) -> DataFrame:
        rows = df.filter(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in key)))
        counted = _versions_per_key(rows, key).filter(F.col("rows") > 1)
        return counted.select(
            F.lit(name).alias("table"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key"),
            "rows",
            "versions",
        )

    return (
        dupes("matches", m, ["match_id"])
        .unionByName(dupes("player_match", pm, ["match_id", "player_id"]))
        .unionByName(dupes("players", p, ["player_id"]))
    )


def merged_player_names(p: DataFrame) -> DataFrame:
    """Clean names shared by two or more player ids, with their stored spellings.

    Rows are reduced to distinct (clean name, id, stored name) first, so a
    name's group holds at most its distinct spellings, never raw rows.
    """
    from crease.functions import clean_name

    slim = (
        p.select(clean_name("player_name").alias("clean"), "player_id", "player_name")
        .filter(F.col("clean").isNotNull())
        .distinct()
    )
    return (
        slim.groupBy("clean")
        .agg(
            F.countDistinct("player_id").alias("player_ids"),
            F.sort_array(F.collect_set("player_name")).alias("raw_names"),
        )
        .filter(F.col("player_ids") >= 2)
        .withColumnRenamed("clean", "player_name")
    )


# --------------------------------------------------------------------------
# Orphans
# --------------------------------------------------------------------------


def _missing(rows: DataFrame, keys: DataFrame, on: list[tuple[str, str]], label: str, cols) -> DataFrame:
    """Rows of ``rows`` whose key has no row in ``keys`` (a NULL key never matches).

    The check runs on distinct keys, not rows: the keys present in
    ``rows`` (a partial aggregate, far fewer than rows) are anti-joined with
    the dimension's keys, and only then are the rows holding a missing key
    picked up with a NULL-safe semi join.  Missing keys are rare, so
    adaptive execution can usually broadcast them and the rows are never
    shuffled; if they are many, it falls back to a shuffle join.
    """
    left = [lk for lk, _ in on]
    present = rows.select(*left).distinct()
    known = keys.select(*[F.col(rk).alias(f"_k{i}") for i, (_, rk) in enumerate(on)]).distinct()
    absent = present.join(
        known, [present[lk] == known[f"_k{i}"] for i, lk in enumerate(left)], "left_anti"
    ).select(*[F.col(lk).alias(f"_m{i}") for i, lk in enumerate(left)])
    hit = [rows[lk].eqNullSafe(absent[f"_m{i}"]) for i, lk in enumerate(left)]
    return rows.join(absent, hit, "left_semi").select(*cols, F.lit(label).alias("missing"))


def _delivery_keys_with_missing(keys: DataFrame, m: DataFrame, pm: DataFrame) -> DataFrame:
    """Adds ``missing``: which of match, striker and bowler have no row (a NULL key never has one).

    ``keys`` holds one row per (match_id, striker, bowler), dealt by match.  The
    players of a match travel as one array, so one join there checks all three.
    """
    listed = m.select("match_id", F.lit(True).alias("_listed"), F.lit(None).cast("bigint").alias("player_id"))
    known = listed.unionByName(pm.select("match_id", "player_id"), allowMissingColumns=True).groupBy(F.col("match_id").alias("_match"))
    known = known.agg(F.max("_listed").alias("_listed"), F.collect_set("player_id").alias("_players"))
    found = {"match": F.col("_listed"), **{role: F.array_contains("_players", F.col(role)) for role in ("striker", "bowler")}}
    flags = [F.when(~F.coalesce(found[kind], F.lit(False)), F.lit(kind)) for kind in ORPHAN_KINDS]
    checked = keys.join(known, F.col("match_id") == F.col("_match"), "left")
    return checked.select(*keys.columns, F.array_compact(F.array(*flags)).alias("missing"))


def orphan_deliveries(b: DataFrame, m: DataFrame, pm: DataFrame) -> DataFrame:
    """Deliveries whose match, striker or bowler has no row; one row per failed check.

    All three checks run once on the distinct keys; the few keys that fail
    then pick up their deliveries, NULL keys included.  Keys are told apart by
    a hash there, and no task holds more than a fixed number of rows.
    """
    used = ["match_id", "striker", "bowler"]
    key = F.xxhash64(*used, F.array(*[F.col(c).isNull() for c in used]))
    rows = b.select("match_id", "innings_no", "over_id", "ball_id", "striker", "bowler")
    checked = _delivery_keys_with_missing(in_small_tasks(rows.select(*used), "match_id").distinct(), m, pm)
    bad = checked.filter(F.size("missing") > 0).select(key.alias("_bad"), "missing")
    placed = in_small_tasks(rows.withColumn("_key", key), "_key")
    return placed.join(bad, F.col("_key") == F.col("_bad")).select(*rows.columns, F.explode("missing").alias("missing"))


def orphan_appearances(pm: DataFrame, p: DataFrame, m: DataFrame) -> DataFrame:
    """Appearances whose player or match has no row; one row per failed check."""
    cols = ["player_match_sk", "match_id", "player_id"]
    rows = pm.select(*cols)
    return _missing(rows, p, [("player_id", "player_id")], "player", cols).unionByName(
        _missing(rows, m, [("match_id", "match_id")], "match", cols)
    )


def match_result_consistency(m: DataFrame) -> DataFrame:
    """Match rows whose toss or match winner is neither team as written.

    One scan: each row yields an array of failed checks, exploded into one
    output row per problem.
    """

    def neither(c: str) -> Column:
        return ~F.coalesce((F.col(c) == F.col("team1")) | (F.col(c) == F.col("team2")), F.lit(False))

    problems = F.filter(
        F.array(
            F.when(neither("toss_winner"), F.lit("toss_winner")),
            F.when(F.col("match_winner").isNotNull() & neither("match_winner"), F.lit("match_winner")),
        ),
        lambda x: x.isNotNull(),
    )
    return m.select(
        "match_id", "team1", "team2", "toss_winner", "match_winner", F.explode(problems).alias("problem")
    )


# --------------------------------------------------------------------------
# Quarantine
# --------------------------------------------------------------------------


def quarantine_reason() -> Column:
    """The first broken scoring rule of a delivery, or NULL when it passes.

    Rules in order: a NULL key part; a NULL run or extras part; an over,
    innings or run value out of range; extras that differ from their parts.
    """
    runs_parts = ["runs_scored", "extra_runs", "wides", "noballs", "byes", "legbyes", "penalty"]
    key_null = reduce(operator.or_, [F.col(c).isNull() for c in DELIVERY_KEY])
    runs_null = reduce(operator.or_, [F.col(c).isNull() for c in runs_parts])
    out_of_range = (
        ~F.col("over_id").between(1, 20)
        | ~F.col("innings_no").between(1, 4)
        | ~F.col("runs_scored").between(0, 6)
    )
    parts = F.col("wides") + F.col("noballs") + F.col("byes") + F.col("legbyes") + F.col("penalty")
    return (
        F.when(key_null, F.lit("null_key"))
        .when(runs_null, F.lit("null_runs"))
        .when(out_of_range, F.lit("range"))
        .when(F.col("extra_runs") != parts, F.lit("extras"))
    )


def flag_deliveries(b: DataFrame) -> DataFrame:
    """Every delivery with its 48 columns and ``reason`` (NULL for usable rows)."""
    return b.select(*DELIVERY_COLUMNS, quarantine_reason().alias("reason"))


def quarantine_bad_deliveries(b: DataFrame) -> DataFrame:
    """Deliveries that break a scoring rule, repeats kept, with the reason."""
    return flag_deliveries(b).filter(F.col("reason").isNotNull())


def write_quarantine_split(b: DataFrame, path: str) -> tuple[str, str]:
    """Split deliveries into a clean table and a quarantine table in one pass.

    The input is scanned once and written partitioned by outcome:
    ``<path>/outcome=clean`` holds usable rows and
    ``<path>/outcome=quarantine`` the rest with their reason.  Every input
    row lands in exactly one of the two.  Both files of a task are open at once,
    so it need not sort its rows in memory.  ``path`` must not exist yet.
    Returns both folders.
    """
    flagged = flag_deliveries(b).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    with changed_setting(b.sparkSession, OPEN_FILES, "2"):
        flagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return f"{path}/outcome=clean", f"{path}/outcome=quarantine"


def read_quarantine(b: DataFrame, path: str) -> DataFrame:
    """The quarantined rows that :func:`write_quarantine_split` wrote for ``b``; none if all were clean.

    An outcome without rows has no folder, so both are read together.
    """
    written = flag_deliveries(b).schema.add("outcome", "string")
    rows = b.sparkSession.read.schema(written).parquet(path).filter(F.col("outcome") == "quarantine")
    return rows.select(*DELIVERY_COLUMNS, "reason")


def _delivery_row_checks(b: DataFrame) -> DataFrame:
    """Repeated rows, repeated positions and quarantined rows, counted in one scan.

    Copies of a row are told by a hash of its 48 columns, so only positions,
    hashes and counts are shuffled.
    """
    rows = b.select(*DELIVERY_KEY, row_hash().alias("_hash"), quarantine_reason().alias("_reason"))
    flagged = [F.count_if(F.col("_reason") == r).alias(r) for r in QUARANTINE_REASONS]
    versions = in_small_tasks(rows, *DELIVERY_KEY).groupBy(*DELIVERY_KEY, "_hash").agg(F.count(F.lit(1)).alias("_n"), *flagged)
    positions = versions.groupBy(*DELIVERY_KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"), *[F.sum(r).alias(r) for r in QUARANTINE_REASONS]
    )
    return positions.agg(
        F.sum(F.col("rows") - F.col("versions")).alias("repeated_delivery_rows"),
        F.count_if(F.col("rows") > 1).alias("repeated_delivery_positions"),
        *[F.sum(r).alias(f"quarantine:{r}") for r in QUARANTINE_REASONS],
    )


def _orphan_delivery_checks(b: DataFrame, m: DataFrame, pm: DataFrame) -> DataFrame:
    """Orphan deliveries per missing kind, counted on keys that carry their number of rows."""
    used = ["match_id", "striker", "bowler"]
    keys = in_small_tasks(b.select(*used), "match_id").groupBy(*used).agg(F.count(F.lit(1)).alias("_n"))
    checked = _delivery_keys_with_missing(keys, m, pm)
    return checked.agg(
        *[
            F.sum(F.when(F.array_contains("missing", kind), F.col("_n"))).alias(f"orphan_deliveries:{kind}")
            for kind in ORPHAN_KINDS
        ]
    )


def data_quality_summary(b: DataFrame, m: DataFrame, pm: DataFrame, p: DataFrame) -> DataFrame:
    """One row per check with the number of rows it flags, for a health dashboard.

    Checks: exact repeated delivery rows (rows beyond the first copy),
    repeated delivery positions, orphan deliveries and appearances per
    missing kind, repeated dimension keys per table, merged clean names,
    match rows with an inconsistent winner, and quarantined deliveries per
    reason.  A check that finds nothing has a row with 0, so "clean" never
    looks like "not checked".  Deliveries are scanned twice in all.
    """

    def counts_by(prefix: str, df: DataFrame, column: str, kinds: list[str]) -> DataFrame:
        return df.agg(*[F.count_if(F.col(column) == kind).alias(f"{prefix}:{kind}") for kind in kinds])

    tables = ["matches", "player_match", "players"]
    counts = [
        _delivery_row_checks(b),
        _orphan_delivery_checks(b, m, pm),
        counts_by("orphan_appearances", orphan_appearances(pm, p, m), "missing", ["player", "match"]),
        counts_by("duplicate_keys", duplicate_dimension_keys(m, pm, p), "table", tables),
        merged_player_names(p).agg(F.count(F.lit(1)).alias("merged_player_names")),
        counts_by("match_result", match_result_consistency(m), "problem", ["toss_winner", "match_winner"]),
    ]
    checks = [c.fillna(0).unpivot([], c.columns, "check", "rows") for c in counts]
    return reduce(DataFrame.unionByName, checks)


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL
# --------------------------------------------------------------------------

_ALL = ", ".join(DELIVERY_COLUMNS)

DEDUPLICATE_DELIVERIES_SQL = "SELECT DISTINCT * FROM ball_by_ball"

DELIVERY_KEY_REPEATS_SQL = f"""
WITH v AS (SELECT {_ALL}, COUNT(*) AS n FROM ball_by_ball GROUP BY ALL)
SELECT match_id, innings_no, over_id, ball_id, CAST(SUM(n) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows
FROM v GROUP BY 1, 2, 3, 4 HAVING SUM(n) > 1
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
WITH m AS (SELECT *, COUNT(*) AS n FROM matches WHERE match_id IS NOT NULL GROUP BY ALL),
pm AS (SELECT *, COUNT(*) AS n FROM player_match
       WHERE match_id IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL),
p AS (SELECT *, COUNT(*) AS n FROM players WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT 'matches' AS "table", CAST(match_id AS VARCHAR) AS key, CAST(SUM(n) AS BIGINT) AS rows,
       COUNT(*) AS versions FROM m GROUP BY match_id HAVING SUM(n) > 1
UNION ALL
SELECT 'player_match', CAST(match_id AS VARCHAR) || '|' || CAST(player_id AS VARCHAR),
       CAST(SUM(n) AS BIGINT), COUNT(*) FROM pm GROUP BY match_id, player_id HAVING SUM(n) > 1
UNION ALL
SELECT 'players', CAST(player_id AS VARCHAR), CAST(SUM(n) AS BIGINT), COUNT(*)
FROM p GROUP BY player_id HAVING SUM(n) > 1
"""

MERGED_PLAYER_NAMES_SQL = """
WITH c AS (
  SELECT lower(regexp_replace(player_name, '[^a-zA-Z0-9]', '', 'g')) AS clean, player_id, player_name
  FROM players
)
SELECT clean AS player_name, COUNT(DISTINCT player_id) AS player_ids,
       list_sort(list(DISTINCT player_name)) AS raw_names
FROM c WHERE clean IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT player_id) >= 2
"""

ORPHAN_DELIVERIES_SQL = """
SELECT b.match_id, b.innings_no, b.over_id, b.ball_id, b.striker, b.bowler, 'match' AS missing
FROM ball_by_ball b WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = b.match_id)
UNION ALL
SELECT b.match_id, b.innings_no, b.over_id, b.ball_id, b.striker, b.bowler, 'striker'
FROM ball_by_ball b WHERE NOT EXISTS (
  SELECT 1 FROM player_match pm WHERE pm.match_id = b.match_id AND pm.player_id = b.striker)
UNION ALL
SELECT b.match_id, b.innings_no, b.over_id, b.ball_id, b.striker, b.bowler, 'bowler'
FROM ball_by_ball b WHERE NOT EXISTS (
  SELECT 1 FROM player_match pm WHERE pm.match_id = b.match_id AND pm.player_id = b.bowler)
"""

ORPHAN_APPEARANCES_SQL = """
SELECT pm.player_match_sk, pm.match_id, pm.player_id, 'player' AS missing
FROM player_match pm WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = pm.player_id)
UNION ALL
SELECT pm.player_match_sk, pm.match_id, pm.player_id, 'match'
FROM player_match pm WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = pm.match_id)
"""

MATCH_RESULT_CONSISTENCY_SQL = """
SELECT match_id, team1, team2, toss_winner, match_winner, 'toss_winner' AS problem
FROM matches WHERE NOT COALESCE(toss_winner = team1 OR toss_winner = team2, FALSE)
UNION ALL
SELECT match_id, team1, team2, toss_winner, match_winner, 'match_winner'
FROM matches
WHERE match_winner IS NOT NULL AND NOT COALESCE(match_winner = team1 OR match_winner = team2, FALSE)
"""

QUARANTINE_BAD_DELIVERIES_SQL = f"""
SELECT * FROM (
  SELECT {_ALL},
    CASE WHEN match_id IS NULL OR innings_no IS NULL OR over_id IS NULL OR ball_id IS NULL
           THEN 'null_key'
         WHEN runs_scored IS NULL OR extra_runs IS NULL OR wides IS NULL OR noballs IS NULL
              OR byes IS NULL OR legbyes IS NULL OR penalty IS NULL THEN 'null_runs'
         WHEN over_id NOT BETWEEN 1 AND 20 OR innings_no NOT BETWEEN 1 AND 4
              OR runs_scored NOT BETWEEN 0 AND 6 THEN 'range'
         WHEN extra_runs <> wides + noballs + byes + legbyes + penalty THEN 'extras'
    END AS reason
  FROM ball_by_ball
) WHERE reason IS NOT NULL
"""

def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS \"check\", COUNT(*) AS rows FROM ({sql})"


def _counts_by_sql(prefix: str, sql: str, column: str, kinds: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{prefix}{kind}' AS \"check\", COUNT(*) AS rows FROM ({sql}) WHERE {column} = '{kind}'"
        for kind in kinds
    )


DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT 'repeated_delivery_rows' AS "check", CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS rows
FROM (SELECT {_ALL}, COUNT(*) AS n FROM ball_by_ball GROUP BY ALL HAVING COUNT(*) > 1)""",
        _count_sql("repeated_delivery_positions", DELIVERY_KEY_REPEATS_SQL),
        _counts_by_sql("orphan_deliveries:", ORPHAN_DELIVERIES_SQL, "missing", ORPHAN_KINDS),
        _counts_by_sql("orphan_appearances:", ORPHAN_APPEARANCES_SQL, "missing", ["player", "match"]),
        _counts_by_sql("duplicate_keys:", DUPLICATE_DIMENSION_KEYS_SQL, '"table"', ["matches", "player_match", "players"]),
        _count_sql("merged_player_names", MERGED_PLAYER_NAMES_SQL),
        _counts_by_sql("match_result:", MATCH_RESULT_CONSISTENCY_SQL, "problem", ["toss_winner", "match_winner"]),
        _counts_by_sql("quarantine:", QUARANTINE_BAD_DELIVERIES_SQL, "reason", QUARANTINE_REASONS),
    ]
)
