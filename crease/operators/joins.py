"""Equi-joins between the fact table and its dimensions.

All joins are inner: unmatched and NULL keys drop out, and a repeated
dimension row multiplies the fact rows it matches.  Each side selects what
it contributes before the join, so shared column names (``season_year``,
``player_name``, ``match_date``...) never clash.

No side is forced to broadcast: the match and appearance tables grow with
the fact table.  Adaptive execution measures each side at run time and
broadcasts it only when it is actually small, falling back to a shuffle
join (with skewed partitions split) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deliveries_with_match(b: DataFrame, m: DataFrame, *match_columns: str) -> DataFrame:
    """Attach match columns (default ``season_year``, ``venue_name``) on ``match_id``."""
    cols = list(match_columns) or ["season_year", "venue_name"]
    return b.join(m.select("match_id", *cols), "match_id")


def _with_role(b: DataFrame, pm: DataFrame, role: str, pm_columns: list[str]) -> DataFrame:
    side = pm.select(
        F.col("match_id").alias("_pm_match_id"),
        F.col("player_id"),
        *[F.col(c) for c in pm_columns if c not in ("match_id", "player_id")],
    )
    joined = b.join(
        side,
        (b["match_id"] == side["_pm_match_id"]) & (b[role] == side["player_id"]),
    )
    return joined.drop("_pm_match_id")


def deliveries_with_striker(b: DataFrame, pm: DataFrame, *pm_columns: str) -> DataFrame:
    """Attach the batter's appearance on ``match_id`` and ``striker = player_id``."""
    return _with_role(b, pm, "striker", list(pm_columns))


def deliveries_with_bowler(b: DataFrame, pm: DataFrame, *pm_columns: str) -> DataFrame:
    """Attach the bowler's appearance on ``match_id`` and ``bowler = player_id``."""
    return _with_role(b, pm, "bowler", list(pm_columns))


def appearances_with_player(pm: DataFrame, p: DataFrame, *player_columns: str) -> DataFrame:
    """Attach the player's columns (default the cleaned ``player_name``).

    The appearance table's own ``player_name`` (as typed at the match) is
    not used.
    """
    cols = list(player_columns) or ["player_name"]
    left = pm.drop(*[c for c in cols if c in pm.columns])
    return left.join(p.select("player_id", *cols), "player_id")


def appearances_with_match(pm: DataFrame, m: DataFrame, *match_columns: str) -> DataFrame:
    """Attach match columns (default ``match_winner``) to each appearance."""
    cols = list(match_columns) or ["match_winner"]
    left = pm.drop(*[c for c in cols if c in pm.columns])
    return left.join(m.select("match_id", *cols), "match_id")
