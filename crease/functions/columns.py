"""Column expressions for the cricket domain.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by name cleaning: ASCII letters and digits only.
NAME_DROP_PATTERN = "[^a-zA-Z0-9]"
# Leading or trailing white space of a text.
OUTER_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_legal() -> Column:
    """A legal delivery: neither a wide nor a no-ball.

    A NULL ``wides`` or ``noballs`` makes the test NULL, which a filter drops
    and :func:`count_where` does not count.
    """
    return (F.col("wides") == 0) & (F.col("noballs") == 0)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count_if(condition)


def runs_with_extras() -> Column:
    """Runs off the bat plus extras, a NULL part counted as 0."""
    return F.coalesce(F.col("runs_scored"), F.lit(0)) + F.coalesce(F.col("extra_runs"), F.lit(0))


def is_high_impact(runs_over: int = 6) -> Column:
    """More than ``runs_over`` runs including extras, or a bowler's wicket.

    A plain six is not high impact.  The result is never NULL: a NULL part
    makes its own test false.
    """
    big_hit = (F.col("runs_scored") + F.col("extra_runs")) > runs_over
    return F.coalesce(big_hit, F.lit(False)) | F.coalesce(F.col("bowler_wicket"), F.lit(False))


def clean_name(c: str | Column) -> Column:
    """Delete every character but ASCII letters and digits, then lower-case.

    NULL stays NULL; a name made only of dropped characters becomes ''.
    Cleaning is idempotent.
    """
    return F.lower(F.regexp_replace(_col(c), NAME_DROP_PATTERN, ""))


def trim_space(c: str | Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks), keep case."""
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def team_key(c: str | Column) -> Column:
    """Comparable form of a team name: outer white space trimmed, lower-cased."""
    return F.lower(trim_space(c))


def batting_style(hand: str | Column, ignore_case: bool = False) -> Column:
    """``Left-Handed`` when the hand contains 'left', else ``Right-Handed``.

    By default the test is case-sensitive, so 'Left-hand bat' is
    Right-Handed; ``ignore_case=True`` folds case first.
    """
    h = _col(hand)
    if ignore_case:
        h = F.lower(h)
    return F.when(h.contains("left"), F.lit("Left-Handed")).otherwise(F.lit("Right-Handed"))


def win_margin_band(margin: str | Column = "win_margin", medium: int = 50, high: int = 100) -> Column:
    """``High`` from ``high``, ``Medium`` from ``medium``, else ``Low`` (NULL too)."""
    m = _col(margin)
    return (
        F.when(m >= high, F.lit("High"))
        .when((m >= medium) & (m < high), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def null_safe_ratio(numerator: Column, denominator: Column, scale: float | None = None) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0."""
    num = numerator.cast("double")
    if scale is not None:
        num = F.lit(float(scale)) * num
    return F.try_divide(num, denominator.cast("double"))
