"""Reusable column expressions shared by the operators and reports."""

from crease.functions.columns import (
    batting_style,
    clean_name,
    count_where,
    is_high_impact,
    is_legal,
    null_safe_ratio,
    runs_with_extras,
    team_key,
    trim_space,
    win_margin_band,
)

__all__ = [
    "batting_style",
    "clean_name",
    "count_where",
    "is_high_impact",
    "is_legal",
    "null_safe_ratio",
    "runs_with_extras",
    "team_key",
    "trim_space",
    "win_margin_band",
]
