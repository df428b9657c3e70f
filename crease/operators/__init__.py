"""Filters, derived columns, joins, aggregates and top-k operators."""

from crease.operators import aggregates, enrich, joins, ranking

__all__ = ["aggregates", "enrich", "joins", "ranking"]
