"""Schemas, readers and views for the scoring feed's tables."""

from crease.sources.csv import (
    lenient_delivery_reader,
    read_appearances,
    read_csv_export,
    read_deliveries,
    read_lenient,
    read_matches,
    read_players,
    read_teams,
)
from crease.sources.schemas import (
    APPEARANCE_SCHEMA,
    DELIVERY_SCHEMA,
    MATCH_SCHEMA,
    PLAYER_SCHEMA,
    SCHEMAS,
    TEAM_SCHEMA,
)
from crease.sources.tables import Tables, load_tables, read_table, table_path
from crease.sources.views import register_views

__all__ = [
    "APPEARANCE_SCHEMA",
    "DELIVERY_SCHEMA",
    "MATCH_SCHEMA",
    "PLAYER_SCHEMA",
    "SCHEMAS",
    "TEAM_SCHEMA",
    "Tables",
    "lenient_delivery_reader",
    "load_tables",
    "read_appearances",
    "read_csv_export",
    "read_deliveries",
    "read_lenient",
    "read_matches",
    "read_players",
    "read_teams",
    "read_table",
    "register_views",
    "table_path",
]
