"""Readers of landed feeds, with declared schemas and the shared cleaning rules."""

from .feeds import (
    Feeds,
    clean_feed,
    employment_feed,
    finite_doubles,
    flag_conflicts,
    latest_price_deliveries,
    newest_collection,
    read_optional,
    read_table,
    table_path,
)

__all__ = [
    "Feeds",
    "clean_feed",
    "employment_feed",
    "finite_doubles",
    "flag_conflicts",
    "latest_price_deliveries",
    "newest_collection",
    "read_optional",
    "read_table",
    "table_path",
]
