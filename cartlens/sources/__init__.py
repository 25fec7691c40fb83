"""Reading landed tables and publishing results."""

from cartlens.sources.publish import Publication, current_versions, read_published
from cartlens.sources.tables import (
    MissingColumnsError,
    bind_columns,
    raw_events,
    raw_events_from_csv,
    raw_orders,
    raw_orders_from_csv,
    read_csv_text,
    read_table,
    table_path,
)

__all__ = [
    "MissingColumnsError",
    "Publication",
    "bind_columns",
    "current_versions",
    "raw_events",
    "raw_events_from_csv",
    "raw_orders",
    "raw_orders_from_csv",
    "read_csv_text",
    "read_published",
    "read_table",
    "table_path",
]
