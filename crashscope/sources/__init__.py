"""Schemas, readers and the year-partitioned store."""

from crashscope.sources.readers import (
    load_chicago,
    load_nyc,
    load_us,
    plain_names,
    read_chicago_csv,
    read_csv_inferred,
    read_nyc_csv,
    read_table,
    read_us_csv,
    register_tables,
    table_path,
    with_chicago_time,
    with_nyc_time,
    with_start,
    write_table,
)
from crashscope.sources.schemas import CHICAGO_SCHEMA, NYC_SCHEMA, US_SCHEMA

__all__ = [
    "CHICAGO_SCHEMA", "NYC_SCHEMA", "US_SCHEMA", "load_chicago", "load_nyc", "load_us",
    "plain_names", "read_chicago_csv", "read_csv_inferred", "read_nyc_csv", "read_table",
    "read_us_csv", "register_tables", "table_path", "with_chicago_time", "with_nyc_time", "with_start", "write_table",
]
