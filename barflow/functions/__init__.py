"""Column expressions shared by the operators. All run JVM-side."""

from barflow.functions.calendar import (
    bar_date,
    calendar_parts,
    parse_day_first_minute,
    parse_request_timestamp,
    run_stamps,
    standardize_timestamp,
)
from barflow.functions.prices import conform_price, is_whole, nan_to_null, round_cents
from barflow.functions.records import to_json_records

__all__ = [
    "bar_date",
    "calendar_parts",
    "conform_price",
    "is_whole",
    "nan_to_null",
    "parse_day_first_minute",
    "parse_request_timestamp",
    "round_cents",
    "run_stamps",
    "standardize_timestamp",
    "to_json_records",
]
