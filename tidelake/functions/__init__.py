"""Column expressions used across operators. All are built-in Spark functions (JVM side)."""
from tidelake.functions.text import strip_spaces
from tidelake.functions.time import (
    day_number,
    hour_floor,
    hours_between,
    iso_timestamp,
    utc_date,
)
from tidelake.functions.uri import path_segment_after

__all__ = [
    "strip_spaces",
    "day_number",
    "hour_floor",
    "hours_between",
    "iso_timestamp",
    "utc_date",
    "path_segment_after",
]
