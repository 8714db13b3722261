"""Column expressions shared by the operators. All run inside the JVM; none is a Python UDF."""

from airstar.functions.text import strip_ws
from airstar.functions.time import (
    DAY_NAMES,
    epoch_seconds,
    hour_floor,
    parse_utc,
    utc_date,
    utc_day_of_week,
    utc_hour,
)

__all__ = [
    "DAY_NAMES",
    "epoch_seconds",
    "hour_floor",
    "parse_utc",
    "strip_ws",
    "utc_date",
    "utc_day_of_week",
    "utc_hour",
]
