"""UTC time handling that never depends on the session time zone.

Reading times arrive as provider text. Parsing normalises the offset into the text itself, so
the instant is fixed whatever ``spark.sql.session.timeZone`` says; hours, dates and weekdays are
then derived from Unix seconds by arithmetic, which is UTC by definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading-time text: date, a space or 'T', time in whole seconds, then 'Z', an offset
# '+HH:MM' / '-HH:MM', or nothing (meaning UTC).
READING_TIME_FORM = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"

# Day names of the time dimension, Monday first (day_of_week 0 to 6).
DAY_NAMES = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400
# 1970-01-01 was a Thursday, day 3 when Monday is 0.
_EPOCH_WEEKDAY = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """Reading-time text to a UTC instant; null stays null, any other form fails the job.

    The text is checked against the accepted form, a missing offset is written as 'Z', and
    Spark's ISO-8601 cast reads it; the offset in the text fixes the instant, so the session
    time zone plays no part. Each row is parsed once.
    """
    t = _col(text)
    with_zone = F.when(F.length(t) == 19, F.concat(t, F.lit("Z"))).otherwise(t)
    parsed = F.when(t.rlike(READING_TIME_FORM), with_zone.try_cast("timestamp"))
    failure = F.when(
        t.isNotNull(), F.raise_error(F.concat(F.lit("unparseable reading time: "), t))
    ).cast("timestamp")
    return F.coalesce(parsed, failure)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole Unix seconds of an instant (fractions dropped)."""
    return F.unix_seconds(_col(ts))


def hour_floor(ts: Column | str) -> Column:
    """The instant floored to its whole UTC hour."""
    hours = F.floor(epoch_seconds(ts) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * _SECONDS_PER_HOUR)


def _epoch_day(ts: Column | str) -> Column:
    return F.floor(epoch_seconds(ts) / _SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(_epoch_day(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(epoch_seconds(ts) / _SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """The UTC weekday, Monday 0 through Sunday 6."""
    return F.pmod(_epoch_day(ts) + _EPOCH_WEEKDAY, F.lit(7)).cast("int")


def day_name(day_of_week: Column | str) -> Column:
    """French day name of a Monday-0 weekday number."""
    d = _col(day_of_week)
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(d.isNotNull(), F.element_at(names, d + 1))
