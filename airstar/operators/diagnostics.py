"""Diagnostics of the landed raw table: repeats, lateness, label drift, odd values, conflicts.

All are single aggregations over raw rows; hot cities are absorbed by map-side partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstar.functions import epoch_seconds, hour_floor, parse_utc, strip_ws, utc_date
from airstar.operators.quality import MEASURE_PRECISION, MEASURE_SCALE, numeric_violation
from airstar.schemas import CONCENTRATIONS, MEASURES, RAW_STORED

_LIVE_LABEL = r"^\d{2}h\z"


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def raw_repeated_rows(raw: DataFrame) -> DataFrame:
    """Stored rows landed more than once exactly (nulls equal), with their number of copies."""
    cols = RAW_STORED.fieldNames()
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
    )


def _timed(raw: DataFrame) -> DataFrame:
    """Raw rows with a reading time, parsed, and the stripped city."""
    return raw.filter(F.col("datetime").isNotNull()).select(
        strip_ws("city").alias("city"), parse_utc("datetime").alias("observed_at"),
        "run_date", "label", "ingested_at",
    )


def ingest_lag_by_day(raw: DataFrame) -> DataFrame:
    """Per UTC landing date and kind (live or history): rows, mean and greatest lag in seconds."""
    timed = _timed(raw)
    lag = (_micros("ingested_at") - _micros("observed_at")) / 1e6
    kind = F.when(F.col("label").endswith("h"), "live").otherwise("history")
    return (
        timed.select(utc_date("ingested_at").alias("ingest_date"), kind.alias("kind"), lag.alias("lag"))
        .groupBy("ingest_date", "kind")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("lag").alias("mean_lag_seconds"),
             F.max("lag").alias("max_lag_seconds"))
    )


def late_arrivals(raw: DataFrame, bound_hours: float) -> DataFrame:
    """Per city: rows, rows landed after their hour's end plus ``bound_hours``, greatest delay."""
    if bound_hours < 0:
        raise ValueError("bound_hours must not be negative")
    timed = _timed(raw)
    hour_end_micros = _micros(hour_floor("observed_at")) + 3_600_000_000
    delay_hours = (_micros("ingested_at") - hour_end_micros) / 3.6e9
    late = _micros("ingested_at") > hour_end_micros + F.lit(int(round(bound_hours * 3.6e9)))
    per_city = (
        timed.select("city", delay_hours.alias("delay"), late.alias("late"))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("late").alias("n_late"),
             F.max("delay").alias("_max_delay"))
    )
    return per_city.select(
        "city", "n_rows", "n_late",
        F.when(F.col("_max_delay") > 0, F.col("_max_delay")).alias("max_delay_hours"),
    )


def label_hour_drift(raw: DataFrame) -> DataFrame:
    """Per city: live rows whose reading hour or date differs from the poll's label."""
    live = _timed(raw).filter(F.col("label").rlike(_LIVE_LABEL))
    label_hour = F.substring("label", 1, 2).cast("long")
    label_instant = F.unix_date("run_date").cast("long") * 86400 + label_hour * 3600
    reading_hour = F.floor(epoch_seconds("observed_at") / 3600) * 3600
    lead = label_instant - epoch_seconds("observed_at")
    per_city = live.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_live"),
        F.count_if(reading_hour < label_instant).alias("n_earlier_hour"),
        F.count_if(utc_date("observed_at") < F.col("run_date")).alias("n_earlier_day"),
        F.count_if(reading_hour > label_instant).alias("n_later"),
        F.max(lead).alias("_max_lead"),
    )
    return per_city.select(
        "city", "n_live", "n_earlier_hour", "n_earlier_day", "n_later",
        F.when(F.col("_max_lead") > 0, F.col("_max_lead")).cast("long").alias("max_lead_seconds"),
    )


def out_of_range_readings(raw: DataFrame) -> DataFrame:
    """One row per stored measure value that is negative or cannot be stored as declared."""
    def bad(c: str) -> Column:
        v = F.col(c)
        negative = v.isNotNull() & (v < 0)
        if c == "aqi":
            return negative | (v.isNotNull() & ((v != F.floor(v)) | (v < 1) | (v > 5)))
        return negative | numeric_violation(v, MEASURE_PRECISION, MEASURE_SCALE)

    flags = [bad(c) for c in MEASURES]
    any_bad = flags[0]
    for f in flags[1:]:
        any_bad = any_bad | f
    suspects = raw.filter(any_bad).select(
        "city", "datetime", "ingested_at",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), flag.alias("bad"))
            for c, flag in zip(MEASURES, flags)
        ])).alias("_m"),
    )
    return suspects.filter("_m.bad").select(
        "city", "datetime", "ingested_at", "_m.column_name", "_m.value"
    )


def hour_conflicts(raw: DataFrame) -> DataFrame:
    """City-hours with several raw rows: rows, distinct versions (nulls equal), distinct ingests."""
    typed = raw.select(
        strip_ws("city").alias("city"), parse_utc("datetime").alias("datetime"),
        F.col("aqi").cast("int").alias("aqi"), *CONCENTRATIONS, "ingested_at",
    )
    version = F.struct("datetime", *MEASURES)
    return (
        typed.groupBy("city", hour_floor("datetime").alias("hour_bucket"))
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.countDistinct(version).alias("n_versions"),
             F.countDistinct("ingested_at").alias("n_ingests"))
        .filter(F.col("n_rows") >= 2)
    )
