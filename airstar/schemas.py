"""Declared schemas of every layer. Nothing is ever inferred from the data."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight pollutant concentrations, in the provider's order (µg/m³).
CONCENTRATIONS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
# The provider's 1-5 index followed by the concentrations.
MEASURES = ["aqi"] + CONCENTRATIONS


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


def _measures(aqi_type: T.DataType) -> list[tuple[str, T.DataType]]:
    return [("aqi", aqi_type)] + [(c, T.DoubleType()) for c in CONCENTRATIONS]


LOCATIONS = T.StructType(
    _fields(("city", T.StringType()), ("country", T.StringType()),
            ("lat", T.DoubleType()), ("lon", T.DoubleType()))
)

# Raw readings as landed: time as provider text, index as a float.
RAW_STORED = T.StructType(
    _fields(("city", T.StringType()), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
            ("datetime", T.StringType()), *_measures(T.DoubleType()),
            ("run_date", T.DateType()), ("label", T.StringType()),
            ("ingested_at", T.TimestampType()))
)

# Raw readings typed: time as a UTC instant, index as an integer.
RAW_TYPED = T.StructType(
    _fields(("city", T.StringType()), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
            ("datetime", T.TimestampType()), *_measures(T.IntegerType()),
            ("run_date", T.DateType()), ("label", T.StringType()),
            ("ingested_at", T.TimestampType()))
)

RESPONSES = T.StructType(
    _fields(("call_id", T.LongType()), ("city", T.StringType()), ("lat", T.DoubleType()),
            ("lon", T.DoubleType()), ("run_date", T.DateType()), ("label", T.StringType()),
            ("start_ts", T.LongType()), ("end_ts", T.LongType()),
            ("fetched_at", T.TimestampType()), ("http_status", T.IntegerType()),
            ("error", T.StringType()), ("body", T.StringType()))
)

MANIFEST = T.StructType(
    _fields(("run_date", T.DateType()), ("city", T.StringType()), ("label", T.StringType()),
            ("n_rows", T.LongType()), ("min_datetime", T.TimestampType()),
            ("max_datetime", T.TimestampType()), ("landed_at", T.TimestampType()))
)

BACKFILL_RANGES = T.StructType(
    _fields(("range_id", T.LongType()), ("city", T.StringType()),
            ("range_start", T.TimestampType()), ("range_end", T.TimestampType()),
            ("skip_existing", T.BooleanType()), ("requested_at", T.TimestampType()))
)

CLEAN = T.StructType(
    _fields(("city", T.StringType()), ("country", T.StringType()), ("lat", T.DoubleType()),
            ("lon", T.DoubleType()), ("datetime", T.TimestampType()),
            *_measures(T.IntegerType()))
)
CLEAN_COLUMNS = CLEAN.fieldNames()

DIM_CITY = T.StructType(
    _fields(("city_id", T.IntegerType()), ("city", T.StringType()), ("country", T.StringType()),
            ("latitude", T.DoubleType()), ("longitude", T.DoubleType()))
)

DIM_TIME = T.StructType(
    _fields(("time_id", T.IntegerType()), ("full_datetime", T.TimestampType()),
            ("date", T.DateType()), ("hour", T.IntegerType()), ("day_of_week", T.IntegerType()),
            ("day_name", T.StringType()), ("is_weekend", T.BooleanType()),
            ("day", T.IntegerType()), ("month", T.IntegerType()), ("year", T.IntegerType()))
)

FACT = T.StructType(
    _fields(("fact_id", T.LongType()), ("city_id", T.IntegerType()), ("time_id", T.IntegerType()),
            ("observed_at", T.TimestampType()), *_measures(T.IntegerType()))
)

# Landed raw rows as written by the landing step: the typed reading plus its landing key.
LANDED_ROWS = T.StructType(
    _fields(("call_id", T.LongType()), ("city", T.StringType()), ("lat", T.DoubleType()),
            ("lon", T.DoubleType()), ("datetime", T.TimestampType()),
            *_measures(T.IntegerType()), ("run_date", T.DateType()), ("label", T.StringType()),
            ("ingested_at", T.TimestampType()))
)

# One row per named check: the shape every constraint query returns.
CHECK_RESULT = T.StructType(
    _fields(("table_name", T.StringType()), ("constraint_name", T.StringType()),
            ("n_violations", T.LongType()))
)

TABLE_SCHEMAS = {
    "aq_locations": LOCATIONS,
    "aq_readings_raw": RAW_STORED,
    "aq_responses": RESPONSES,
    "aq_landed": MANIFEST,
    "aq_backfill_ranges": BACKFILL_RANGES,
}
