"""Diagnostic jobs over the landed raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstar.operators import diagnostics as D
from airstar.plans.warehouse import RAW_TYPED_SQL
from airstar.sources import tables

# Lateness allowed after a reading's hour closes before the row counts as late.
DEFAULT_LATENESS_HOURS = 3.0


def raw_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.raw_repeated_rows(tables.raw_readings(spark, tables_dir))


def ingest_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.ingest_lag_by_day(tables.raw_readings(spark, tables_dir))


def late_arrivals(
    spark: SparkSession, tables_dir: str, bound_hours: float = DEFAULT_LATENESS_HOURS
) -> DataFrame:
    return D.late_arrivals(tables.raw_readings(spark, tables_dir), bound_hours)


def label_hour_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.label_hour_drift(tables.raw_readings(spark, tables_dir))


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.out_of_range_readings(tables.raw_readings(spark, tables_dir))


def hour_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.hour_conflicts(tables.raw_readings(spark, tables_dir))


# Reference SQL (DuckDB).

_ALL = ("city, lat, lon, datetime, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3, run_date, label, "
        "ingested_at")

RAW_REPEATED_ROWS_SQL = f"""
SELECT {_ALL.replace('ingested_at', "timezone('UTC', ingested_at) AS ingested_at")}, count(*) AS n_copies
FROM aq_readings_raw GROUP BY ALL HAVING count(*) >= 2
"""

_TIMED = f"(SELECT * FROM ({RAW_TYPED_SQL}) WHERE datetime_text IS NOT NULL)"

INGEST_LAG_BY_DAY_SQL = f"""
SELECT CAST(ingested_at AS DATE) AS ingest_date,
       CASE WHEN label LIKE '%h' THEN 'live' ELSE 'history' END AS kind,
       count(*) AS n_rows,
       avg((epoch_us(ingested_at) - epoch_us(datetime)) / 1e6) AS mean_lag_seconds,
       max((epoch_us(ingested_at) - epoch_us(datetime)) / 1e6) AS max_lag_seconds
FROM {_TIMED} GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT city, count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at > date_trunc('hour', datetime) + INTERVAL 1 HOUR
                                            + INTERVAL {int(DEFAULT_LATENESS_HOURS * 3600)} SECOND) AS n_late,
       CASE WHEN max(epoch_us(ingested_at) - epoch_us(date_trunc('hour', datetime) + INTERVAL 1 HOUR)) > 0
            THEN max(epoch_us(ingested_at) - epoch_us(date_trunc('hour', datetime) + INTERVAL 1 HOUR)) / 3.6e9
       END AS max_delay_hours
FROM {_TIMED} GROUP BY city
"""

LABEL_HOUR_DRIFT_SQL = rf"""
WITH live AS (
  SELECT city, datetime, run_date,
         CAST(run_date AS TIMESTAMP) + CAST(substr(label, 1, 2) AS INTEGER) * INTERVAL 1 HOUR AS label_at
  FROM {_TIMED} WHERE regexp_matches(label, '^\d{{2}}h$'))
SELECT city, count(*) AS n_live,
       count(*) FILTER (WHERE date_trunc('hour', datetime) < label_at) AS n_earlier_hour,
       count(*) FILTER (WHERE CAST(datetime AS DATE) < run_date) AS n_earlier_day,
       count(*) FILTER (WHERE date_trunc('hour', datetime) > label_at) AS n_later,
       CASE WHEN max(epoch(label_at) - epoch(datetime)) > 0
            THEN CAST(max(epoch(label_at) - epoch(datetime)) AS BIGINT) END AS max_lead_seconds
FROM live GROUP BY city
"""


def _exact(col: str) -> str:
    return f"abs(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 12)), 3)) >= 10000000"


OUT_OF_RANGE_READINGS_SQL = " UNION ALL ".join(
    [
        "SELECT city, datetime, timezone('UTC', ingested_at) AS ingested_at, 'aqi' AS column_name, "
        "aqi AS value FROM aq_readings_raw "
        "WHERE aqi IS NOT NULL AND (aqi < 0 OR aqi <> floor(aqi) OR aqi < 1 OR aqi > 5)"
    ]
    + [
        f"SELECT city, datetime, timezone('UTC', ingested_at), '{c}', {c} FROM aq_readings_raw "
        f"WHERE {c} IS NOT NULL AND ({c} < 0 OR {_exact(c)})"
        for c in ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
    ]
)

HOUR_CONFLICTS_SQL = f"""
SELECT city, date_trunc('hour', datetime) AS hour_bucket, count(*) AS n_rows,
       count(DISTINCT (datetime, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3)) AS n_versions,
       count(DISTINCT ingested_at) AS n_ingests
FROM ({RAW_TYPED_SQL})
GROUP BY 1, 2 HAVING count(*) >= 2
"""
