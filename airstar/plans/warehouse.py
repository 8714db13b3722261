"""Whole warehouse jobs over a folder of collector tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds ``aq_readings_raw.parquet``,
``aq_locations.parquet`` and the other collector tables. Jobs that write place their outputs in
a fresh folder below the session's shared root (``spark.checkpoint.dir``) and return what the
job produces as a DataFrame.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions import hour_floor, parse_utc, strip_ws
from airstar.operators import clean as clean_ops
from airstar.operators import star as star_ops
from airstar.session import workspace
from airstar.sources import tables, versions
from airstar.sources import warehouse as store
from airstar.sources.jdbc import JdbcSettings

log = logging.getLogger("airstar")


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean readings of the collector tables, as a lazy plan (no write)."""
    raw = tables.raw_readings(spark, tables_dir)
    return clean_ops.clean_observations(raw, tables.locations(spark, tables_dir))


def scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed raw rows, typed; fails when there are none."""
    raw = tables.require_rows(tables.raw_readings(spark, tables_dir), "aq_readings_raw")
    return clean_ops.typed_raw(raw)


def parse_utc_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading-time text with its UTC instant and UTC hour."""
    texts = (
        tables.raw_readings(spark, tables_dir)
        .select(F.col("datetime").alias("datetime_text"))
        .filter(F.col("datetime_text").isNotNull())
        .distinct()
    )
    observed = parse_utc("datetime_text")
    return texts.select(
        "datetime_text", observed.alias("observed_at"), hour_floor(observed).alias("hour_bucket")
    )


def strip_city_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed city text with its stripped form."""
    cities = tables.raw_readings(spark, tables_dir).select(F.col("city").alias("raw_city")).distinct()
    return cities.select("raw_city", strip_ws("raw_city").alias("city"))


def build_clean(spark: SparkSession, tables_dir: str, clean_path: str) -> DataFrame:
    """Raw to clean, written at ``clean_path`` (replacing it); returns the written table.

    Fails when raw has no row. Logs the distinct cities lacking a country (dropping nothing)
    and a run summary.
    """
    raw = tables.require_rows(tables.raw_readings(spark, tables_dir), "aq_readings_raw")
    clean = clean_ops.clean_observations(raw, tables.locations(spark, tables_dir))
    store.write_clean(clean, clean_path)
    written = store.read_clean(spark, clean_path)
    report = clean_ops.clean_report(written).first()
    if report.unknown:
        log.warning("cities without a country: %s", report.unknown)
    log.info(
        "clean: %d rows, from %s to %s, cities %s",
        report.n_rows, report.first_datetime, report.last_datetime, report.cities,
    )
    return written


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per city and UTC hour, written to a fresh warehouse folder."""
    return build_clean(spark, tables_dir, f"{workspace(spark, 'warehouse')}/clean")


def clean_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.clean_summary(clean_rows(spark, tables_dir))


def unknown_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cities (stripped) that get no country, with their row count and registry presence."""
    locs = tables.locations(spark, tables_dir)
    registry = clean_ops.registry_lookup(locs).select(
        F.col("city").alias("_reg_city"), F.col("country").alias("_reg_country")
    )
    counted = (
        tables.raw_readings(spark, tables_dir)
        .select(strip_ws("city").alias("city"))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    joined = counted.join(registry, F.col("city") == F.col("_reg_city"), "left")
    return joined.filter(F.col("_reg_country").isNull()).select(
        "city", "n_rows", F.col("_reg_city").isNotNull().alias("in_registry")
    )


def dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_ops.dim_city(clean_rows(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_ops.dim_time(clean_rows(spark, tables_dir))


def build_star_tables(spark: SparkSession, clean: DataFrame, star_root: str, at: datetime | None = None):
    """Build and write the three star tables from ``clean``; return them read back.

    Dimensions are written first and read back, so the fact joins small materialised tables
    and no step recomputes the clean plan for them. Ids change with every build, so the tables
    are published together: readers see one version of all three, dated ``at`` (default: now).
    """
    version = versions.new_version(star_root, at)
    store.write_star_table(star_ops.dim_city(clean), version, "dim_city")
    store.write_star_table(star_ops.dim_time(clean), version, "dim_time")
    cities = store.read_star_table(spark, version, "dim_city")
    times = store.read_star_table(spark, version, "dim_time")
    store.write_star_table(star_ops.fact_air_quality(clean, cities, times), version, "fact_air_quality")
    versions.publish(spark, star_root, version)
    return cities, times, store.read_star_table(spark, version, "fact_air_quality")


def star_from_tables(spark: SparkSession, tables_dir: str):
    """Clean then star, both written below a fresh warehouse folder."""
    root = workspace(spark, "warehouse")
    clean = build_clean(spark, tables_dir, f"{root}/clean")
    return build_star_tables(spark, clean, f"{root}/star")


def fact_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_from_tables(spark, tables_dir)[2]


def log_coverage(cities: DataFrame, times: DataFrame, fact: DataFrame) -> None:
    log.info("coverage: %s", star_ops.coverage_report(cities, times, fact).first().asDict())


def build_star(spark: SparkSession, tables_dir: str, database: JdbcSettings | None = None,
               load: bool = True) -> DataFrame:
    """Write clean and the star; return the star's row counts. Logs the coverage report.

    With connection settings the star is also loaded into that database, unless ``load`` is off.
    """
    star = star_from_tables(spark, tables_dir)
    log_coverage(*star)
    if database and load:
        from airstar.plans.publish import load_star

        log.info("database load: %s", load_star(*star, database).first().asDict())
    return star_ops.star_row_counts(*star)


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities, times, fact = star_from_tables(spark, tables_dir)
    return star_ops.coverage_report(cities, times, fact)



# Reference SQL (DuckDB dialect) over the collector tables registered as views under their
# names. Instants are returned as naive UTC timestamps.

# Unicode White_Space characters, as an RE2 character class.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

RAW_TYPED_SQL = f"""
SELECT regexp_replace(city, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS city,
       city AS raw_city, lat, lon, datetime AS datetime_text,
       timezone('UTC', strptime(
           replace(substr(datetime, 1, 19), 'T', ' ')
           || CASE WHEN substr(datetime, 20) IN ('', 'Z') THEN '+00:00' ELSE substr(datetime, 20) END,
           '%Y-%m-%d %H:%M:%S%z')) AS datetime,
       CAST(trunc(aqi) AS INTEGER) AS aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3,
       run_date, label, timezone('UTC', ingested_at) AS ingested_at
FROM aq_readings_raw
"""

def clean_sql_over(typed: str) -> str:
    """Clean rows over a relation of typed readings with stripped ``city``."""
    return f"""
WITH typed AS ({typed}),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY city, date_trunc('hour', datetime)
      ORDER BY datetime DESC NULLS LAST, ingested_at DESC NULLS LAST, aqi DESC NULLS LAST,
               co DESC NULLS LAST, no DESC NULLS LAST, no2 DESC NULLS LAST, o3 DESC NULLS LAST,
               so2 DESC NULLS LAST, pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST,
               nh3 DESC NULLS LAST) AS rn
  FROM typed
)
SELECT r.city, l.country, l.lat, l.lon, r.datetime, r.aqi, r.co, r.no, r.no2, r.o3, r.so2,
       r.pm2_5, r.pm10, r.nh3
FROM ranked r LEFT JOIN aq_locations l ON l.city = r.city
WHERE r.rn = 1
"""


CLEAN_ROWS_SQL = clean_sql_over(RAW_TYPED_SQL)

SCAN_RAW_SQL = f"""
WITH typed AS ({RAW_TYPED_SQL})
SELECT raw_city AS city, lat, lon, datetime, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3,
       run_date, label, ingested_at
FROM typed
"""

PARSE_UTC_SQL = f"""
WITH typed AS ({RAW_TYPED_SQL})
SELECT DISTINCT datetime_text, datetime AS observed_at, date_trunc('hour', datetime) AS hour_bucket
FROM typed WHERE datetime_text IS NOT NULL
"""

STRIP_CITY_SQL = f"""
SELECT DISTINCT city AS raw_city,
       regexp_replace(city, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS city
FROM aq_readings_raw
"""

CLEAN_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_ROWS_SQL})
SELECT count(*) AS n_rows, list_sort(list_distinct(list(city))) AS cities,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM clean
"""

UNKNOWN_CITIES_SQL = f"""
WITH typed AS ({RAW_TYPED_SQL})
SELECT t.city, count(*) AS n_rows, bool_or(l.city IS NOT NULL) AS in_registry
FROM typed t LEFT JOIN aq_locations l ON l.city = t.city
WHERE l.country IS NULL
GROUP BY t.city
"""

# Bodies over a CTE named ``clean``.
_DIM_CITY_BODY = """
SELECT CAST(row_number() OVER (ORDER BY city, country NULLS LAST) AS INTEGER) AS city_id,
       city, country, latitude, longitude
FROM (SELECT city, country, min(lat) AS latitude, min(lon) AS longitude
      FROM clean GROUP BY city, country)
"""

_DIM_TIME_BODY = """
SELECT CAST(row_number() OVER (ORDER BY full_datetime NULLS LAST) AS INTEGER) AS time_id,
       full_datetime, CAST(full_datetime AS DATE) AS date,
       CAST(hour(full_datetime) AS INTEGER) AS hour,
       CAST(isodow(full_datetime) - 1 AS INTEGER) AS day_of_week,
       ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(full_datetime)] AS day_name,
       isodow(full_datetime) IN (6, 7) AS is_weekend,
       CAST(day(full_datetime) AS INTEGER) AS day,
       CAST(month(full_datetime) AS INTEGER) AS month,
       CAST(year(full_datetime) AS INTEGER) AS year
FROM (SELECT DISTINCT date_trunc('hour', datetime) AS full_datetime FROM clean)
"""

_FACT_BODY = """
SELECT CAST(row_number() OVER (ORDER BY t.time_id, c.city_id) AS BIGINT) AS fact_id,
       c.city_id, t.time_id, k.datetime AS observed_at,
       k.aqi, k.co, k.no, k.no2, k.o3, k.so2, k.pm2_5, k.pm10, k.nh3
FROM clean k
LEFT JOIN dim_city c ON c.city = k.city AND c.country IS NOT DISTINCT FROM k.country
LEFT JOIN dim_time t ON t.full_datetime IS NOT DISTINCT FROM date_trunc('hour', k.datetime)
"""

def star_ctes_over(clean: str) -> str:
    """The star of a relation of clean rows as CTEs ``clean``, ``dim_city``, ``dim_time``, ``fact``."""
    return f"""
WITH clean AS ({clean}),
dim_city AS ({_DIM_CITY_BODY}),
dim_time AS ({_DIM_TIME_BODY}),
fact AS ({_FACT_BODY})
"""


STAR_CTES_SQL = star_ctes_over(CLEAN_ROWS_SQL)

DIM_CITY_SQL = f"WITH clean AS ({CLEAN_ROWS_SQL}) {_DIM_CITY_BODY}"

DIM_TIME_SQL = f"WITH clean AS ({CLEAN_ROWS_SQL}) {_DIM_TIME_BODY}"

FACT_AIR_QUALITY_SQL = f"{STAR_CTES_SQL} SELECT * FROM fact"

BUILD_STAR_SQL = f"""
WITH clean AS ({CLEAN_ROWS_SQL})
SELECT 'dim_city' AS table_name, count(*) AS n_rows
  FROM (SELECT DISTINCT city, country FROM clean)
UNION ALL
SELECT 'dim_time', count(*) FROM (SELECT DISTINCT date_trunc('hour', datetime) FROM clean)
UNION ALL
SELECT 'fact_air_quality', count(*) FROM clean
"""

COVERAGE_REPORT_SQL = f"""
WITH clean AS ({CLEAN_ROWS_SQL}),
n AS (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT city, country FROM clean)) AS n_cities,
         (SELECT count(*) FROM (SELECT DISTINCT date_trunc('hour', datetime) FROM clean)) AS n_hours,
         (SELECT count(*) FROM clean) AS actual
)
SELECT n_cities, n_hours, n_cities * n_hours AS expected, actual,
       n_cities * n_hours - actual AS missing,
       CASE WHEN n_cities * n_hours = 0 THEN NULL
            ELSE (n_cities * n_hours - actual) / (n_cities * n_hours) END AS missing_ratio
FROM n
"""
