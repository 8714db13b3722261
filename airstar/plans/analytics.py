"""Dashboard and report jobs over the collector tables.

Each job builds the clean readings (or the star) from ``tables_dir`` and applies one operator
of ``airstar.operators.analytics``. Parameters have defaults suited to a daily dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstar.functions import strip_ws
from airstar.operators import analytics as A
from airstar.operators import coverage
from airstar.operators.clean import typed_raw
from airstar.plans.warehouse import (
    CLEAN_ROWS_SQL,
    RAW_TYPED_SQL,
    STAR_CTES_SQL,
    clean_rows,
    star_from_tables,
)
from airstar.sources import tables

# Hours returned per city by the worst-hours report.
DEFAULT_TOP_K = 5
# Fine-particle threshold in µg/m³ (the WHO 24-hour guideline level for PM2.5).
DEFAULT_PM25_THRESHOLD = 15.0
DEFAULT_SAMPLE_FRACTION = 0.1
DEFAULT_SAMPLE_SEED = 42


def daily_city_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_city_means(clean_rows(spark, tables_dir))


def monthly_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_city_stats(clean_rows(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_profile(clean_rows(spark, tables_dir))


def weekday_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekday_weekend(*star_from_tables(spark, tables_dir))


def aqi_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.aqi_distribution(clean_rows(spark, tables_dir))


def city_ranking_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.city_ranking_pm25(clean_rows(spark, tables_dir))


def worst_hours_topk(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return A.worst_hours_topk(clean_rows(spark, tables_dir), k)


def missing_hours_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.missing_hours_per_city(clean_rows(spark, tables_dir))


def coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.coverage_by_day(*star_from_tables(spark, tables_dir))


def gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.gap_runs(clean_rows(spark, tables_dir))


def rolling_24h_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_24h_mean(clean_rows(spark, tables_dir))


def daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_change(A.daily_city_means(clean_rows(spark, tables_dir)))


def country_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.country_daily_means(clean_rows(spark, tables_dir))


def threshold_exceedances(
    spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_PM25_THRESHOLD
) -> DataFrame:
    return A.threshold_exceedances(clean_rows(spark, tables_dir), threshold)


def pollution_episodes(
    spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_PM25_THRESHOLD
) -> DataFrame:
    """Each city's spells of bad air: consecutive hours above the fine-particle threshold."""
    return coverage.pollution_episodes(clean_rows(spark, tables_dir), threshold)


def city_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.city_latest_reading(clean_rows(spark, tables_dir))


def registry_unobserved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.registry_unobserved(tables.locations(spark, tables_dir), clean_rows(spark, tables_dir))


def approx_pm25_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_pm25_quantiles(clean_rows(spark, tables_dir))


def approx_distinct_city_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_raw(tables.raw_readings(spark, tables_dir)).withColumn("city", strip_ws("city"))
    return A.approx_distinct_city_hours(typed, tables.locations(spark, tables_dir))


def sample_readings(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SAMPLE_SEED,
) -> DataFrame:
    return A.sample_readings(tables.raw_readings(spark, tables_dir), fraction, seed, "aq_readings_raw.parquet")


def daily_worst_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_worst_city(A.daily_city_means(clean_rows(spark, tables_dir)))


def pollutant_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.pollutant_peaks(clean_rows(spark, tables_dir))


# Reference SQL (DuckDB). Means, counts and ranks are exact; the approximate and sampled
# reports are checked against exact answers by the tests instead.

_CLEAN = f"WITH clean AS ({CLEAN_ROWS_SQL})"

DAILY_CITY_MEANS_SQL = f"""{_CLEAN}
SELECT city, CAST(datetime AS DATE) AS date, max(country) AS country, count(*) AS n_hours,
       max(aqi) AS aqi_max, avg(co) AS co_mean, avg(no) AS no_mean, avg(no2) AS no2_mean,
       avg(o3) AS o3_mean, avg(so2) AS so2_mean, avg(pm2_5) AS pm2_5_mean,
       avg(pm10) AS pm10_mean, avg(nh3) AS nh3_mean
FROM clean WHERE datetime IS NOT NULL
GROUP BY city, CAST(datetime AS DATE)
"""

MONTHLY_CITY_STATS_SQL = f"""{_CLEAN}
SELECT city, CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       count(*) AS n_hours, count(pm2_5) AS n_values, min(pm2_5) AS pm2_5_min,
       max(pm2_5) AS pm2_5_max, avg(pm2_5) AS pm2_5_mean, stddev_samp(pm2_5) AS pm2_5_stddev
FROM clean WHERE datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

HOURLY_PROFILE_SQL = f"""{_CLEAN}
SELECT city, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS n_hours,
       avg(pm2_5) AS pm2_5_mean, avg(no2) AS no2_mean, avg(o3) AS o3_mean
FROM clean WHERE datetime IS NOT NULL
GROUP BY 1, 2
"""

WEEKDAY_WEEKEND_SQL = f"""{STAR_CTES_SQL}
SELECT c.city, t.is_weekend, count(*) AS n_hours, avg(f.pm2_5) AS pm2_5_mean,
       avg(f.no2) AS no2_mean
FROM fact f JOIN dim_time t ON t.time_id = f.time_id JOIN dim_city c ON c.city_id = f.city_id
WHERE t.full_datetime IS NOT NULL
GROUP BY 1, 2
"""

AQI_DISTRIBUTION_SQL = f"""{_CLEAN}
SELECT city, aqi, count(*) AS n_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM clean GROUP BY city, aqi
"""

CITY_RANKING_PM25_SQL = f"""{_CLEAN}
SELECT year, month, city, pm2_5_mean,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY pm2_5_mean DESC) AS INTEGER) AS rank
FROM (SELECT CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
             city, avg(pm2_5) AS pm2_5_mean
      FROM clean WHERE datetime IS NOT NULL AND pm2_5 IS NOT NULL GROUP BY 1, 2, 3)
"""

WORST_HOURS_TOPK_SQL = f"""{_CLEAN}
SELECT city, CAST(rank AS INTEGER) AS rank, datetime, pm2_5, aqi
FROM (SELECT city, datetime, pm2_5, aqi,
             row_number() OVER (PARTITION BY city ORDER BY pm2_5 DESC, datetime ASC) AS rank
      FROM clean WHERE datetime IS NOT NULL AND pm2_5 IS NOT NULL)
WHERE rank <= {DEFAULT_TOP_K}
"""

MISSING_HOURS_PER_CITY_SQL = f"""{_CLEAN}
SELECT city, first_hour, last_hour, span_hours, observed_hours,
       span_hours - observed_hours AS missing_hours
FROM (SELECT city, min(date_trunc('hour', datetime)) AS first_hour,
             max(date_trunc('hour', datetime)) AS last_hour,
             CAST(date_diff('hour', min(date_trunc('hour', datetime)),
                            max(date_trunc('hour', datetime))) + 1 AS BIGINT) AS span_hours,
             count(*) AS observed_hours
      FROM clean WHERE datetime IS NOT NULL GROUP BY city)
"""

COVERAGE_BY_DAY_SQL = f"""{STAR_CTES_SQL}
, days AS (SELECT date, count(*) AS hours_observed FROM dim_time
           WHERE full_datetime IS NOT NULL GROUP BY date),
reads AS (SELECT t.date, count(DISTINCT f.city_id) AS cities_reporting, count(*) AS readings
          FROM fact f JOIN dim_time t ON t.time_id = f.time_id
          WHERE t.full_datetime IS NOT NULL GROUP BY t.date)
SELECT d.date, coalesce(r.cities_reporting, 0) AS cities_reporting, d.hours_observed,
       coalesce(r.readings, 0) AS readings,
       (SELECT count(*) FROM dim_city) * d.hours_observed AS expected,
       CASE WHEN (SELECT count(*) FROM dim_city) * d.hours_observed = 0 THEN NULL
            ELSE ((SELECT count(*) FROM dim_city) * d.hours_observed - coalesce(r.readings, 0))
                 / ((SELECT count(*) FROM dim_city) * d.hours_observed) END AS missing_ratio
FROM days d LEFT JOIN reads r ON r.date = d.date
"""

GAP_RUNS_SQL = f"""{_CLEAN}
SELECT city, prev_hour + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev_hour, hour) - 1 AS BIGINT) AS n_hours
FROM (SELECT city, date_trunc('hour', datetime) AS hour,
             lag(date_trunc('hour', datetime)) OVER (PARTITION BY city ORDER BY datetime) AS prev_hour
      FROM clean WHERE datetime IS NOT NULL)
WHERE date_diff('hour', prev_hour, hour) > 1
"""

ROLLING_24H_MEAN_SQL = f"""{_CLEAN}
SELECT a.city, a.datetime, count(b.pm2_5) AS n_values, avg(b.pm2_5) AS pm2_5_24h_mean
FROM clean a JOIN clean b
  ON b.city = a.city AND b.datetime IS NOT NULL
 AND date_trunc('hour', b.datetime) BETWEEN date_trunc('hour', a.datetime) - INTERVAL 23 HOUR
                                        AND date_trunc('hour', a.datetime)
WHERE a.datetime IS NOT NULL
GROUP BY a.city, a.datetime
"""

DAILY_CHANGE_SQL = f"""WITH daily AS ({DAILY_CITY_MEANS_SQL})
SELECT city, date, pm2_5_mean, lag(date) OVER w AS prev_date,
       pm2_5_mean - lag(pm2_5_mean) OVER w AS change
FROM daily WHERE pm2_5_mean IS NOT NULL
WINDOW w AS (PARTITION BY city ORDER BY date)
"""

COUNTRY_DAILY_MEANS_SQL = f"""{_CLEAN}
SELECT country, CAST(datetime AS DATE) AS date, count(DISTINCT city) AS n_cities,
       count(*) AS n_hours, avg(pm2_5) AS pm2_5_mean
FROM clean WHERE datetime IS NOT NULL GROUP BY 1, 2
"""

THRESHOLD_EXCEEDANCES_SQL = f"""{_CLEAN}
SELECT city, CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       count(*) AS n_hours, count(*) FILTER (WHERE pm2_5 > {DEFAULT_PM25_THRESHOLD}) AS n_exceed,
       count(*) FILTER (WHERE pm2_5 > {DEFAULT_PM25_THRESHOLD}) / count(*) AS share
FROM clean WHERE datetime IS NOT NULL AND pm2_5 IS NOT NULL GROUP BY 1, 2, 3
"""

POLLUTION_EPISODES_SQL = f"""{_CLEAN},
bad AS (SELECT city, country, pm2_5, date_trunc('hour', datetime) AS h
        FROM clean WHERE datetime IS NOT NULL AND pm2_5 > {DEFAULT_PM25_THRESHOLD}),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY city ORDER BY h) AS run
         FROM (SELECT *, CAST(lag(h) OVER (PARTITION BY city ORDER BY h) IS DISTINCT FROM h - INTERVAL 1 HOUR
                              AS INTEGER) AS starts FROM bad))
SELECT city, any_value(country) AS country, min(h) AS start_hour, max(h) AS end_hour,
       count(*) AS n_hours, avg(pm2_5) AS pm2_5_mean, max(pm2_5) AS pm2_5_max
FROM runs GROUP BY city, run
"""

CITY_LATEST_READING_SQL = f"""{_CLEAN}
SELECT city, country, datetime, aqi, pm2_5, pm10, no2, o3
FROM clean WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY datetime DESC) = 1
"""

REGISTRY_UNOBSERVED_SQL = f"""{_CLEAN}
SELECT city, country FROM aq_locations
WHERE city NOT IN (SELECT city FROM clean)
"""

# Exact statistics the approximate reports are measured against.
EXACT_DISTINCT_CITY_HOURS_SQL = f"""
WITH typed AS ({RAW_TYPED_SQL})
SELECT l.country, count(DISTINCT (t.city, date_trunc('hour', t.datetime))) AS n_city_hours,
       count(*) AS n_rows
FROM typed t LEFT JOIN aq_locations l ON l.city = t.city
WHERE t.datetime IS NOT NULL
GROUP BY l.country
"""

DAILY_WORST_CITY_SQL = f"""WITH daily AS ({DAILY_CITY_MEANS_SQL})
SELECT date, city, country, pm2_5_mean, n_hours,
       count(*) OVER (PARTITION BY date) AS n_cities
FROM daily WHERE pm2_5_mean IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY pm2_5_mean DESC, city) = 1
"""

POLLUTANT_PEAKS_SQL = f"""{_CLEAN},
long AS (
  SELECT city, datetime, 'aqi' AS pollutant, CAST(aqi AS DOUBLE) AS value FROM clean
  """ + "".join(
    f"UNION ALL SELECT city, datetime, '{c}', {c} FROM clean "
    for c in ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
) + """)
SELECT city, pollutant, value AS peak_value, datetime AS peak_at
FROM long WHERE datetime IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, pollutant ORDER BY value DESC, datetime) = 1
"""
