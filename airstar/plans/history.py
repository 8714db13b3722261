"""Jobs that trace, complete and repair what has been collected."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from airstar.functions import strip_ws
from airstar.operators import history as H
from airstar.operators.clean import typed_raw
from airstar.plans.warehouse import RAW_TYPED_SQL
from airstar.schemas import MEASURES
from airstar.session import workspace
from airstar.sources import tables, versions

# The collector's recorded history: from the first of these instants to before the second.
PERIOD = datetime(2023, 11, 1, tzinfo=timezone.utc), datetime(2024, 4, 1, tzinfo=timezone.utc)


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_raw(tables.raw_readings(spark, tables_dir)).withColumn("city", strip_ws("city"))


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every clean row, with the time it stood in the clean table."""
    return H.clean_history(_typed(spark, tables_dir))


def plan_missing_history(
    spark: SparkSession, tables_dir: str, start: datetime = PERIOD[0], end: datetime = PERIOD[1]
) -> DataFrame:
    """The history calls that would complete every registry city's hours in a period."""
    locations, manifest = tables.locations(spark, tables_dir), tables.manifest(spark, tables_dir)
    return H.missing_history(_typed(spark, tables_dir), locations, manifest, start, end)


def repair_manifest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the manifest from the landed rows, write it below ``root`` and return it.

    ``plans.ingest.land_responses`` takes the same folder: it then skips every call of this
    manifest but the reopened ones, which stay open until they land again.
    """
    root = root or workspace(spark, "repaired-manifest")
    version = versions.new_version(root)
    H.repaired_manifest(_typed(spark, tables_dir), tables.manifest(spark, tables_dir)).write.parquet(version)
    versions.publish(spark, root, version)
    return read_repaired_manifest(spark, root)


def read_repaired_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The latest repaired manifest below ``root``."""
    version = versions.current(spark, root)
    if version is None:
        raise FileNotFoundError(f"no repaired manifest below {root}")
    return spark.read.parquet(version)


# Reference SQL (DuckDB).

_VALUES = ", ".join(["datetime", *MEASURES])
_ORDER = ", ".join(f"r.{c} DESC NULLS LAST" for c in ["datetime", "ingested_at", *MEASURES])

CLEAN_HISTORY_SQL = f"""
WITH typed AS (SELECT *, date_trunc('hour', datetime) AS h FROM ({RAW_TYPED_SQL})),
moments AS (SELECT DISTINCT city, h, ingested_at AS t FROM typed),
standing AS (
  SELECT m.city, m.h, m.t, {", ".join(f"r.{c}" for c in ["datetime", *MEASURES])}
  FROM moments m JOIN typed r ON r.city = m.city AND r.h IS NOT DISTINCT FROM m.h AND r.ingested_at <= m.t
  QUALIFY row_number() OVER (PARTITION BY m.city, m.h, m.t ORDER BY {_ORDER}) = 1),
compared AS (
  SELECT *, row({_VALUES}) AS now, lag(row({_VALUES})) OVER w AS before, row_number() OVER w AS place
  FROM standing WINDOW w AS (PARTITION BY city, h ORDER BY t))
SELECT city, h AS hour_bucket, row_number() OVER w AS version, t AS valid_from, lead(t) OVER w AS valid_to, {_VALUES}
FROM compared WHERE place = 1 OR now IS DISTINCT FROM before
WINDOW w AS (PARTITION BY city, h ORDER BY t)
"""

PLAN_MISSING_HISTORY_SQL = f"""
WITH hours AS (
  SELECT city, lat, lon, unnest(generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2024-03-31 23:00', INTERVAL 1 HOUR)) AS h
  FROM aq_locations),
missing AS (SELECT * FROM hours x WHERE NOT EXISTS (
  SELECT 1 FROM ({RAW_TYPED_SQL}) r WHERE r.city = x.city AND date_trunc('hour', r.datetime) = x.h)),
calls AS (
  SELECT city, lat, lon, strftime(h, '%Y-%m') AS label, CAST(min(h) AS DATE) AS run_date,
         CAST(epoch(min(h)) AS BIGINT) AS start_ts, CAST(epoch(max(h)) AS BIGINT) + 3599 AS end_ts, count(*) AS n_missing
  FROM missing GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM aq_landed m WHERE m.run_date = c.run_date
                  AND lower(m.city) = lower(c.city) AND m.label = c.label) AS forced
FROM calls c
"""

REPAIR_MANIFEST_SQL = f"""
WITH there AS (
  SELECT run_date, lower(city) AS city, label, count(*) AS n, min(datetime) AS low, max(datetime) AS high,
         max(ingested_at) AS at
  FROM ({RAW_TYPED_SQL}) GROUP BY ALL),
said AS (
  SELECT run_date, lower(city) AS city, label, sum(n_rows) AS n, max(timezone('UTC', landed_at)) AS at
  FROM (SELECT DISTINCT * FROM aq_landed) GROUP BY ALL)
SELECT run_date, city, label,
       CASE WHEN s.n IS NULL THEN 'added' WHEN coalesce(t.n, 0) < s.n THEN 'reopened'
            WHEN coalesce(t.n, 0) > s.n THEN 'corrected' ELSE 'kept' END AS status,
       coalesce(t.n, 0) AS n_rows, low AS min_datetime, high AS max_datetime, coalesce(t.at, s.at) AS landed_at
FROM there t FULL JOIN said s USING (run_date, city, label)
"""
