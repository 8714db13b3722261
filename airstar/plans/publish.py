"""Publishing the warehouse: an ordered CSV export, catalog tables and a database load."""

from __future__ import annotations

import logging
import time
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstar.functions import strip_ws, utc_date
from airstar.operators import clean as clean_ops
from airstar.operators import quality
from airstar.operators import star as star_ops
from airstar.operators.ids import positional_ids
from airstar.plans.checks import STAR_INTEGRITY_BODY
from airstar.plans.warehouse import (
    CLEAN_ROWS_SQL,
    RAW_TYPED_SQL,
    STAR_CTES_SQL,
    build_clean,
    build_star_tables,
    star_ctes_over,
    star_from_tables,
)
from airstar.schemas import CLEAN, CLEAN_COLUMNS, CONCENTRATIONS, MEASURES
from airstar.session import sized_broadcast, workspace
from airstar.sources import jdbc, tables, versions
from airstar.sources import warehouse as store
from airstar.sources.raw_csv import CSV_NULL

log = logging.getLogger("airstar")

# Instants in CSV text carry their offset, so reading them back never depends on a time zone.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"


#: Builds of the version history: the first days of half a year.
BUILD_TIMES = tuple(datetime(2024, month, 1, tzinfo=timezone.utc) for month in range(1, 7))


def _write_csv(df: DataFrame, path: str) -> None:
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIME_FORMAT)
        .csv(path)
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .csv(path)
    )


def write_clean_csv(clean: DataFrame, root: str, single_file: bool = False) -> str:
    """Replace the CSV export at ``root``: UTF-8, header row, rows in chronological order.

    The export is written as a new version and published by moving the pointer; returns the
    version's folder.

    The sort is a range shuffle, so part files in name order hold ascending slices of time.
    ``single_file`` funnels the sorted rows through one writer; use it only for small tables.
    """
    ordered = clean.select(*CLEAN_COLUMNS).orderBy(
        F.col("datetime").asc_nulls_last(), F.col("city").asc()
    )
    if single_file:
        ordered = ordered.coalesce(1)
    path = versions.new_version(root)
    _write_csv(ordered, path)
    versions.publish(clean.sparkSession, root, path)
    return path


def read_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """The current CSV export below ``root``."""
    path = versions.current(spark, root)
    if path is None:
        raise FileNotFoundError(f"no export below {root}")
    return _read_csv(spark, path, CLEAN)


def write_star_csv(cities: DataFrame, times: DataFrame, fact: DataFrame, root: str) -> str:
    """Replace the star's CSV export at ``root``: one folder of files per table.

    All three tables are published together, so readers never join tables of two exports.
    Returns the new version's folder.
    """
    path = versions.new_version(root)
    for name, df in zip(store.STAR_TABLES, [cities, times, fact]):
        _write_csv(df, f"{path}/{name}")
    versions.publish(fact.sparkSession, root, path)
    return path


def star_rows(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows with the attributes of their city and hour."""
    return fact.join(sized_broadcast(cities), "city_id", "left").join(
        sized_broadcast(times), "time_id", "left"
    )


def export_star_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the star, export its tables as CSV, and return the exported rows joined."""
    root = root or f"{workspace(spark, 'export')}/star_csv"
    path = write_star_csv(*star_from_tables(spark, tables_dir), root)
    exported = [_read_csv(spark, f"{path}/{name}", schema) for name, schema in store.STAR_TABLES.items()]
    for r in star_ops.star_row_counts(*exported).collect():
        log.info("exported %s: %d rows", r.table_name, r.n_rows)
    return star_rows(*exported).select(
        "fact_id", "city", "country", "latitude", "longitude", "full_datetime", "day_name",
        "is_weekend", "observed_at", *MEASURES,
    )


def loadable_star(spark: SparkSession, tables_dir: str, database: jdbc.JdbcSettings | None = None,
                  load: bool = True) -> DataFrame:
    """A star of the readings that the database accepts; the others are set aside with reasons.

    Refused readings are written to ``quarantine`` beside the star, each with the rules it
    breaks. With connection settings the star is loaded, unless ``load`` is off. Returns the
    accepted rows as the database holds them.
    """
    root = workspace(spark, "loadable")
    judged = quality.load_refusals(build_clean(spark, tables_dir, f"{root}/clean"))
    refused = F.size("refused_by") > 0
    judged.filter(refused).write.mode("errorifexists").parquet(f"{root}/quarantine")
    star = build_star_tables(spark, judged.filter(~refused).drop("refused_by"), f"{root}/star")
    if database and load:
        log.info("database load: %s", load_star(*star, database).first().asDict())
    cities, times, fact = star
    return star_rows(jdbc.conform(cities), times.select("time_id", "full_datetime"), jdbc.conform(fact)).select(
        "fact_id", "city_id", "time_id", "city", "country", "latitude", "longitude",
        "full_datetime", "observed_at", *MEASURES,
    )


def export_clean_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build clean, export it as ordered CSV, read it back and number the rows in that order."""
    root = workspace(spark, "export")
    clean = build_clean(spark, tables_dir, f"{root}/clean")
    write_clean_csv(clean, f"{root}/clean_csv")
    back = read_clean_csv(spark, f"{root}/clean_csv")
    numbered = positional_ids(
        back, "seq",
        order=[F.col("datetime").asc_nulls_last(), F.col("city").asc()],
    )
    return numbered.select(F.col("seq").cast("long"), *CLEAN_COLUMNS)


def save_star_tables(cities: DataFrame, times: DataFrame, fact: DataFrame, database: str,
                     location: str, buckets: int = 16) -> str:
    """Save the star as a version of the catalog's tables and make it the current one.

    The tables ``dim_city_versions`` and so on, stored below ``location`` when they are new, hold
    every version as a partition. The views ``dim_city``, ``dim_time`` and ``fact_air_quality`` all
    follow the last row of ``star_versions``, written once the version is complete, so readers never
    join the ids of two builds. Returns the version.

    The fact is also partitioned by observation month (time-range pruning) and bucketed by city with
    rows sorted by time inside each bucket (city lookups read one bucket; time lookups skip row
    groups by their statistics). One task writes a month's bucket, so each has one file.
    """
    spark = fact.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/{database}.db'")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    month = F.date_format(utc_date("observed_at"), "yyyy-MM")
    dealt = fact.withColumn("observed_month", month).repartition(
        "observed_month", F.pmod(F.hash("city_id"), F.lit(buckets)))
    for name, df in zip(store.STAR_TABLES, [cities, times, dealt]):
        writer = df.withColumn("star_version", F.lit(version)).write.mode("append")
        if name == "fact_air_quality":
            writer = writer.partitionBy("star_version", "observed_month").bucketBy(buckets, "city_id").sortBy("time_id")
        else:
            writer = writer.partitionBy("star_version")
        _append_table(spark, writer, f"{database}.{name}_versions", f"{location}/{name}")
    _make_current(spark, version, database, location)
    for name, schema in store.STAR_TABLES.items():
        spark.sql(f"""CREATE VIEW IF NOT EXISTS {database}.{name} AS
            SELECT {", ".join(schema.fieldNames())} FROM {database}.{name}_versions
            WHERE star_version = (SELECT max(star_version) FROM {database}.star_versions)""")
    return version


def _append_table(spark: SparkSession, writer: DataFrameWriter, table: str, path: str) -> None:
    if not spark.catalog.tableExists(table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def _make_current(spark: SparkSession, version: str, database: str, location: str) -> None:
    """Add the one row that readers follow; version names sort by the time they were made."""
    row = spark.createDataFrame([(version,)], "star_version string").coalesce(1)
    _append_table(spark, row.write.mode("append"), f"{database}.star_versions", f"{location}/star_versions")


def published_join(spark: SparkSession, database: str) -> DataFrame:
    return spark.sql(f"""
        SELECT f.fact_id, c.city, c.country, t.full_datetime, f.observed_at, f.aqi
        FROM {database}.fact_air_quality f
        LEFT JOIN {database}.dim_city c ON c.city_id = f.city_id
        LEFT JOIN {database}.dim_time t ON t.time_id = f.time_id
    """)


def publish_star_tables(spark: SparkSession, tables_dir: str, database: str = "airstar") -> DataFrame:
    """Build the star, save it as catalog tables, return the fact joined to both dimensions."""
    cities, times, fact = star_from_tables(spark, tables_dir)
    save_star_tables(cities, times, fact, database, f"{workspace(spark, 'catalog')}")
    return published_join(spark, database)


def landed_by_build(raw: DataFrame, build_times: list[datetime]) -> DataFrame:
    """The winning readings among those that landed between two of the ascending ``build_times``.

    ``build`` is the position of the first build that knows a reading. The winner of several such
    spans is among their winners, so raw rows are parsed and ranked once, not for every build.
    """
    spark = raw.sparkSession
    known = clean_ops.typed_raw(raw.where(F.col("ingested_at") < F.lit(build_times[-1]))).withColumn("city", strip_ws("city"))
    build = sum((F.col("ingested_at") >= F.lit(at)).cast("int") for at in build_times)
    columns = ["city", "datetime", *MEASURES, "ingested_at", "build"]
    best = clean_ops.latest_per_hour(known.withColumn("build", build).select(*columns), within=["build"]).select(*columns)
    path = workspace(spark, "landed")
    best.write.partitionBy("build").parquet(path)
    return spark.read.schema(best.schema).parquet(path)


def versioned_star(
    spark: SparkSession, tables_dir: str, build_times: tuple[datetime, ...] = BUILD_TIMES, keep_days: int = 60,
    root: str | None = None,
) -> DataFrame:
    """Build the star as of each of ``build_times`` and list what became of the versions.

    A build reads the raw rows landed before its time; without any it makes no version. Readers of
    ``root`` always see the last complete version whole. After the last build, the others that are
    more than ``keep_days`` older count as expired. They are listed, never deleted: ``versions.expired``
    gives their folders to whoever frees the space. Returns one row per version: ``built_at``,
    ``status`` ('current', 'kept' or 'expired') and its tables' row counts.
    """
    root = root or f"{workspace(spark, 'versions')}/star"
    locations = tables.locations(spark, tables_dir)
    landed = landed_by_build(tables.raw_readings(spark, tables_dir), sorted(build_times))
    for nth, at in enumerate(sorted(build_times)):
        known = landed.where(F.col("build") <= nth)
        if known.isEmpty():
            continue
        clean = workspace(spark, "clean")
        store.write_clean(clean_ops.clean_from_typed(known, locations), clean)
        build_star_tables(spark, store.read_clean(spark, clean), root, at)
    current = versions.current(spark, root)
    old = versions.expired(spark, root, max(build_times) - timedelta(days=keep_days))
    rows = []
    for path, at in versions.published(spark, root):
        counts = [store.read_star_table(spark, path, name).count() for name in store.STAR_TABLES]
        rows.append((at, "current" if path == current else "expired" if path in old else "kept", *counts))
    return spark.createDataFrame(
        rows, "built_at timestamp, status string, n_dim_city bigint, n_dim_time bigint, n_fact bigint")


def load_star(cities: DataFrame, times: DataFrame, fact: DataFrame,
              settings: jdbc.JdbcSettings | None) -> DataFrame:
    """Check the star, then (with settings) load it and swap it in; one status row."""
    spark = fact.sparkSession
    counts = {name: df.count() for name, df in
              [("dim_city", cities), ("dim_time", times), ("fact_air_quality", fact)]}
    violations = quality.star_integrity(cities, times, fact).agg(F.sum("n_violations")).first()[0] or 0
    if settings is None:
        status = "skipped"
    elif violations > 0:
        status = "refused"
        log.warning("star load refused: %d constraint violations", violations)
    else:
        try:
            jdbc.prepare_staging(jdbc.connect(spark, settings))
            jdbc.append_tables(
                {"dim_city": cities, "dim_time": times, "fact_air_quality": fact}, settings
            )
            jdbc.swap_in(jdbc.connect(spark, settings))
            status = "loaded"
        except Exception as exc:  # the status row reports the failure to the caller
            log.error("star load failed: %s", exc)
            status = "failed"
    row = [(status, counts["dim_city"], counts["dim_time"], counts["fact_air_quality"], int(violations))]
    return spark.createDataFrame(
        row, "status string, n_dim_city bigint, n_dim_time bigint, n_fact bigint, n_violations bigint"
    )


def load_star_database(spark: SparkSession, tables_dir: str,
                       settings: jdbc.JdbcSettings | None = None) -> DataFrame:
    """Build the star and load it into the database named by ``settings`` (skipped if none)."""
    return load_star(*star_from_tables(spark, tables_dir), settings)


# Reference SQL (DuckDB).

EXPORT_CLEAN_ORDERED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY datetime ASC NULLS LAST, city) AS BIGINT) AS seq, *
FROM ({CLEAN_ROWS_SQL})
"""

PUBLISH_STAR_TABLES_SQL = f"""{STAR_CTES_SQL}
SELECT f.fact_id, c.city, c.country, t.full_datetime, f.observed_at, f.aqi
FROM fact f LEFT JOIN dim_city c ON c.city_id = f.city_id
LEFT JOIN dim_time t ON t.time_id = f.time_id
"""

EXPORT_STAR_CSV_SQL = f"""{STAR_CTES_SQL}
SELECT f.fact_id, c.city, c.country, c.latitude, c.longitude, t.full_datetime, t.day_name,
       t.is_weekend, f.observed_at, {", ".join(f"f.{c}" for c in MEASURES)}
FROM fact f LEFT JOIN dim_city c ON c.city_id = f.city_id LEFT JOIN dim_time t ON t.time_id = f.time_id
"""


def _fits(column: str, precision: int, scale: int) -> str:
    """SQL: the value is null, or its decimal text rounded to ``scale`` has room for its digits."""
    return (f"({column} IS NULL OR (isfinite({column}) AND abs({column}) < 1e18 AND "
            f"abs(round(CAST(CAST({column} AS VARCHAR) AS DECIMAL(38, 15)), {scale})) < 1e{precision - scale}))")


_ACCEPTED_SQL = f"""
SELECT * FROM ({CLEAN_ROWS_SQL})
WHERE country IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND datetime IS NOT NULL
  AND length(city) <= 100 AND length(country) <= 100 AND coalesce(aqi BETWEEN -32768 AND 32767, true)
  AND {" AND ".join([_fits(c, 9, 6) for c in ["lat", "lon"]] + [_fits(c, 10, 3) for c in CONCENTRATIONS])}
"""

LOADABLE_STAR_SQL = f"""{star_ctes_over(_ACCEPTED_SQL)}
SELECT f.fact_id, f.city_id, f.time_id, c.city, c.country,
       round(CAST(CAST(c.latitude AS VARCHAR) AS DECIMAL(38, 15)), 6) AS latitude,
       round(CAST(CAST(c.longitude AS VARCHAR) AS DECIMAL(38, 15)), 6) AS longitude,
       t.full_datetime, f.observed_at, f.aqi,
       {", ".join(f"round(CAST(CAST(f.{c} AS VARCHAR) AS DECIMAL(38, 15)), 3) AS {c}" for c in CONCENTRATIONS)}
FROM fact f JOIN dim_city c ON c.city_id = f.city_id JOIN dim_time t ON t.time_id = f.time_id
"""

# Without connection settings the load is skipped; counts and violations are still reported.
LOAD_STAR_DATABASE_SQL = f"""{STAR_CTES_SQL}, integrity AS ({STAR_INTEGRITY_BODY})
SELECT 'skipped' AS status, (SELECT count(*) FROM dim_city) AS n_dim_city,
       (SELECT count(*) FROM dim_time) AS n_dim_time, (SELECT count(*) FROM fact) AS n_fact,
       (SELECT CAST(sum(n_violations) AS BIGINT) FROM integrity) AS n_violations
"""

_BUILDS = ", ".join(f"(TIMESTAMP '{at:%Y-%m-%d %H:%M:%S}')" for at in BUILD_TIMES)

VERSIONED_STAR_SQL = f"""
WITH builds AS (SELECT col0 AS built_at FROM (VALUES {_BUILDS})),
known AS (SELECT DISTINCT b.built_at, t.city, l.country, date_trunc('hour', t.datetime) AS h
          FROM builds b JOIN ({RAW_TYPED_SQL}) t ON t.ingested_at < b.built_at
          LEFT JOIN aq_locations l ON l.city = t.city),
counts AS (SELECT built_at, count(*) AS n_fact FROM known GROUP BY ALL),
cities AS (SELECT built_at, count(*) AS n FROM (SELECT DISTINCT built_at, city, country FROM known) GROUP BY ALL),
hours AS (SELECT built_at, count(*) AS n FROM (SELECT DISTINCT built_at, h FROM known) GROUP BY ALL)
SELECT k.built_at, CASE WHEN k.built_at = (SELECT max(built_at) FROM counts) THEN 'current'
                        WHEN k.built_at < (SELECT max(built_at) FROM builds) - INTERVAL 60 DAY THEN 'expired'
                        ELSE 'kept' END AS status,
       c.n AS n_dim_city, h.n AS n_dim_time, k.n_fact
FROM counts k JOIN cities c USING (built_at) JOIN hours h USING (built_at)
"""
