"""Upsert of late-landed rows into an existing clean table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions import strip_ws
from airstar.operators import merge as M
from airstar.operators import upkeep
from airstar.operators.clean import typed_raw
from airstar.plans.warehouse import CLEAN_ROWS_SQL, RAW_TYPED_SQL, clean_sql_over, star_ctes_over
from airstar.schemas import MEASURES
from airstar.session import sized_broadcast, workspace
from airstar.sources import commits, tables

# Rows landed at or after this instant form the late batch (history replays land weeks late).
DEFAULT_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)


def merge_late_rows(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build clean from rows landed before ``cutoff``, then upsert the rest; return the actions.

    Only the city-hours the late rows change get new rows (appended; nothing is rewritten), and
    only the event dates they touch are read. The merged store is left below a fresh workspace
    folder.
    """
    root = workspace(spark, "upsert")
    typed = typed_raw(tables.raw_readings(spark, tables_dir)).withColumn("city", strip_ws("city"))
    at = F.lit(cutoff).cast("timestamp")
    M.write_store(M.winners(typed.filter(F.col("ingested_at") < at)), f"{root}/winners")
    batch = typed.filter(F.col("ingested_at") >= at)
    return M.merge_into_store(spark, f"{root}/winners", batch, f"{root}/plan")


def update_star(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF,
                root: str | None = None) -> DataFrame:
    """Build the star from rows landed before ``cutoff``, update it with the rest, map old ids to new.

    Returns the updated fact's ids with its city and hour, the ids that the same fact, city and hour
    had before (null if none), and whether the fact is 'new', 'revised' or the 'same'.
    """
    root = root or workspace(spark, "living_star")
    locations = tables.locations(spark, tables_dir)
    typed = typed_raw(tables.raw_readings(spark, tables_dir)).withColumn("city", strip_ws("city"))
    early = F.col("ingested_at") < F.lit(cutoff)
    upkeep.update(spark, root, typed.filter(early))
    parts = commits.latest(spark, root)[1]
    upkeep.update(spark, root, typed.filter(~early))
    return _id_changes(upkeep.read(spark, root, locations, parts), upkeep.read(spark, root, locations))


def _id_changes(old: tuple[DataFrame, ...], new: tuple[DataFrame, ...]) -> DataFrame:
    """Facts of ``new`` with the ids that ``old`` gave to the same fact, city and hour."""
    values = F.struct("observed_at", *MEASURES)

    def named(star: tuple[DataFrame, ...]) -> DataFrame:
        cities, times, fact = star
        return fact.withColumn("values", values).join(
            sized_broadcast(cities.select("city_id", "city")), "city_id"
        ).join(sized_broadcast(times.select("time_id", "full_datetime")), "time_id").select(
            "fact_id", "city_id", "time_id", "city", "full_datetime", "values")

    def renamed(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"old_{c}") for c in columns])

    same_city = F.col("city") == F.col("old_city")
    same_hour = F.col("full_datetime").eqNullSafe(F.col("old_full_datetime"))
    facts = renamed(named(old), "fact_id", "city", "full_datetime", "values")
    cities = sized_broadcast(renamed(old[0], "city_id", "city"))
    times = sized_broadcast(renamed(old[1], "time_id", "full_datetime"))
    found = named(new).join(facts, same_city & same_hour, "left").drop("old_city", "old_full_datetime")
    found = found.join(cities, same_city, "left").join(times, same_hour, "left")
    change = (
        F.when(F.col("old_fact_id").isNull(), "new")
        .when(F.col("values").eqNullSafe(F.col("old_values")), "same")
        .otherwise("revised")
    )
    return found.select("fact_id", "city_id", "time_id", "city", "full_datetime", "old_fact_id",
                        "old_city_id", "old_time_id", change.alias("change"))


# Reference SQL (DuckDB).

_ORDER = (
    "datetime DESC NULLS LAST, ingested_at DESC NULLS LAST, aqi DESC NULLS LAST, "
    "co DESC NULLS LAST, no DESC NULLS LAST, no2 DESC NULLS LAST, o3 DESC NULLS LAST, "
    "so2 DESC NULLS LAST, pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST, nh3 DESC NULLS LAST"
)

MERGE_LATE_ROWS_SQL = f"""
WITH t AS (
  SELECT *, date_trunc('hour', datetime) AS h,
         ingested_at >= TIMESTAMP '{DEFAULT_CUTOFF.strftime('%Y-%m-%d %H:%M:%S')}' AS is_batch
  FROM ({RAW_TYPED_SQL})),
touched AS (SELECT DISTINCT city, h FROM t WHERE is_batch),
outcome AS (
  SELECT city, h, bool_or(NOT is_batch) AS had_stored,
         arg_max(is_batch, rk) AS winner_is_batch
  FROM (SELECT *, -row_number() OVER (PARTITION BY city, h ORDER BY {_ORDER}, is_batch ASC) AS rk FROM t)
  GROUP BY city, h)
SELECT v.city, v.h AS hour_bucket,
       CASE WHEN NOT v.had_stored THEN 'insert' WHEN v.winner_is_batch THEN 'replace' ELSE 'keep' END AS action
FROM outcome v JOIN touched g ON g.city = v.city AND g.h IS NOT DISTINCT FROM v.h
"""


def _named_star_sql(clean: str) -> str:
    return f"""{star_ctes_over(clean)}
SELECT f.*, c.city, t.full_datetime FROM fact f
JOIN dim_city c ON c.city_id = f.city_id JOIN dim_time t ON t.time_id = f.time_id"""


_EARLY_SQL = f"SELECT * FROM ({RAW_TYPED_SQL}) WHERE ingested_at < TIMESTAMP '{DEFAULT_CUTOFF:%Y-%m-%d %H:%M:%S}'"

UPDATE_STAR_SQL = f"""
WITH new AS ({_named_star_sql(CLEAN_ROWS_SQL)}),
old AS ({_named_star_sql(clean_sql_over(_EARLY_SQL))}),
old_cities AS (SELECT DISTINCT city, city_id FROM old),
old_times AS (SELECT DISTINCT full_datetime, time_id FROM old)
SELECT n.fact_id, n.city_id, n.time_id, n.city, n.full_datetime, o.fact_id AS old_fact_id,
       c.city_id AS old_city_id, t.time_id AS old_time_id,
       CASE WHEN o.fact_id IS NULL THEN 'new'
            WHEN {" OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in ["observed_at", *MEASURES])} THEN 'revised'
            ELSE 'same' END AS change
FROM new n
LEFT JOIN old o ON o.city = n.city AND o.full_datetime IS NOT DISTINCT FROM n.full_datetime
LEFT JOIN old_cities c ON c.city = n.city
LEFT JOIN old_times t ON t.full_datetime IS NOT DISTINCT FROM n.full_datetime
"""
