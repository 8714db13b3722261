"""A star that late rows update, without writing every fact again.

Positional ids shift whenever an hour or a city comes in between. So the stored facts hold no ids,
but their place among the facts of their hour; a small table holds how many facts each hour has. A
fact's id is its place plus the facts of the hours before it, worked out when the star is read. A
late row thus changes its own month and the small tables; other months' files stay as they are.

All parts of the star, the months' folders and the small tables, are listed together in a commit
log, so readers see them change at once, and updates that overlap take turns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.functions import utc_date
from airstar.operators import star as star_ops
from airstar.operators.clean import enrich, winner_order
from airstar.operators.merge import STORE_SCHEMA, WINNER_COLUMNS, stored_winners
from airstar.schemas import FACT, MEASURES
from airstar.session import sized_broadcast, workspace
from airstar.sources import commits

FACTS, HOURS, CITIES = "facts", "hours", "cities"
_WINNERS = [f for f in STORE_SCHEMA if f.name in WINNER_COLUMNS]
_SCHEMAS = {
    FACTS: T.StructType([*_WINNERS, T.StructField("place", T.LongType()), T.StructField("month", T.StringType())]),
    HOURS: T.StructType().add("month", "string").add("hour", "timestamp").add("n", "long"),
    CITIES: T.StructType().add("city", "string"),
}
#: Month of the facts without a reading time.
NO_MONTH = "none"


def _read(spark: SparkSession, root: str, parts: list[str], kind: str) -> DataFrame:
    own = [f"{root}/{p}" for p in parts if p.startswith(f"{kind}/")]
    if not own:
        return spark.createDataFrame([], _SCHEMAS[kind])
    if kind != FACTS:
        return spark.read.schema(_SCHEMAS[kind]).parquet(*own)
    # Each part is one month's folder, of whichever version wrote it.
    month = F.regexp_extract(F.col("_metadata.file_path"), "/month=([^/]+)/", 1)
    stored = spark.read.schema(T.StructType(_SCHEMAS[kind].fields[:-1])).parquet(*own)
    return stored.withColumn("month", month)


def _month_of(part: str) -> str:
    return part.rsplit("month=", 1)[-1]


def update(spark: SparkSession, root: str, batch: DataFrame) -> list[str]:
    """Bring the star below ``root`` up to date with typed rows (stripped city); returns the months written.

    A month is written again only if a fact of it is new or has another winner. Applying a batch
    again changes nothing.
    """
    return update_from_winners(spark, root, stored_winners(batch))


def update_from_winners(spark: SparkSession, root: str, top: DataFrame) -> list[str]:
    """The same as ``update``, for a batch's ``stored_winners``."""
    month = F.coalesce(F.date_format(utc_date("hour_bucket"), "yyyy-MM"), F.lit(NO_MONTH))
    incoming = top.select(*WINNER_COLUMNS, month.alias("month")).withColumn("late", F.lit(True))
    touched = {r.month for r in incoming.select("month").distinct().collect()}
    while True:
        number, parts = commits.latest(spark, root)
        known = [p for p in parts if p.startswith(f"{FACTS}/") and _month_of(p) in touched]
        stored = _read(spark, root, known, FACTS).drop("place").withColumn("late", F.lit(False))
        best = Window.partitionBy("city", "hour_bucket").orderBy(*winner_order(), "late")
        merged = stored.unionByName(incoming).withColumn("nth", F.row_number().over(best)).where("nth = 1").drop("nth")
        path = workspace(spark, "merged")
        merged.write.parquet(path)
        merged = spark.read.parquet(path)
        changed = sorted(r.month for r in merged.where("late").select("month").distinct().collect())
        if not changed:
            return []
        version = uuid.uuid4().hex
        place = F.row_number().over(Window.partitionBy("hour_bucket").orderBy("city")).cast("long")
        facts = merged.where(F.col("month").isin(changed)).drop("late").withColumn("place", place)
        facts.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(f"{root}/{FACTS}/{version}")
        written = [f"{FACTS}/{version}/month={m}" for m in changed]
        facts = _read(spark, root, written, FACTS)
        hours = facts.groupBy("month", F.col("hour_bucket").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
        others = _read(spark, root, parts, HOURS).where(~F.col("month").isin(changed))
        others.unionByName(hours).write.parquet(f"{root}/{HOURS}/{version}")
        cities = _read(spark, root, parts, CITIES).unionByName(facts.select("city")).distinct()
        cities.write.parquet(f"{root}/{CITIES}/{version}")
        kept = [p for p in parts if p.startswith(f"{FACTS}/") and _month_of(p) not in changed]
        if commits.append(spark, root, number + 1, [*kept, *written, f"{HOURS}/{version}", f"{CITIES}/{version}"]):
            return changed


def read(spark: SparkSession, root: str, locations: DataFrame, parts: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The star's tables (cities, hours, fact) with dense ids, equal to those of a full rebuild.

    ``parts`` are those of an entry of the commit log, by default the latest.
    """
    parts = commits.latest(spark, root)[1] if parts is None else parts
    cities = star_ops.dim_city(enrich(_read(spark, root, parts, CITIES), locations))
    counted = _read(spark, root, parts, HOURS)
    times = star_ops.dim_time(counted.select(F.col("hour").alias("datetime")))
    # One row per observed hour: a few hundred thousand in decades.
    before = Window.orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select(F.col("hour").alias("_h"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    hours = times.select("time_id", "full_datetime").join(offsets, F.col("full_datetime").eqNullSafe(F.col("_h")))
    fact = (
        _read(spark, root, parts, FACTS)
        .join(sized_broadcast(cities.select("city_id", F.col("city").alias("_c"))), F.col("city") == F.col("_c"))
        .join(sized_broadcast(hours.select("time_id", "_h", "offset")), F.col("hour_bucket").eqNullSafe(F.col("_h")))
        .select((F.col("offset") + F.col("place")).alias("fact_id"), "city_id", "time_id",
                F.col("datetime").alias("observed_at"), *MEASURES)
    )
    return cities, times, fact.select(*[F.col(f.name).cast(f.dataType) for f in FACT])
