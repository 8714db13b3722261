"""Clean readings to a star schema: city and time dimensions around the fact table.

Ids are positions, reassigned on every build: an earlier hour or a new city shifts later ids.
Both dimensions are small (cities; observed hours) and are joined to the fact by broadcast after
a size check. No step moves the fact table into one task: its dense ids are places in files written
in order (see ``operators.ids``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.functions import hour_floor, utc_date, utc_day_of_week, utc_hour
from airstar.functions.time import day_name
from airstar.operators.ids import positional_ids
from airstar.schemas import DIM_CITY, DIM_TIME, FACT, MEASURES
from airstar.session import sized_broadcast


def dim_city(clean: DataFrame) -> DataFrame:
    """One row per observed (city, country), null country equal to null, ids in city order."""
    pairs = clean.groupBy("city", "country").agg(
        F.min("lat").alias("latitude"), F.min("lon").alias("longitude")
    )
    numbered = positional_ids(
        pairs,
        "city_id",
        order=[F.col("city").asc(), F.col("country").asc_nulls_last()],
    )
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in DIM_CITY.fields])


def dim_time(clean: DataFrame) -> DataFrame:
    """One row per observed UTC hour with calendar attributes; a null hour takes the last id."""
    hours = clean.select(hour_floor("datetime").alias("full_datetime")).distinct()
    numbered = positional_ids(
        hours,
        "time_id",
        order=[F.col("full_datetime").asc_nulls_last()],
    )
    dow = utc_day_of_week("full_datetime")
    attrs = numbered.select(
        "time_id",
        "full_datetime",
        utc_date("full_datetime").alias("date"),
        utc_hour("full_datetime").alias("hour"),
        dow.alias("day_of_week"),
        day_name(dow).alias("day_name"),
        dow.isin(5, 6).alias("is_weekend"),
    )
    attrs = attrs.select(
        "*",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
    )
    return attrs.select(*[F.col(f.name).cast(f.dataType) for f in DIM_TIME.fields])


def fact_air_quality(clean: DataFrame, cities: DataFrame, times: DataFrame) -> DataFrame:
    """One row per clean row with its city and time keys; ids in (time_id, city_id) order."""
    city_keys = sized_broadcast(
        cities.select("city_id", F.col("city").alias("_c"), F.col("country").alias("_k"))
    )
    time_keys = sized_broadcast(times.select("time_id", F.col("full_datetime").alias("_h")))
    keyed = (
        clean.withColumn("_hour", hour_floor("datetime"))
        .join(
            city_keys,
            F.col("city").eqNullSafe(F.col("_c")) & F.col("country").eqNullSafe(F.col("_k")),
            "left",
        )
        .join(time_keys, F.col("_hour").eqNullSafe(F.col("_h")), "left")
        .select("city_id", "time_id", F.col("datetime").alias("observed_at"), *MEASURES)
    )
    numbered = positional_ids(
        keyed,
        "fact_id",
        order=[F.col(c).asc_nulls_last() for c in ("time_id", "city_id", "observed_at")],
    )
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in FACT.fields])


def star_row_counts(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """Row count of each star table, one row per table."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )

    return count(cities, "dim_city").unionByName(count(times, "dim_time")).unionByName(
        count(fact, "fact_air_quality")
    )


def coverage_report(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """Observed cities times observed hours against fact rows, with the missing share.

    Only what was seen counts: a city that never reported, or an hour in which no city
    reported, adds nothing to ``expected``. The ratio is null when nothing is expected.
    """
    counts = star_row_counts(cities, times, fact)

    def n(table: str):
        return F.sum(F.when(F.col("table_name") == table, F.col("n_rows"))).cast("long")

    totals = counts.agg(
        n("dim_city").alias("n_cities"),
        n("dim_time").alias("n_hours"),
        n("fact_air_quality").alias("actual"),
    )
    expected = F.col("n_cities") * F.col("n_hours")
    return totals.select(
        "n_cities",
        "n_hours",
        expected.alias("expected"),
        "actual",
        (expected - F.col("actual")).alias("missing"),
        F.try_divide(expected - F.col("actual"), expected).cast("double").alias("missing_ratio"),
    )
