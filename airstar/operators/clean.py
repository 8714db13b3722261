"""Raw readings to clean readings: one row per city and UTC hour.

The plan has one hash shuffle, on (city, hour). The top-1 filter over ``row_number`` lets Spark
keep only each group's leader inside every map task before the exchange, so a hot city or a
large group of null-time rows sends one row per task, not all of its rows. Enrichment depends
only on the city, so it runs after deduplication, as a broadcast join against the registry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions import hour_floor, parse_utc, strip_ws
from airstar.schemas import CLEAN_COLUMNS, CONCENTRATIONS, MEASURES
from airstar.session import BROADCAST_MAX_ROWS

# After the reading time, the winner of a city-hour is decided by these, greatest first.
DEFAULT_TIE_BREAK = ["ingested_at"] + MEASURES


def typed_raw(raw: DataFrame) -> DataFrame:
    """Stored raw rows to typed rows: time text to a UTC instant, the index to an integer."""
    return raw.select(
        "city",
        "lat",
        "lon",
        parse_utc("datetime").alias("datetime"),
        F.col("aqi").cast("int").alias("aqi"),
        *CONCENTRATIONS,
        "run_date",
        "label",
        "ingested_at",
    )


def winner_order(tie_break: Sequence[str] = DEFAULT_TIE_BREAK) -> list[Column]:
    """Greatest reading time first, then the tie-break columns, nulls lowest."""
    return [F.col(c).desc_nulls_last() for c in ["datetime", *tie_break]]


def latest_per_hour(readings: DataFrame, tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
                    within: Sequence[str] = ()) -> DataFrame:
    """Keep the whole winning row of every (city, UTC hour); null times form one group.

    ``readings`` holds typed rows with a stripped ``city``. Nothing is filled in from other
    rows. Adds ``hour_bucket``. With ``within``, each value of those columns has its own winner.
    """
    bucketed = readings.withColumn("hour_bucket", hour_floor("datetime"))
    rank = F.row_number().over(
        Window.partitionBy("city", "hour_bucket", *within).orderBy(*winner_order(tie_break))
    )
    return bucketed.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def registry_lookup(locations: DataFrame) -> DataFrame:
    """The registry as a lookup of country and coordinates by exact city, broadcast when small.

    A city listed twice would multiply every matching reading, so it is refused; the same
    aggregation gives the size that decides the broadcast.
    """
    lookup = locations.select("city", "country", "lat", "lon")
    n_rows, n_cities = lookup.agg(F.count(F.lit(1)), F.countDistinct("city")).first()
    if n_rows != n_cities:
        raise ValueError(f"the location registry lists a city more than once ({n_rows} rows, "
                         f"{n_cities} cities)")
    return F.broadcast(lookup) if n_rows <= BROADCAST_MAX_ROWS else lookup


def enrich(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace coordinates with the registry's, add the country; unknown cities get nulls."""
    return latest.drop("lat", "lon", "country").join(registry_lookup(locations), "city", "left")


def clean_observations(
    raw: DataFrame, locations: DataFrame, tie_break: Sequence[str] = DEFAULT_TIE_BREAK
) -> DataFrame:
    """Stored raw rows and the registry to the 14 clean columns."""
    typed = typed_raw(raw).withColumn("city", strip_ws("city"))
    return clean_from_typed(typed, locations, tie_break)


def clean_from_typed(
    typed: DataFrame, locations: DataFrame, tie_break: Sequence[str] = DEFAULT_TIE_BREAK
) -> DataFrame:
    """Typed rows with stripped cities to the 14 clean columns."""
    latest = latest_per_hour(typed.select("city", "datetime", *MEASURES, "ingested_at"), tie_break)
    return enrich(latest, locations).select(*CLEAN_COLUMNS)


def unknown_city_names(clean: DataFrame) -> DataFrame:
    """Distinct cities that got no country: a warning, nothing is dropped."""
    return clean.filter(F.col("country").isNull()).select("city").distinct()


def clean_report(clean: DataFrame) -> DataFrame:
    """The run summary plus the distinct cities lacking a country, in one aggregation."""
    unknown = F.sort_array(F.collect_set(F.when(F.col("country").isNull(), F.col("city"))))
    return clean.agg(*_summary_columns(), unknown.alias("unknown"))


def _summary_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("city")).alias("cities"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    ]


def clean_summary(clean: DataFrame) -> DataFrame:
    """One row: row count, distinct cities in code-point order, first and last instant."""
    return clean.agg(*_summary_columns())
