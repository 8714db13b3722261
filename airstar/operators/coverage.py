"""Which hours of a city are held, which are missing, and what recorded responses can fill.

Everything works on runs of consecutive hours rather than on single hours, so a year-long range
joins a handful of runs. Only the hours to fill are ever listed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions import epoch_seconds, hour_floor, strip_ws
from airstar.operators.analytics import gap_runs
from airstar.operators.clean import latest_per_hour
from airstar.operators.ingest import classify, distinct_calls, flatten
from airstar.schemas import CONCENTRATIONS, MEASURES

_HOUR = 3600
_ONE_HOUR = "INTERVAL 1 HOUR"


def hour_runs(hours: DataFrame, *measures: Column) -> DataFrame:
    """Maximal runs of consecutive hours per city, with ``measures`` aggregated over each run.

    ``hours`` holds at most one row per city and ``hour``. Within a run the hour's number and its
    rank grow together, so their difference names the run.
    """
    rank = F.row_number().over(Window.partitionBy("city").orderBy("hour"))
    numbered = hours.withColumn("_run", F.floor(epoch_seconds("hour") / _HOUR) - rank)
    return numbered.groupBy("city", "_run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
        F.count(F.lit(1)).alias("n_hours"), *measures,
    ).drop("_run")


def _clean_hours(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("datetime").isNotNull()).withColumn("hour", hour_floor("datetime"))


def pollution_episodes(clean: DataFrame, threshold: float) -> DataFrame:
    """Each city's runs of consecutive hours with ``pm2_5`` above ``threshold``.

    An hour without a reading, or with a null or lower value, ends a run.
    """
    bad = _clean_hours(clean).filter(F.col("pm2_5") > threshold)
    runs = hour_runs(
        bad, F.max("country").alias("country"),
        F.avg("pm2_5").alias("pm2_5_mean"), F.max("pm2_5").alias("pm2_5_max"),
    )
    return runs.select("city", "country", "start_hour", "end_hour", "n_hours", "pm2_5_mean", "pm2_5_max")


def _hours_between(first: Column, last: Column) -> Column:
    """Whole hours from ``first`` to ``last``, both included."""
    return ((epoch_seconds(last) - epoch_seconds(first)) / _HOUR + 1).cast("long")


def backfill_coverage(ranges: DataFrame, clean: DataFrame) -> DataFrame:
    """Per history request: hours asked for, hours held by ``clean``, and the missing ones' ends.

    A request asks for the hours whose first instant lies in its inclusive range; a reversed
    range asks for none. Requests of cities never observed keep their row.
    """
    start_hour = hour_floor("range_start")
    asked = ranges.dropDuplicates(["range_id"]).select(
        "range_id", strip_ws("city").alias("city"),
        F.when(start_hour == F.col("range_start"), start_hour)
        .otherwise(start_hour + F.expr(_ONE_HOUR)).alias("first"),
        hour_floor("range_end").alias("last"),
        (F.col("range_start") <= F.col("range_end")).alias("_forward"),
    )
    n = F.when(F.col("_forward"), F.greatest(_hours_between(F.col("first"), F.col("last")), F.lit(0)))
    asked = asked.withColumn("n_requested", F.coalesce(n, F.lit(0)).cast("long")).drop("_forward")
    runs = hour_runs(_clean_hours(clean).select("city", "hour")).select(
        F.col("city").alias("_city"), "start_hour", "end_hour"
    )
    overlaps = (
        (F.col("city") == F.col("_city")) & (F.col("n_requested") > 0)
        & (F.col("start_hour") <= F.col("last")) & (F.col("end_hour") >= F.col("first"))
    )
    matched = F.col("start_hour").isNotNull()
    held_from = F.when(matched, F.greatest("start_hour", "first"))
    held_to = F.when(matched, F.least("end_hour", "last"))
    counted = asked.join(runs, overlaps, "left").groupBy(
        "range_id", "city", "first", "last", "n_requested"
    ).agg(
        F.coalesce(F.sum(_hours_between(held_from, held_to)), F.lit(0)).alias("n_held"),
        # The run covering the first (last) hour asked for, if any, puts off the first missing one.
        F.max(F.when(held_from == F.col("first"), held_to)).alias("_head_end"),
        F.min(F.when(held_to == F.col("last"), held_from)).alias("_tail_start"),
    )
    missing = F.col("n_requested") - F.col("n_held")
    first_missing = F.coalesce(F.col("_head_end") + F.expr(_ONE_HOUR), F.col("first"))
    last_missing = F.coalesce(F.col("_tail_start") - F.expr(_ONE_HOUR), F.col("last"))
    return counted.select(
        "range_id", "city", "n_requested", "n_held", missing.alias("n_missing"),
        F.when(missing > 0, first_missing).alias("first_missing"),
        F.when(missing > 0, last_missing).alias("last_missing"),
    )


def live_history_agreement(typed: DataFrame) -> DataFrame:
    """Per city and pollutant: how far history readings lie from live ones of the same hour.

    ``typed`` holds typed raw rows with stripped cities. The winning row of each kind stands for
    its hour; a null in it is not filled from other rows.
    """
    kinds = typed.filter(F.col("datetime").isNotNull()).withColumn("live", F.col("label").endswith("h"))
    standing = latest_per_hour(
        kinds.select("city", "datetime", *MEASURES, "ingested_at", "live"), within=["live"]
    )
    values = F.struct(*CONCENTRATIONS)
    pairs = standing.groupBy("city", "hour_bucket").agg(
        F.max(F.when(F.col("live"), values)).alias("live"),
        F.max(F.when(~F.col("live"), values)).alias("history"),
    ).filter(F.col("live").isNotNull() & F.col("history").isNotNull())

    def compared(c: str) -> Column:
        live, history = F.col(f"live.{c}"), F.col(f"history.{c}")
        both = live.isNotNull() & history.isNotNull()
        return F.struct(
            F.lit(c).alias("pollutant"),
            F.count_if(both).alias("n_hours"),
            F.avg(F.when(both, live)).alias("live_mean"),
            F.avg(F.when(both, history)).alias("history_mean"),
            F.avg(F.abs(live - history)).alias("abs_diff_mean"),
        )

    per_city = pairs.groupBy("city").agg(F.array(*[compared(c) for c in CONCENTRATIONS]).alias("p"))
    return per_city.select("city", F.inline("p")).filter(F.col("n_hours") > 0)


def fill_gaps(clean: DataFrame, calls: DataFrame) -> DataFrame:
    """Every missing hour between a city's observed ones, with the best recorded reading for it.

    The readings of all usable responses compete by the clean rules, whether landed or not. Rows
    carry ``city``, ``hour_bucket``, ``status`` ('filled' or 'missing') and the reading with its
    landing key, null when there is none.
    """
    hours = F.sequence(epoch_seconds("gap_start"), epoch_seconds("gap_end"), F.lit(_HOUR).cast("long"))
    gaps = gap_runs(clean).select("city", F.explode(hours).alias("_s")).select(
        "city", F.timestamp_seconds("_s").alias("hour_bucket")
    )
    readings = flatten(classify(distinct_calls(calls))).withColumn("city", strip_ws("city"))
    best = latest_per_hour(readings.filter(F.col("datetime").isNotNull()))
    filled = gaps.join(best, ["city", "hour_bucket"], "left")
    return filled.withColumn("status", F.when(F.col("call_id").isNull(), "missing").otherwise("filled"))
