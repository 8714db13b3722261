"""Hourly forecasts of fine particles from each city's level and daily course."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.functions import hour_floor, utc_hour

#: Weight of the course that all cities share, in readings of the city's own at an hour of the day.
SHARED_WEIGHT = 8.0
HORIZON_HOURS = 168


def daily_course(readings: DataFrame) -> DataFrame:
    """Per city and hour of the day: the city's mean ``pm2_5`` and the value expected at that hour.

    The expected value is the mean of the city's own readings at that hour and, with the weight of
    ``SHARED_WEIGHT`` readings, of its level times the course that all cities share. A city with
    few readings so follows the others, and one with many follows its own. Readings are summed by
    city and hour of the day before anything else, which leaves 24 rows a city.
    """
    sums = readings.groupBy("city", utc_hour("datetime").alias("hour")).agg(
        F.sum("pm2_5").alias("total"), F.count(F.lit(1)).alias("n")
    )
    levels = sums.groupBy("city").agg((F.sum("total") / F.sum("n")).alias("level"))
    shared = sums.join(levels, "city").groupBy("hour").agg(
        F.try_divide(F.sum("total"), F.sum(F.col("n") * F.col("level"))).alias("course")
    )
    every_hour = levels.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    usual = F.col("level") * F.coalesce("course", F.lit(1.0))
    own, n = F.coalesce("total", F.lit(0.0)), F.coalesce("n", F.lit(0))
    return every_hour.join(F.broadcast(shared), "hour", "left").join(sums, ["city", "hour"], "left").select(
        "city", "hour", "level", F.greatest((own + SHARED_WEIGHT * usual) / (n + SHARED_WEIGHT), F.lit(0.0)).alias("expected")
    )


def forecast_pm25(clean: DataFrame, start: datetime) -> DataFrame:
    """Each city's ``pm2_5`` for the 168 hours from ``start`` on, learned from the readings before it.

    ``start`` is a whole UTC hour with its time zone. ``baseline`` is the city's mean. Cities
    without an earlier reading have no rows.
    """
    learned = daily_course(clean.filter((F.col("datetime") < F.lit(start)) & F.col("pm2_5").isNotNull()))
    first = round(start.timestamp()) // 3600
    days = F.sequence(F.lit(0), F.lit(HORIZON_HOURS // 24 - 1))
    number = first + F.pmod(F.col("hour") - first % 24, F.lit(24)) + 24 * F.col("day")
    return learned.withColumn("day", F.explode(days)).select(
        "city", F.timestamp_seconds(number * 3600).alias("hour_start"),
        F.col("expected").alias("forecast"), F.col("level").alias("baseline"),
    )


def with_actual(forecast: DataFrame, clean: DataFrame, start: datetime) -> DataFrame:
    """A forecast from ``start`` on beside what was then measured; null where there is no reading."""
    end = start + timedelta(hours=HORIZON_HOURS)
    actual = clean.filter((F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(end))).select(
        "city", hour_floor("datetime").alias("hour_start"), F.col("pm2_5").alias("actual")
    )
    return forecast.join(actual, ["city", "hour_start"], "left").select("city", "hour_start", "forecast", "baseline", "actual")
