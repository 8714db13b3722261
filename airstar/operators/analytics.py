"""Dashboard and report queries over clean readings and the star.

Most are one aggregation (map-side partial aggregation, one shuffle on the group key). Windows
partitioned by city run over clean rows, which hold at most one row per city and hour, so a
city's window is bounded by the time span, not by how many raw rows it received. Top-k windows
add a per-task limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions import epoch_seconds, hour_floor, utc_date, utc_hour
from airstar.schemas import CONCENTRATIONS, MEASURES
from airstar.session import sized_broadcast

_SECONDS_PER_HOUR = 3600
# Number of equally likely draws when sampling rows.
_DRAWS = 2**40


def _timed(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("datetime").isNotNull())


def _year_month(ts: str = "datetime") -> list:
    d = utc_date(ts)
    return [F.year(d).alias("year"), F.month(d).alias("month")]


def daily_city_means(clean: DataFrame) -> DataFrame:
    """Per city and UTC day: hours covered, worst index, mean of each pollutant."""
    return (
        _timed(clean)
        .groupBy("city", utc_date("datetime").alias("date"))
        .agg(
            F.max("country").alias("country"),
            F.count(F.lit(1)).alias("n_hours"),
            F.max("aqi").alias("aqi_max"),
            *[F.avg(c).alias(f"{c}_mean") for c in CONCENTRATIONS],
        )
    )


def monthly_city_stats(clean: DataFrame) -> DataFrame:
    """Per city and UTC month: hours, values, least, greatest, mean and sample spread of pm2_5."""
    return (
        _timed(clean)
        .groupBy("city", *_year_month())
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.count("pm2_5").alias("n_values"),
            F.min("pm2_5").alias("pm2_5_min"),
            F.max("pm2_5").alias("pm2_5_max"),
            F.avg("pm2_5").alias("pm2_5_mean"),
            F.stddev_samp("pm2_5").alias("pm2_5_stddev"),
        )
    )


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Average daily cycle per city by UTC hour of day."""
    return (
        _timed(clean)
        .groupBy("city", utc_hour("datetime").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.avg("pm2_5").alias("pm2_5_mean"),
            F.avg("no2").alias("no2_mean"),
            F.avg("o3").alias("o3_mean"),
        )
    )


def weekday_weekend(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """Weekday against weekend pollution per city, from the star."""
    city_names = sized_broadcast(cities.select("city_id", "city"))
    flags = sized_broadcast(
        times.filter(F.col("full_datetime").isNotNull()).select("time_id", "is_weekend")
    )
    return (
        fact.select("city_id", "time_id", "pm2_5", "no2")
        .join(flags, "time_id")
        .join(city_names, "city_id")
        .groupBy("city", "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.avg("pm2_5").alias("pm2_5_mean"),
            F.avg("no2").alias("no2_mean"),
        )
    )


def aqi_distribution(clean: DataFrame) -> DataFrame:
    """Share of each city's clean hours in each index level; null is its own level."""
    counts = clean.groupBy("city", "aqi").agg(F.count(F.lit(1)).alias("n_hours"))
    total = F.sum("n_hours").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("n_hours") / total)


def city_ranking_pm25(clean: DataFrame) -> DataFrame:
    """Cities ranked each UTC month by mean pm2_5, most polluted first; ties share a rank."""
    means = (
        _timed(clean)
        .filter(F.col("pm2_5").isNotNull())
        .groupBy(*_year_month(), "city")
        .agg(F.avg("pm2_5").alias("pm2_5_mean"))
    )
    order = Window.partitionBy("year", "month").orderBy(F.col("pm2_5_mean").desc())
    return means.withColumn("rank", F.rank().over(order))


def worst_hours_topk(clean: DataFrame, k: int) -> DataFrame:
    """Each city's k readings with the highest pm2_5, equal values earliest first."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    order = Window.partitionBy("city").orderBy(F.col("pm2_5").desc(), F.col("datetime").asc())
    ranked = (
        _timed(clean)
        .filter(F.col("pm2_5").isNotNull())
        .select("city", "datetime", "pm2_5", "aqi")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
    )
    return ranked.select("city", "rank", "datetime", "pm2_5", "aqi")


def missing_hours_per_city(clean: DataFrame) -> DataFrame:
    """Per city: first and last observed hour, hours spanned, observed and missing."""
    hour = hour_floor("datetime")
    stats = (
        _timed(clean)
        .groupBy("city")
        .agg(F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"),
             F.count(F.lit(1)).alias("observed_hours"))
    )
    span = (epoch_seconds("last_hour") - epoch_seconds("first_hour")) / _SECONDS_PER_HOUR + 1
    return stats.select(
        "city", "first_hour", "last_hour", span.cast("long").alias("span_hours"), "observed_hours",
        (span.cast("long") - F.col("observed_hours")).alias("missing_hours"),
    )


def coverage_by_day(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """Per UTC date of the time dimension: cities reporting, hours, readings, missing share."""
    n_cities = F.lit(cities.count()).cast("long")
    hours = times.filter(F.col("full_datetime").isNotNull()).select("time_id", "date")
    per_day_hours = hours.groupBy("date").agg(F.count(F.lit(1)).alias("hours_observed"))
    readings = (
        fact.select("time_id", "city_id")
        .join(sized_broadcast(hours), "time_id")
        .groupBy("date")
        .agg(F.countDistinct("city_id").alias("cities_reporting"),
             F.count(F.lit(1)).alias("readings"))
    )
    expected = n_cities * F.col("hours_observed")
    return (
        per_day_hours.join(readings, "date", "left")
        .select(
            "date",
            F.coalesce("cities_reporting", F.lit(0)).alias("cities_reporting"),
            "hours_observed",
            F.coalesce("readings", F.lit(0)).alias("readings"),
            expected.alias("expected"),
            F.try_divide(expected - F.coalesce("readings", F.lit(0)), expected)
            .cast("double")
            .alias("missing_ratio"),
        )
    )


def _city_hours(clean: DataFrame) -> DataFrame:
    return _timed(clean).select("city", "datetime", "pm2_5", hour_floor("datetime").alias("hour"))


def gap_runs(clean: DataFrame) -> DataFrame:
    """Each city's maximal runs of missing hours strictly between observed hours."""
    prev = F.lag("hour").over(Window.partitionBy("city").orderBy("hour"))
    steps = _city_hours(clean).select("city", "hour", prev.alias("prev_hour"))
    gap_hours = (epoch_seconds("hour") - epoch_seconds("prev_hour")) / _SECONDS_PER_HOUR - 1
    return steps.filter(gap_hours >= 1).select(
        "city",
        (F.col("prev_hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        gap_hours.cast("long").alias("n_hours"),
    )


def rolling_24h_mean(clean: DataFrame) -> DataFrame:
    """Trailing 24-hour mean of pm2_5 over the city's own hours, both ends included."""
    frame = (
        Window.partitionBy("city")
        .orderBy(epoch_seconds("hour"))
        .rangeBetween(-23 * _SECONDS_PER_HOUR, 0)
    )
    return _city_hours(clean).select(
        "city",
        "datetime",
        F.count("pm2_5").over(frame).alias("n_values"),
        F.avg("pm2_5").over(frame).alias("pm2_5_24h_mean"),
    )


def daily_change(daily: DataFrame) -> DataFrame:
    """Day-over-day change of each city's daily mean pm2_5; days without a value skipped."""
    valued = daily.filter(F.col("pm2_5_mean").isNotNull()).select("city", "date", "pm2_5_mean")
    w = Window.partitionBy("city").orderBy("date")
    return valued.select(
        "city",
        "date",
        "pm2_5_mean",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("pm2_5_mean") - F.lag("pm2_5_mean").over(w)).alias("change"),
    )


def country_daily_means(clean: DataFrame) -> DataFrame:
    """Per country and UTC day: cities reporting, readings and mean pm2_5 of all readings."""
    return (
        _timed(clean)
        .groupBy("country", utc_date("datetime").alias("date"))
        .agg(
            F.countDistinct("city").alias("n_cities"),
            F.count(F.lit(1)).alias("n_hours"),
            F.avg("pm2_5").alias("pm2_5_mean"),
        )
    )


def threshold_exceedances(clean: DataFrame, threshold: float) -> DataFrame:
    """Per city and UTC month: hours with pm2_5, hours strictly above ``threshold``, share."""
    return (
        _timed(clean)
        .filter(F.col("pm2_5").isNotNull())
        .groupBy("city", *_year_month())
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.count_if(F.col("pm2_5") > F.lit(float(threshold))).alias("n_exceed"),
        )
        .withColumn("share", F.col("n_exceed") / F.col("n_hours"))
    )


def city_latest_reading(clean: DataFrame) -> DataFrame:
    """Each city's clean reading with the greatest time."""
    w = Window.partitionBy("city").orderBy(F.col("datetime").desc())
    latest = _timed(clean).withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return latest.select("city", "country", "datetime", "aqi", "pm2_5", "pm10", "no2", "o3")


def registry_unobserved(locations: DataFrame, clean: DataFrame) -> DataFrame:
    """Registry cities that no clean row names."""
    seen = clean.select("city").distinct()
    return locations.select("city", "country").join(seen, "city", "left_anti")


# Relative error of the quantile sketch: positions within 0.01% of n of the exact rank.
QUANTILE_ACCURACY = 10_000


def approx_pm25_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pm2_5 per city, with the exact count."""
    q = F.percentile_approx("pm2_5", [0.5, 0.9, 0.99], accuracy)
    per_city = (
        clean.filter(F.col("pm2_5").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    )
    return per_city.select(
        "city", "n_values",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_city_hours(typed_raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimated distinct (city, UTC hour) pairs per registry country, with exact row counts.

    ``typed_raw`` holds typed raw rows with a stripped city.
    """
    countries = sized_broadcast(locations.select("city", "country"))
    timed = typed_raw.filter(F.col("datetime").isNotNull()).select(
        "city", hour_floor("datetime").alias("hour")
    )
    return (
        timed.join(countries, "city", "left")
        .groupBy("country")
        .agg(
            F.approx_count_distinct(F.struct("city", "hour"), DISTINCT_RSD).cast("long")
            .alias("n_city_hours"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def sample_readings(raw: DataFrame, fraction: float, seed: int, table: str) -> DataFrame:
    """Each stored row, copies included, kept independently with probability ``fraction``.

    ``raw`` is read from Parquet files below a folder, or from a file, named ``table``. A row's
    draw is the hash of the seed, its file's path from there on, and its place in the file. So it
    depends neither on how the files are split over tasks nor on where the table lies.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie between 0 and 1")
    path = F.substring_index("_metadata.file_path", table, -1)
    place = F.xxhash64(F.lit(seed), path, "_metadata.row_index")
    return raw.filter(F.pmod(place, F.lit(_DRAWS)) < F.lit(round(fraction * _DRAWS)))


def daily_worst_city(daily: DataFrame) -> DataFrame:
    """Per UTC date, the city with the highest daily mean pm2_5 (equal means: first city name)."""
    valued = daily.filter(F.col("pm2_5_mean").isNotNull())
    day = Window.partitionBy("date")
    rank = F.row_number().over(day.orderBy(F.col("pm2_5_mean").desc(), F.col("city").asc()))
    ranked = valued.select("*", rank.alias("_rank"), F.count(F.lit(1)).over(day).alias("n_cities"))
    return ranked.filter(F.col("_rank") == 1).select(
        "date", "city", "country", "pm2_5_mean", "n_hours", "n_cities"
    )


def pollutant_peaks(clean: DataFrame) -> DataFrame:
    """Per city and pollutant: the greatest reading and the earliest time it was observed."""
    def peak(c: str):
        reading = F.struct(F.col(c).cast("double").alias("value"), (-F.unix_micros("datetime")).alias("earliness"))
        return F.max(F.when(F.col(c).isNotNull(), reading)).alias(c)

    peaks = _timed(clean).groupBy("city").agg(*map(peak, MEASURES))
    long = peaks.select("city", F.explode(F.array(*[
        F.struct(F.lit(c).alias("pollutant"), F.col(c).alias("peak")) for c in MEASURES
    ])).alias("m")).where("m.peak IS NOT NULL")
    return long.select(
        "city", "m.pollutant", F.col("m.peak.value").alias("peak_value"),
        F.timestamp_micros(-F.col("m.peak.earliness")).alias("peak_at"),
    )
