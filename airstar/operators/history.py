"""What the clean table held at any time, what it lacks, and what the manifest should say."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions import epoch_seconds, hour_floor, utc_date
from airstar.operators.ingest import mark_landed
from airstar.schemas import MANIFEST, MEASURES

_HOUR = 3600
_STANDING = ["datetime", *MEASURES]


def clean_history(typed: DataFrame) -> DataFrame:
    """Every reading that ever stood for a city and hour, with the time it stood there.

    ``typed`` holds typed raw rows with stripped cities. The clean table as of an instant has the
    versions with ``valid_from`` at or before it and ``valid_to`` after it or null. Rows that land
    at the same instant count together, and a row that leaves the standing values as they are
    begins no version. Rows without a landing time never stood at any time and are left out.

    Only the best row of each landing instant is shuffled and sorted; a running maximum over them,
    in the clean rules' order, is the reading that stood.
    """
    key = ["city", "hour_bucket"]
    best = (
        typed.filter(F.col("ingested_at").isNotNull())
        .groupBy("city", hour_floor("datetime").alias("hour_bucket"), "ingested_at")
        .agg(F.max(F.struct("datetime", "ingested_at", *MEASURES)).alias("r"))
    )
    in_time = Window.partitionBy(*key).orderBy("ingested_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = best.withColumn("r", F.max("r").over(so_far)).select(
        *key, "ingested_at", F.struct(*[F.col(f"r.{c}").alias(c) for c in _STANDING]).alias("now")
    )
    begun = standing.withColumn("before", F.lag("now").over(in_time)).filter(~F.col("now").eqNullSafe(F.col("before")))
    return begun.select(
        *key, F.row_number().over(in_time).alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_time).alias("valid_to"), "now.*",
    )


def _months(start: datetime, end: datetime) -> Column:
    """The calendar months from ``start`` to before ``end``: label, first and last hour in Unix hours."""
    months = []
    while start < end:
        following = min((start.replace(day=1, hour=0) + timedelta(days=32)).replace(day=1), end)
        first, last = (round(t.timestamp()) // _HOUR for t in (start, following - timedelta(hours=1)))
        months.append(F.struct(F.lit(f"{start:%Y-%m}").alias("label"), F.lit(first).cast("long").alias("first"),
                               F.lit(last).cast("long").alias("last")))
        start = following
    return F.array(*months)


def missing_history(typed: DataFrame, locations: DataFrame, manifest: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """One history call per registry city and month with hours that no reading covers.

    ``start`` and ``end`` are whole UTC hours with their time zone. Each call spans the month's
    first to last missing hour. ``forced`` marks calls whose landing key is in ``manifest``
    already, which a run that skips landed items would not make. A city and month hold at most 744
    hours, so each is compared as one list.
    """
    hour = F.floor(epoch_seconds("datetime") / _HOUR)
    held = (
        typed.filter((F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(end)))
        .groupBy("city", F.substring(utc_date("datetime").cast("string"), 1, 7).alias("label"))
        .agg(F.collect_set(hour).alias("held"))
    )
    asked = locations.select("city", "lat", "lon", F.inline(_months(start, end)))
    none = F.array().cast("array<bigint>")
    missing = F.array_except(F.sequence("first", "last"), F.coalesce("held", none))
    spans = asked.join(held, ["city", "label"], "left").withColumn("missing", missing).filter(F.size("missing") > 0)
    calls = spans.select(
        "city", "lat", "lon", "label",
        F.date_from_unix_date(F.floor(F.array_min("missing") / 24).cast("int")).alias("run_date"),
        (F.array_min("missing") * _HOUR).alias("start_ts"),
        (F.array_max("missing") * _HOUR + _HOUR - 1).alias("end_ts"),
        F.size("missing").cast("long").alias("n_missing"),
    )
    return mark_landed(calls, manifest).withColumnRenamed("landed", "forced")


def repaired_manifest(typed: DataFrame, manifest: DataFrame) -> DataFrame:
    """What the manifest should say of each landing key, from the rows that are really there.

    ``typed`` holds typed raw rows with stripped cities. ``status`` is 'added' for rows without an
    entry, 'reopened' where rows are lost, 'corrected' where there are more than recorded, and
    'kept' otherwise. Entries written twice count once. Rows and entries are added up in one
    aggregation, so a key with very many rows is reduced before it is shuffled.
    """
    key = ["run_date", F.lower("city").alias("city"), "label"]
    absent = lambda kind: F.lit(None).cast(kind)
    rows = typed.select(
        *key, F.lit(1).cast("long").alias("landed"), absent("long").alias("recorded"), "datetime", "ingested_at",
        absent("timestamp").alias("landed_at"),
    )
    entries = manifest.distinct().select(
        *key, absent("long").alias("landed"), F.coalesce("n_rows", F.lit(0)).alias("recorded"),
        absent("timestamp").alias("datetime"), absent("timestamp").alias("ingested_at"), "landed_at",
    )
    found = rows.unionByName(entries).groupBy("run_date", "city", "label").agg(
        F.count("landed").alias("n_rows"), F.sum("recorded").alias("recorded"),
        F.min("datetime").alias("min_datetime"), F.max("datetime").alias("max_datetime"),
        F.coalesce(F.max("ingested_at"), F.max("landed_at")).alias("landed_at"),
    )
    status = (
        F.when(F.col("recorded").isNull(), "added")
        .when(F.col("n_rows") < F.col("recorded"), "reopened")
        .when(F.col("n_rows") > F.col("recorded"), "corrected")
        .otherwise("kept")
    )
    return found.select("run_date", "city", "label", status.alias("status"), "n_rows", "min_datetime", "max_datetime", "landed_at")


def closed_landings(repaired: DataFrame) -> DataFrame:
    """The entries of a repaired manifest that later runs skip: all but the reopened ones."""
    return repaired.filter(F.col("status") != "reopened").select(*MANIFEST.fieldNames())

