"""Upserting late rows into the clean table, touching only the city-hours they change.

The store behind the clean table holds winning rows together with the columns that decide
winners (``ingested_at``), partitioned by the UTC date of the hour. Because the winner of a group
is the greatest row under a fixed order, a new winner only ever replaces a smaller one: a merge
appends the batch winners that beat (or are new to) the stored ones, and never rewrites or
deletes a file. The current clean row of a group is its greatest stored row. Merging reads the
stored rows of the touched dates only, and replaying a batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.functions import utc_date
from airstar.operators.clean import enrich, latest_per_hour, winner_order
from airstar.schemas import CLEAN_COLUMNS, MEASURES
from airstar.session import workspace
from airstar.sources import versions

# Columns of the winners store, partitioned by ``event_date``.
WINNER_COLUMNS = ["city", "datetime", *MEASURES, "ingested_at", "hour_bucket"]
PARTITION = "event_date"
STORE_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("datetime", T.TimestampType()),
     T.StructField("aqi", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES if c != "aqi"]
    + [T.StructField("ingested_at", T.TimestampType()),
       T.StructField("hour_bucket", T.TimestampType()), T.StructField(PARTITION, T.DateType())]
)


def winners(typed: DataFrame) -> DataFrame:
    """Winning rows of typed readings (stripped city), with their store partition."""
    top = latest_per_hour(typed.select("city", "datetime", *MEASURES, "ingested_at"))
    return top.select(*WINNER_COLUMNS).withColumn(PARTITION, utc_date("hour_bucket"))


def stored_winners(typed: DataFrame) -> DataFrame:
    """The ``winners`` of typed readings, ranked and stored once for all that read them."""
    path = workspace(typed.sparkSession, "batch_winners")
    winners(typed).write.parquet(path)
    return typed.sparkSession.read.schema(STORE_SCHEMA).parquet(path)


def _write_version(rows: DataFrame, root: str) -> None:
    path = versions.new_version(root)
    rows.hint("rebalance", F.col(PARTITION)).write.mode("errorifexists").partitionBy(PARTITION).parquet(path)
    versions.publish(rows.sparkSession, root, path)


def write_store(rows: DataFrame, root: str) -> None:
    """Create the winners store below ``root`` as its first version."""
    _write_version(rows.select(*WINNER_COLUMNS, PARTITION), root)


def _current_path(spark: SparkSession, root: str) -> str:
    path = versions.current(spark, root)
    if path is None:
        raise FileNotFoundError(f"no winners store below {root}")
    return path


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the store's current version: winners and the ones they replaced."""
    return spark.read.schema(STORE_SCHEMA).parquet(_current_path(spark, root))


def compact_store(spark: SparkSession, root: str) -> None:
    """Write only the current winners as a new version and point the store at it.

    Superseded rows stay in the old version (nothing is deleted). Run it between merges, not
    alongside one: a merge appends to the version that is current when it starts.
    """
    _write_version(current_winners(read_store(spark, root)).withColumn(
        PARTITION, utc_date("hour_bucket")), root)


def current_winners(store: DataFrame) -> DataFrame:
    """The greatest stored row of every city-hour: the store's current clean rows."""
    w = Window.partitionBy("city", "hour_bucket").orderBy(*winner_order())
    top = store.select(*WINNER_COLUMNS).withColumn("_rank", F.row_number().over(w))
    return top.filter(F.col("_rank") == 1).drop("_rank")


def clean_view(store: DataFrame, locations: DataFrame) -> DataFrame:
    """The clean table published from the winners store."""
    return enrich(current_winners(store), locations).select(*CLEAN_COLUMNS)


def merge_plan(store: DataFrame, top: DataFrame) -> DataFrame:
    """The winner of every group of the dates that a batch touches, with the action taken.

    ``top`` are the batch's ``stored_winners``: they give the touched dates, then are merged.

    ``action`` is 'insert' when a touched group had no stored row, 'replace' when a batch row
    wins, 'keep' when the stored winner still wins (it also wins exact ties), and null for the
    groups of those dates that the batch does not touch.
    """
    incoming = top.withColumn("_from_batch", F.lit(True))
    # The touched dates are few (at most one per calendar day of the batch's event times), so
    # they come back as a list and prune the store's partitions statically.
    dates = [r[0] for r in incoming.select(PARTITION).distinct().collect()]
    known = [d for d in dates if d is not None]
    touched = F.col(PARTITION).isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        touched = touched | F.col(PARTITION).isNull()
    stored = (
        store.filter(touched)
        .select(*WINNER_COLUMNS, PARTITION)
        .withColumn("_from_batch", F.lit(False))
    )
    group = Window.partitionBy("city", "hour_bucket")
    order = group.orderBy(*winner_order(), F.col("_from_batch").asc())
    ranked = stored.unionByName(incoming).select(
        "*",
        F.row_number().over(order).alias("_rank"),
        F.max((~F.col("_from_batch")).cast("int")).over(group).alias("_had_stored"),
        F.max(F.col("_from_batch").cast("int")).over(group).alias("_touched"),
    )
    action = (
        F.when(F.col("_touched") == 0, F.lit(None).cast("string"))
        .when(F.col("_had_stored") == 0, F.lit("insert"))
        .when(F.col("_from_batch"), F.lit("replace"))
        .otherwise(F.lit("keep"))
    )
    return ranked.filter(F.col("_rank") == 1).select(*WINNER_COLUMNS, PARTITION, action.alias("action"))


def merge_into_store(spark: SparkSession, store_root: str, batch: DataFrame, work_path: str) -> DataFrame:
    """Merge ``batch`` (typed rows, stripped city) into the store; return each touched group's action."""
    return merge_winners(spark, store_root, stored_winners(batch), work_path)


def merge_winners(spark: SparkSession, store_root: str, top: DataFrame, work_path: str) -> DataFrame:
    """Merge a batch's ``stored_winners`` into the store; return each touched group's action.

    The plan for the touched groups is written once to the fresh ``work_path``; then the new
    winners ('insert' and 'replace') are appended to the store. Nothing is rewritten or deleted.
    """
    store_path = _current_path(spark, store_root)
    stored = spark.read.schema(STORE_SCHEMA).parquet(store_path)
    plan = merge_plan(stored, top).filter(F.col("action").isNotNull())
    plan.write.mode("errorifexists").parquet(work_path)
    staged = spark.read.parquet(work_path)
    (
        staged.filter(F.col("action").isin("insert", "replace"))
        .select(*WINNER_COLUMNS, PARTITION)
        .hint("rebalance", F.col(PARTITION))
        .write.mode("append")
        .partitionBy(PARTITION)
        .parquet(store_path)
    )
    return staged.select("city", "hour_bucket", "action")
