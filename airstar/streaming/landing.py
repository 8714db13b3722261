"""Continuous landing of recorded API responses with Structured Streaming.

Responses are read as a file stream with a declared schema. Each micro-batch lands its calls
exactly as the batch job does and writes its outputs into a new folder per attempt, named after
the batch id; nothing is ever rewritten or deleted. A batch replayed after a restart writes a
second attempt, and readers keep one attempt per call, so nothing lands twice. A call already
processed by an earlier batch is skipped, so a call recorded twice lands once even when its
copies arrive in different batches.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar import schemas
from airstar.operators import ingest as I
from airstar.schemas import LANDED_ROWS
from airstar.session import sized_broadcast

CALLS_DIR = "calls"
ROWS_DIR = "raw"
MANIFEST_DIR = "manifest"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def earlier_calls(spark: SparkSession, store_root: str, batch_id: int, run_dates: list[date]) -> DataFrame:
    """Ids of calls of ``run_dates`` that batches before ``batch_id`` processed.

    Copies of a call share its run date, so files of batches of other dates are skipped by their
    statistics and a batch's work does not grow with the store's age. Calls stored without a run
    date always count.
    """
    path = f"{store_root}/{CALLS_DIR}"
    if not _exists(spark, path):
        return spark.createDataFrame([], "call_id bigint")
    calls = spark.read.schema("call_id bigint, run_date date").parquet(path)
    own = F.col("run_date").isin(run_dates) | F.col("run_date").isNull()
    return calls.filter((F.col("batch") < batch_id) & own).select("call_id")


def land_batch(batch: DataFrame, batch_id: int, manifest: DataFrame, store_root: str) -> None:
    """Land one micro-batch of recorded calls into ``store_root`` (idempotent per batch id)."""
    spark = batch.sparkSession
    # at most one a calendar day
    run_dates = [r.run_date for r in batch.select("run_date").distinct().collect()]
    seen = earlier_calls(spark, store_root, batch_id, run_dates)
    calls = I.distinct_calls(batch).join(seen, "call_id", "left_anti")
    pending = I.skip_landed(calls, manifest).persist()
    try:
        classified = I.classify(pending)
        rows = I.flatten(classified).select(*LANDED_ROWS.fieldNames())
        stamp = datetime.now(timezone.utc)
        entries = I.manifest_entries(classified.filter(F.col("status") == "ok"), rows, stamp)
        suffix = f"batch={batch_id}/attempt=a{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{store_root}/{ROWS_DIR}/{suffix}")
        entries.write.mode("errorifexists").parquet(f"{store_root}/{MANIFEST_DIR}/{suffix}")
        # Written last: a batch counts as processed only once its rows and entries exist.
        calls.select("call_id", "run_date").write.mode("errorifexists").parquet(
            f"{store_root}/{CALLS_DIR}/{suffix}")
    finally:
        pending.unpersist()


def start(
    spark: SparkSession, source_dir: str, manifest: DataFrame, store_root: str,
    checkpoint: str, max_files_per_trigger: int | None = None,
):
    """Start landing every response file arriving in ``source_dir``; returns the query.

    The trigger processes what is available, then stops; rerunning resumes from
    ``checkpoint``.
    """
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    landed = sized_broadcast(manifest.select("run_date", "city", "label").distinct())
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: land_batch(df, batch_id, landed, store_root)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_rows(spark: SparkSession, store_root: str) -> DataFrame:
    """Every row landed so far below ``store_root``, each call's rows from one attempt.

    An attempt's rows are committed together, so any attempt holding a call holds all of its
    rows; the earliest such attempt is kept.
    """
    path = f"{store_root}/{ROWS_DIR}"
    if not _exists(spark, path):
        return spark.createDataFrame([], LANDED_ROWS)
    rows = spark.read.parquet(path)
    attempt = F.struct(F.col("batch"), F.col("attempt"))
    first = F.min(attempt).over(Window.partitionBy("call_id"))
    return (
        rows.withColumn("_first", first)
        .filter(attempt == F.col("_first"))
        .select(*LANDED_ROWS.fieldNames())
    )


def landed_manifest(spark: SparkSession, store_root: str) -> DataFrame:
    """The manifest of every completed batch, each from its first complete attempt."""
    if not _exists(spark, f"{store_root}/{CALLS_DIR}"):
        return spark.createDataFrame([], schemas.MANIFEST)
    # Calls are written last, so an attempt that has them is complete.
    complete = spark.read.parquet(f"{store_root}/{CALLS_DIR}")
    first = complete.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    entries = spark.read.parquet(f"{store_root}/{MANIFEST_DIR}")
    return entries.join(first, ["batch", "attempt"], "left_semi").select(*schemas.MANIFEST.fieldNames())
