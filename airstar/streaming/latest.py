"""Latest reading per city in one-hour event-time windows, with a lateness bound.

A streaming aggregation keeps, per city and tumbling hour window, the winning row under the clean
rules (greatest time, then landing time, then measures). Every micro-batch writes the windows that
it changed, so readers see open windows too and take each window's newest row. The watermark bounds
the state: once it passes a window's end plus the bound, the window is final and its state is
dropped; rows later than that are ignored. Rows without a reading time have no window and are not
counted. Use ``streaming.refresh`` when every late row must still count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import strip_ws
from airstar.operators.clean import enrich, typed_raw
from airstar.schemas import MEASURES

OUTPUT_COLUMNS = ["city", "window_start", "window_end", "datetime", *MEASURES, "ingested_at"]


def latest_in_windows(typed: DataFrame, lateness: str) -> DataFrame:
    """Per city and one-hour window, the winning reading; typed rows with stripped city."""
    # the greatest row wins, and a null measure is less than any other
    row = F.struct("datetime", "ingested_at", *MEASURES)
    return (
        typed.filter(F.col("datetime").isNotNull())
        .withWatermark("datetime", lateness)
        .groupBy("city", F.window("datetime", "1 hour").alias("w"))
        .agg(F.max(row).alias("r"))
        .select(
            "city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            *[F.col(f"r.{c}").alias(c) for c in ["datetime", *MEASURES, "ingested_at"]],
        )
    )


def start(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
          lateness: str = "2 hours", max_files_per_trigger: int | None = None):
    """Start writing the windows of raw files arriving in ``source_dir`` below ``sink_dir``."""
    reader = spark.readStream.schema(schemas.RAW_STORED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    typed = typed_raw(reader.parquet(source_dir)).withColumn("city", strip_ws("city"))
    return (
        latest_in_windows(typed, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(
            lambda df, batch_id: df.write.mode("errorifexists").parquet(
                f"{sink_dir}/batch={batch_id}/attempt=a{uuid.uuid4().hex[:12]}")
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_windows(spark: SparkSession, sink_dir: str, locations: DataFrame) -> DataFrame:
    """Every window as its latest micro-batch left it, with the registry's country."""
    row = F.struct("window_end", "datetime", *MEASURES, "ingested_at")
    newest = (
        spark.read.parquet(sink_dir)
        .groupBy("city", "window_start")
        .agg(F.max_by(row, F.struct("batch", "attempt")).alias("r"))
        .select("city", "window_start", "r.*")
    )
    return enrich(newest, locations).select("city", "country", *OUTPUT_COLUMNS[1:])
