"""Incremental refresh of the clean table as raw rows arrive, whatever their lateness.

No watermark is used: history replays deliver rows weeks late, and the clean rules let any row
win its hour. Each micro-batch is merged into the winners store (``operators.merge``), which
reads only the event dates the batch touches and appends only changed winners; a replayed
batch adds nothing, so a restart from the checkpoint is safe. The star can be kept up to date with
each batch too, which writes only the months that it changes (``operators.upkeep``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airstar import schemas
from airstar.functions import strip_ws
from airstar.operators import merge as M
from airstar.operators import upkeep
from airstar.operators.clean import typed_raw
from airstar.sources import versions

STORE_DIR = "winners"
WORK_DIR = "merge_plans"
STAR_DIR = "star"


def refresh_batch(batch: DataFrame, batch_id: int, store_root: str,
                  with_star: bool, compact_every: int | None = None) -> None:
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    # ranked once, for the store and the star
    top = M.stored_winners(typed_raw(batch).withColumn("city", strip_ws("city")))
    store = f"{store_root}/{STORE_DIR}"
    if versions.current(spark, store) is not None:
        M.merge_winners(spark, store, top, f"{store_root}/{WORK_DIR}/batch={batch_id}-{uuid.uuid4().hex[:8]}")
    else:
        M.write_store(top, store)
    if with_star:
        upkeep.update_from_winners(spark, f"{store_root}/{STAR_DIR}", top)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        M.compact_store(spark, store)


def start(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, with_star: bool = True,
    compact_every: int | None = None,
):
    """Start refreshing from raw files arriving in ``source_dir``; returns the query.

    The trigger processes what is available, then stops; rerunning resumes from ``checkpoint``.
    With ``compact_every``, the store is compacted after every that many batches.
    """
    reader = spark.readStream.schema(schemas.RAW_STORED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(
            lambda df, batch_id: refresh_batch(
                df, batch_id, store_root, with_star, compact_every)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def clean_table(spark: SparkSession, store_root: str, locations: DataFrame) -> DataFrame:
    """The clean table as it stands after the batches processed so far."""
    return M.clean_view(M.read_store(spark, f"{store_root}/{STORE_DIR}"), locations)


def star_tables(spark: SparkSession, store_root: str, locations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The star (cities, hours, fact) as it stands after the batches processed so far."""
    return upkeep.read(spark, f"{store_root}/{STAR_DIR}", locations)
