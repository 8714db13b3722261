"""The landing store: staged responses, and batches of raw rows with their manifest entries.

Responses are written once before anything reads them, so a task retry never repeats a call. A
run's rows and manifest entries are then written as a batch, which counts only once the commit log
lists it. A run that stops earlier leaves nothing behind that readers see, and its items are open to
the next run.

Runs may overlap. Each starts from a snapshot of the store; if others have committed since, it
leaves out the items that they landed. Rows and entries are partitioned by run date, so a run reads
the manifest of its own items' dates only. ``compact`` merges the batches of many runs into one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar import schemas
from airstar.operators.ingest import skip_landed
from airstar.sources import commits

RAW_DIR = "raw"
MANIFEST_DIR = "manifest"
STAGING_DIR = "responses"


@dataclass(frozen=True)
class Snapshot:
    """What a store held at some moment."""

    root: str
    number: int
    batches: tuple[str, ...]


def snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The store below ``root`` as it is now; empty when nothing has landed there yet."""
    number, batches = commits.latest(spark, root.rstrip("/"))
    return Snapshot(root.rstrip("/"), number, tuple(batches))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once at the fresh ``path`` and return the written copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read(spark: SparkSession, seen: Snapshot, folder: str, schema: T.StructType) -> DataFrame:
    if not seen.batches:
        return spark.createDataFrame([], schema)
    base = f"{seen.root}/{folder}"
    paths = [f"{base}/batch={b}" for b in seen.batches]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())


def read_manifest(spark: SparkSession, store: str | Snapshot, run_dates: Sequence[date] | None = None) -> DataFrame:
    """The manifest of a store, or of a snapshot of it; given ``run_dates``, only theirs is read."""
    seen = store if isinstance(store, Snapshot) else snapshot(spark, store)
    entries = _read(spark, seen, MANIFEST_DIR, schemas.MANIFEST)
    return entries if run_dates is None else entries.where(F.col("run_date").isin(list(run_dates)))


def read_landed_rows(spark: SparkSession, store: str | Snapshot) -> DataFrame:
    """Raw rows landed in a store, or up to a snapshot of it."""
    seen = store if isinstance(store, Snapshot) else snapshot(spark, store)
    return _read(spark, seen, RAW_DIR, schemas.LANDED_ROWS)


def _write(df: DataFrame, root: str, folder: str, batch: str) -> None:
    """Write a batch's part: few files a run date, more for one with a large share of the rows."""
    df.hint("rebalance", F.col("run_date")).write.mode("errorifexists").partitionBy("run_date").parquet(
        f"{root}/{folder}/batch={batch}"
    )


def _landed_since(spark: SparkSession, seen: Snapshot, now: Snapshot, entries: DataFrame) -> DataFrame:
    """Manifest entries of the dates of ``entries`` that ``now`` has and ``seen`` had not."""
    dates = run_dates(entries)
    same = ["run_date", "city", "label", "landed_at"]
    return read_manifest(spark, now, dates).join(read_manifest(spark, seen, dates), same, "left_anti")


def run_dates(items: DataFrame) -> list[date]:
    """The run dates of work items: at most one a calendar day."""
    return [r.run_date for r in items.select("run_date").distinct().collect()]


def commit(spark: SparkSession, seen: Snapshot, rows: DataFrame, entries: DataFrame | None = None) -> None:
    """Land stored ``rows`` with their manifest ``entries`` as one batch.

    Items that other runs have landed since ``seen`` are left out. Rows without entries are not of
    any item and always land.
    """
    while True:
        now = snapshot(spark, seen.root)
        own_rows, own_entries = rows, entries
        if entries is not None and now.number != seen.number:
            taken = _landed_since(spark, seen, now, entries)
            own_rows, own_entries = skip_landed(rows, taken), skip_landed(entries, taken)
        batch = uuid.uuid4().hex
        _write(own_rows, seen.root, RAW_DIR, batch)
        _write(own_entries if entries is not None else spark.createDataFrame([], schemas.MANIFEST), seen.root, MANIFEST_DIR, batch)
        if commits.append(spark, seen.root, now.number + 1, [*now.batches, batch]):
            return


def compact(spark: SparkSession, root: str) -> bool:
    """Merge the store's batches into one; False if another run did so in the meantime.

    Runs may go on landing: batches committed while this one is written stay beside it. The merged
    batches' files are left in place for those who still read them.
    """
    seen = snapshot(spark, root)
    batch = uuid.uuid4().hex
    _write(read_landed_rows(spark, seen), seen.root, RAW_DIR, batch)
    _write(read_manifest(spark, seen), seen.root, MANIFEST_DIR, batch)
    while True:
        now = snapshot(spark, root)
        if not set(seen.batches) <= set(now.batches):
            return False
        later = [b for b in now.batches if b not in seen.batches]
        if commits.append(spark, seen.root, now.number + 1, [batch, *later]):
            return True
