"""Readers of the collector's tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstar import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the schema declared for ``name``.

    The schema is given to the reader, so nothing is inferred and Parquet pushes filters and
    column pruning down to the files.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aq_locations")


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aq_readings_raw")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aq_responses")


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aq_landed")


def backfill_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aq_backfill_ranges")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no row; the check stops at the first row found."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows to process")
    return df
