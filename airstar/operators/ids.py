"""Dense positional ids (1..n in a given order) without a single-task window.

A global ``row_number()`` moves every row into one task. Here the rows are written once, in order,
over range partitions; a row's id is its place in its file plus the rows of the files before it.
The file sizes, one row per file, are all that is ever ordered as a whole. What leads up to the
rows runs once, and whoever reads the ids later starts from the written files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.session import workspace

_PART = "_id_part"


def positional_ids(df: DataFrame, id_col: str, order: Sequence[Column]) -> DataFrame:
    """Add ``id_col`` numbering the rows of ``df`` 1..n in ``order``.

    Ids are the same on every run and under any partitioning if ``order`` is total; rows equal on
    it are numbered in any order. Each task's rows go to one file, so no key may hold more rows
    than a task can sort; add further columns to ``order`` where one might.
    """
    path = workspace(df.sparkSession, "numbered")
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn(_PART, F.spark_partition_id()).write.option("maxRecordsPerFile", 0).parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField(_PART, T.IntegerType())])
    stored = df.sparkSession.read.schema(schema).parquet(path)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n")).select(
        _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    placed = stored.select("*", F.col("_metadata.row_index").alias("_row"))
    return placed.join(F.broadcast(offsets), _PART).select(
        *df.columns, (F.col("_offset") + F.col("_row") + 1).alias(id_col)
    )
