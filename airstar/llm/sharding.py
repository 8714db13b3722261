"""Contiguous shards of nearly equal bytes, by prefix sums over partition totals.

Rows of a few numbers each are dealt in id order over range partitions. The partitions' totals, one
row each, are summed up first; a row's prefix sum is then its partition's plus the rows before it
there. Shards are cut where the prefix sums pass equal targets, so no task sees more than its part
and the texts themselves are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.staging import numbered_rows, stage

_ORDER = ("id", "crc", "size", "row")


def _measured(id_col: str, text_col: str, row: Column) -> list[Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [
        F.col(id_col).alias("id"),
        F.crc32(text).alias("crc"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        row.alias("row"),
    ]


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to stored rows of ``id``, ``crc``, ``size`` and a unique ``row``."""
    dealt = stage(rows.repartitionByRange(*_ORDER).withColumn("part", F.spark_partition_id()), "dealt")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    totals = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy(*_ORDER)
    earlier = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    middle = F.col("bytes_before") + F.col("earlier") + F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")
    cut = stage(
        dealt.select("*", earlier.alias("earlier"), F.row_number().over(inside).alias("nth"))
        .join(F.broadcast(totals), "part")
        .select(*_ORDER, shard.alias("shard"), (F.col("rows_before") + F.col("nth")).alias("place")),
        "cut",
    )
    first = cut.groupBy("shard").agg(F.min("place").alias("first"))
    return cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("place") - F.col("first"))


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents, in id order, into ``shards`` contiguous shards of nearly equal bytes.

    Returns one row per input row: ``id_col``, ``size`` (UTF-8 bytes of the text and one more),
    ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, from 0). A document belongs to
    the shard that its middle byte falls into, so a shard is off its target by one document at
    most; with few or very long documents a shard may stay empty. A null text counts as empty, null
    ids come first, and rows that repeat an id follow each other by checksum and size.
    """
    rows = stage(docs.select(*_measured(id_col, text_col, F.monotonically_increasing_id())), "measured")
    return _placed(rows, shards).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write documents as ``shards`` folders ``shard=0`` and so on below the new folder ``path``.

    File names follow the order of ``balanced_shards``, and so do the rows in each file. All columns
    of ``docs`` are kept, but none may be named ``shard``. Only each shard's first row, one per
    shard, passes the driver.
    """
    if "shard" in {c.lower() for c in docs.columns}:
        raise ValueError("the documents have a column named shard, which names the folders")
    stored, row = numbered_rows(docs, "documents")
    key = f"{row}_key"
    keyed = stored.withColumn(key, F.struct(*(F.struct(*_measured(id_col, text_col, F.col(row)))[c].alias(c) for c in _ORDER)))
    placed = _placed(stage(keyed.select(f"{key}.*"), "measured"), shards)
    starts = sorted(placed.where("slot = 0").select("shard", *_ORDER).collect(), key=lambda r: r.shard)
    # Structs compare field by field with null first, as the rows were ordered.
    types = dict(placed.dtypes)
    shard = F.lit(starts[0].shard if starts else 0)
    for r in starts[1:]:
        first = F.struct(*(F.lit(r[c]).cast(types[c]).alias(c) for c in _ORDER))
        shard = F.when(F.col(key) >= first, r.shard).otherwise(shard)
    (
        keyed.withColumn("shard", shard)
        .repartitionByRange(key)
        .sortWithinPartitions("shard", key)
        .select(*docs.columns, "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )
