"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.session import workspace

#: Makes Spark remove a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    What follows starts from the stored rows: nothing before them runs twice, and a lost executor
    costs no recomputation. Each call takes a new folder. These files compress so well that Spark
    may take a large table for a small one and broadcast it; joins with one that grows with the
    documents ask for a merge join. Once the rows are stored, the shuffle files they came from are
    removed, so a job of many steps takes no more disk for them than its largest step.
    """
    spark = df.sparkSession
    path = workspace(spark, name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Store ``df`` with a number that tells its rows apart, repeated ones too.

    Returns the stored table and the number's column, whose name ``df`` does not have. The numbers
    are fixed once stored, so decisions made about rows can be joined back to them.
    """
    row, taken = "row", {c.lower() for c in df.columns}
    while row in taken:
        row += "_"
    return stage(df.withColumn(row, F.monotonically_increasing_id()), name), row
