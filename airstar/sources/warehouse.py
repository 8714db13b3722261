"""Writers and readers of the warehouse layers: clean table and star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import utc_date
from airstar.sources import versions

STAR_TABLES = {
    "dim_city": schemas.DIM_CITY,
    "dim_time": schemas.DIM_TIME,
    "fact_air_quality": schemas.FACT,
}


def write_clean(clean: DataFrame, root: str) -> None:
    """Replace the clean table at ``root``: write a new version, then point readers at it."""
    version = versions.new_version(root)
    clean.write.mode("errorifexists").parquet(version)
    versions.publish(clean.sparkSession, root, version)


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """Read the current clean table; fail when it has never been written."""
    version = versions.current(spark, root)
    if version is None:
        raise FileNotFoundError(f"clean table not found at {root}; build it first")
    return spark.read.schema(schemas.CLEAN).parquet(version)


def write_star_table(df: DataFrame, version: str, name: str) -> None:
    """Write one star table of the star's unpublished ``version``.

    The fact is partitioned by observation month; tasks are sized to the data, so a month gets
    few files and a large one is still split.
    """
    path = f"{version}/{name}"
    if name == "fact_air_quality":
        month = F.date_format(utc_date("observed_at"), "yyyy-MM")
        (
            df.withColumn("observed_month", month)
            .hint("rebalance", F.col("observed_month"))
            .sortWithinPartitions("observed_month", "city_id", "time_id")
            .write.mode("errorifexists")
            .partitionBy("observed_month")
            .parquet(path)
        )
    else:
        df.write.mode("errorifexists").parquet(path)


def read_star(spark: SparkSession, root: str) -> list[DataFrame]:
    """The published star's tables (cities, hours, fact), all of one version."""
    version = versions.current(spark, root)
    if version is None:
        raise FileNotFoundError(f"no star below {root}; build it first")
    return [read_star_table(spark, version, name) for name in STAR_TABLES]


def read_star_table(spark: SparkSession, version: str, name: str) -> DataFrame:
    schema = STAR_TABLES[name]
    return spark.read.parquet(f"{version}/{name}").select(*[F.col(f.name).cast(f.dataType) for f in schema])
