"""The forecast job: a week ahead for every city, and how earlier forecasts would have done."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions import hour_floor
from airstar.operators import forecast as P
from airstar.plans.warehouse import build_clean
from airstar.session import workspace
from airstar.sources import versions

#: Readings before this instant are learned from when the forecast is tested; the week after it is compared.
SPLIT = datetime(2024, 3, 25, tzinfo=timezone.utc)


def forecast_pm25(spark: SparkSession, tables_dir: str, root: str | None = None, split: datetime = SPLIT) -> DataFrame:
    """Write the forecast for the week after the last reading; return the test of an earlier week.

    The forecast is written below ``root`` and learned from all clean rows. The rows returned hold
    what would have been forecast at ``split``, each city's mean until then, and what came.
    """
    clean = build_clean(spark, tables_dir, f"{workspace(spark, 'forecast')}/clean")
    last = clean.agg(F.unix_seconds(hour_floor(F.max("datetime")))).first()[0]
    if last is not None:
        root = root or workspace(spark, "forecast")
        version = versions.new_version(root)
        following = datetime.fromtimestamp(last, timezone.utc) + timedelta(hours=1)
        P.forecast_pm25(clean, following).write.parquet(version)
        versions.publish(spark, root, version)
    return P.with_actual(P.forecast_pm25(clean, split), clean, split)


def read_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The latest forecast written below ``root``."""
    version = versions.current(spark, root)
    if version is None:
        raise FileNotFoundError(f"no forecast below {root}")
    return spark.read.parquet(version)
