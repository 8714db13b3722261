"""Checks of the star against the database's declared types, keys and references.

Spark's Parquet tables enforce none of these, so each becomes a query returning
``(table_name, constraint_name, n_violations)``. Every check on one table is a single
aggregation pass (partial aggregation, then one small shuffle); results are unpivoted into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstar.schemas import CONCENTRATIONS
from airstar.session import sized_broadcast

TEXT_MAX_CHARS = 100  # VARCHAR(100)
SMALLINT_RANGE = (-32768, 32767)
# NUMERIC(precision, scale) of the coordinates and of the concentrations.
COORD_PRECISION, COORD_SCALE = 9, 6
MEASURE_PRECISION, MEASURE_SCALE = 10, 3


def rounded(c: Column, scale: int) -> Column:
    """Round half away from zero at ``scale`` decimals of the value's shortest decimal text."""
    return F.round(c, scale)


def numeric_violation(c: Column, precision: int, scale: int) -> Column:
    """True for a non-null value that NUMERIC(precision, scale) cannot hold after rounding."""
    limit = 10.0 ** (precision - scale)
    return c.isNotNull() & (F.abs(rounded(c, scale)) >= F.lit(limit))


def text_violation(c: Column, max_chars: int = TEXT_MAX_CHARS) -> Column:
    return c.isNotNull() & (F.length(c) > max_chars)


def smallint_violation(c: Column) -> Column:
    lo, hi = SMALLINT_RANGE
    return c.isNotNull() & ((c < lo) | (c > hi))


def _count_rows(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One pass over ``df`` counting the rows where each named condition holds."""
    counted = df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in checks.items()])
    return counted.unpivot([], list(checks), "constraint_name", "n_violations").select(
        F.lit(table).alias("table_name"), "constraint_name", "n_violations"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def load_refusals(clean: DataFrame) -> DataFrame:
    """Add ``refused_by``: the declared rules that a clean row breaks, empty when it can be loaded."""
    rules = {f"{c}_missing": F.col(c).isNull() for c in ["country", "lat", "lon", "datetime"]}
    rules |= {f"{c}_type": text_violation(F.col(c)) for c in ["city", "country"]}
    rules |= {f"{c}_type": numeric_violation(F.col(c), COORD_PRECISION, COORD_SCALE) for c in ["lat", "lon"]}
    rules["aqi_type"] = smallint_violation(F.col("aqi"))
    rules |= {f"{c}_type": numeric_violation(F.col(c), MEASURE_PRECISION, MEASURE_SCALE)
              for c in CONCENTRATIONS}
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return clean.withColumn("refused_by", broken)


def conform_types(cities: DataFrame, fact: DataFrame) -> DataFrame:
    """Values that do not fit the declared column types (nulls are not type violations)."""
    city_checks = {
        "city_type": text_violation(F.col("city")),
        "country_type": text_violation(F.col("country")),
        "latitude_type": numeric_violation(F.col("latitude"), COORD_PRECISION, COORD_SCALE),
        "longitude_type": numeric_violation(F.col("longitude"), COORD_PRECISION, COORD_SCALE),
    }
    fact_checks = {"aqi_type": smallint_violation(F.col("aqi"))}
    for c in CONCENTRATIONS:
        fact_checks[f"{c}_type"] = numeric_violation(F.col(c), MEASURE_PRECISION, MEASURE_SCALE)
    return _union(
        [_count_rows(cities, "dim_city", city_checks), _count_rows(fact, "fact_air_quality", fact_checks)]
    )


NOT_NULL_COLUMNS = {
    "dim_city": ["city_id", "city", "country", "latitude", "longitude"],
    "dim_time": ["time_id", "full_datetime", "date", "hour", "day_of_week", "day_name",
                 "is_weekend", "day", "month", "year"],
    "fact_air_quality": ["fact_id", "city_id", "time_id", "observed_at"],
}


def check_not_null(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows with a null in each column the database declares required."""
    frames = {"dim_city": cities, "dim_time": times, "fact_air_quality": fact}
    return _union([
        _count_rows(frames[t], t, {f"{c}_not_null": F.col(c).isNull() for c in cols})
        for t, cols in NOT_NULL_COLUMNS.items()
    ])


UNIQUE_KEYS = [
    ("dim_city", "dim_city_pkey", ["city_id"]),
    ("dim_city", "dim_city_city_country_key", ["city", "country"]),
    ("dim_time", "dim_time_pkey", ["time_id"]),
    ("dim_time", "dim_time_full_datetime_key", ["full_datetime"]),
    ("fact_air_quality", "fact_air_quality_pkey", ["fact_id"]),
    ("fact_air_quality", "fact_air_quality_city_id_time_id_key", ["city_id", "time_id"]),
]


def check_unique(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct key values held by more than one row; rows with a null key part are ignored."""
    frames = {"dim_city": cities, "dim_time": times, "fact_air_quality": fact}
    parts = []
    for table, name, keys in UNIQUE_KEYS:
        complete = frames[table].filter(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]))
        repeated = complete.groupBy(*keys).count().filter(F.col("count") > 1)
        parts.append(
            repeated.agg(F.count(F.lit(1)).cast("long").alias("n_violations")).select(
                F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "n_violations"
            )
        )
    return _union(parts)


def check_foreign_keys(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows whose non-null city or time key is absent from its dimension."""
    parts = []
    for name, key, dim in [
        ("fact_air_quality_city_id_fkey", "city_id", cities),
        ("fact_air_quality_time_id_fkey", "time_id", times),
    ]:
        known = sized_broadcast(dim.select(key).filter(F.col(key).isNotNull()).distinct())
        orphans = fact.select(key).filter(F.col(key).isNotNull()).join(known, key, "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("long").alias("n_violations")).select(
                F.lit("fact_air_quality").alias("table_name"), F.lit(name).alias("constraint_name"),
                "n_violations",
            )
        )
    return _union(parts)


def star_integrity(cities: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """All declared constraints at once: the gate before any database load."""
    return _union([
        conform_types(cities, fact),
        check_not_null(cities, times, fact),
        check_unique(cities, times, fact),
        check_foreign_keys(cities, times, fact),
    ])
