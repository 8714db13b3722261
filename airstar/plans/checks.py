"""Constraint checks of the star built from the collector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstar.operators import quality
from airstar.plans.warehouse import STAR_CTES_SQL, star_from_tables
from airstar.schemas import CONCENTRATIONS


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities, _, fact = star_from_tables(spark, tables_dir)
    return quality.conform_types(cities, fact)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(*star_from_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(*star_from_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(*star_from_tables(spark, tables_dir))


def star_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.star_integrity(*star_from_tables(spark, tables_dir))


# Reference SQL (DuckDB), over the star CTEs of the warehouse module.

def _count(table: str, cte: str, name: str, condition: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, "
        f"CAST(count(*) FILTER (WHERE {condition}) AS BIGINT) AS n_violations FROM {cte}"
    )


def _numeric(col: str, precision: int, scale: int) -> str:
    exact = f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 12))"
    return f"{col} IS NOT NULL AND abs(round({exact}, {scale})) >= {10 ** (precision - scale)}"


_CONFORM_PARTS = [
    _count("dim_city", "dim_city", "city_type", "length(city) > 100"),
    _count("dim_city", "dim_city", "country_type", "length(country) > 100"),
    _count("dim_city", "dim_city", "latitude_type", _numeric("latitude", 9, 6)),
    _count("dim_city", "dim_city", "longitude_type", _numeric("longitude", 9, 6)),
    _count("fact_air_quality", "fact", "aqi_type", "aqi NOT BETWEEN -32768 AND 32767"),
] + [_count("fact_air_quality", "fact", f"{c}_type", _numeric(c, 10, 3)) for c in CONCENTRATIONS]

_NOT_NULL_PARTS = [
    _count(table, {"fact_air_quality": "fact"}.get(table, table), f"{c}_not_null", f"{c} IS NULL")
    for table, cols in quality.NOT_NULL_COLUMNS.items()
    for c in cols
]


def _unique(table: str, name: str, keys: list[str]) -> str:
    cte = {"fact_air_quality": "fact"}.get(table, table)
    k = ", ".join(keys)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, "
        f"CAST(count(*) AS BIGINT) AS n_violations FROM "
        f"(SELECT {k} FROM {cte} WHERE {complete} GROUP BY {k} HAVING count(*) > 1)"
    )


_UNIQUE_PARTS = [_unique(t, n, k) for t, n, k in quality.UNIQUE_KEYS]

_FK_PARTS = [
    "SELECT 'fact_air_quality' AS table_name, 'fact_air_quality_city_id_fkey' AS constraint_name, "
    "CAST(count(*) AS BIGINT) AS n_violations FROM fact "
    "WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM dim_city WHERE city_id IS NOT NULL)",
    "SELECT 'fact_air_quality', 'fact_air_quality_time_id_fkey', CAST(count(*) AS BIGINT) FROM fact "
    "WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM dim_time WHERE time_id IS NOT NULL)",
]

CONFORM_TYPES_SQL = STAR_CTES_SQL + "\nUNION ALL\n".join(_CONFORM_PARTS)
CHECK_NOT_NULL_SQL = STAR_CTES_SQL + "\nUNION ALL\n".join(_NOT_NULL_PARTS)
CHECK_UNIQUE_SQL = STAR_CTES_SQL + "\nUNION ALL\n".join(_UNIQUE_PARTS)
CHECK_FOREIGN_KEYS_SQL = STAR_CTES_SQL + "\nUNION ALL\n".join(_FK_PARTS)
# All checks over the star CTEs, as one relation.
STAR_INTEGRITY_BODY = "\nUNION ALL\n".join(_CONFORM_PARTS + _NOT_NULL_PARTS + _UNIQUE_PARTS + _FK_PARTS)
STAR_INTEGRITY_SQL = STAR_CTES_SQL + STAR_INTEGRITY_BODY
