"""Full refresh of the star in a relational database over JDBC.

Checks run before the target is touched. Tables are created when absent with their declared
types, keys, uniqueness and references. Spark's JDBC writer first appends the new rows to staging
tables, from the executors. One transaction then replaces the rows of all three tables, so users of
the database see the old star or the new one, and a load that fails earlier leaves the old one as it
was. Failures are returned as a status, never only printed.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar import schemas

log = logging.getLogger("airstar")

# Declared database tables: the names, types and constraints rows must satisfy.
STAR_DDL = {
    "dim_city": """CREATE TABLE dim_city (
    city_id INTEGER PRIMARY KEY,
    city VARCHAR(100) NOT NULL,
    country VARCHAR(100) NOT NULL,
    latitude NUMERIC(9, 6) NOT NULL,
    longitude NUMERIC(9, 6) NOT NULL,
    UNIQUE (city, country))""",
    "dim_time": """CREATE TABLE dim_time (
    time_id INTEGER PRIMARY KEY,
    full_datetime TIMESTAMP WITH TIME ZONE NOT NULL UNIQUE,
    date DATE NOT NULL,
    hour SMALLINT NOT NULL,
    day_of_week SMALLINT NOT NULL,
    day_name VARCHAR(10) NOT NULL,
    is_weekend BOOLEAN NOT NULL,
    day SMALLINT NOT NULL,
    month SMALLINT NOT NULL,
    year SMALLINT NOT NULL)""",
    "fact_air_quality": """CREATE TABLE fact_air_quality (
    fact_id BIGINT PRIMARY KEY,
    city_id INTEGER NOT NULL REFERENCES dim_city (city_id),
    time_id INTEGER NOT NULL REFERENCES dim_time (time_id),
    observed_at TIMESTAMP WITH TIME ZONE NOT NULL,
    aqi SMALLINT,
    co NUMERIC(10, 3), no NUMERIC(10, 3), no2 NUMERIC(10, 3), o3 NUMERIC(10, 3),
    so2 NUMERIC(10, 3), pm2_5 NUMERIC(10, 3), pm10 NUMERIC(10, 3), nh3 NUMERIC(10, 3),
    UNIQUE (city_id, time_id))""",
}
# Lookup indexes, created with their table: (name, table, column).
INDEXES = [
    ("idx_fact_city", "fact_air_quality", "city_id"),
    ("idx_fact_time", "fact_air_quality", "time_id"),
    ("idx_time_date", "dim_time", "date"),
]
LOAD_ORDER = ["dim_city", "dim_time", "fact_air_quality"]
STAR_COLUMNS = {
    "dim_city": schemas.DIM_CITY.fieldNames(),
    "dim_time": schemas.DIM_TIME.fieldNames(),
    "fact_air_quality": schemas.FACT.fieldNames(),
}

_DECLARED_TYPES = {
    "latitude": T.DecimalType(9, 6), "longitude": T.DecimalType(9, 6),
    "hour": T.ShortType(), "day_of_week": T.ShortType(), "day": T.ShortType(),
    "month": T.ShortType(), "year": T.ShortType(), "aqi": T.ShortType(),
    **{c: T.DecimalType(10, 3) for c in ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]},
}


@dataclass
class JdbcSettings:
    """Where and how to load: a JDBC URL, connection properties and write parallelism."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    batch_size: int = 10_000


def conform(df: DataFrame) -> DataFrame:
    """Cast to the declared column types; decimals round half away from zero to their scale."""
    return df.select(*[
        F.col(c).cast(_DECLARED_TYPES[c]).alias(c) if c in _DECLARED_TYPES else F.col(c)
        for c in df.columns
    ])


def connect(spark: SparkSession, settings: JdbcSettings):
    """Open a connection; a ``driver`` named in the properties may come from ``--jars``."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in settings.properties.items():
        props.setProperty(k, v)
    if "driver" in settings.properties:
        registry = jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
        registry.register(settings.properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(settings.url, props)


def _table_exists(conn, name: str) -> bool:
    meta = conn.getMetaData()
    for candidate in (name, name.upper()):
        rs = meta.getTables(None, None, candidate, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def _in_transaction(conn, run: Callable) -> None:
    """Call ``run`` with a statement of the open JDBC connection ``conn``, commit and close it."""
    try:
        conn.setAutoCommit(False)
        run(conn.createStatement())
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def staging_name(table: str) -> str:
    return f"{table}_next"


def prepare_staging(conn) -> None:
    """Create missing tables with their indexes, and empty staging tables beside them.

    A staging table has the keys of its table but no references.
    """
    def run(stmt) -> None:
        for name in LOAD_ORDER:
            if not _table_exists(conn, name):
                stmt.executeUpdate(STAR_DDL[name])
                for index, table, column in INDEXES:
                    if table == name:
                        stmt.executeUpdate(f"CREATE INDEX {index} ON {table} ({column})")
            staging = staging_name(name)
            if _table_exists(conn, staging):
                stmt.executeUpdate(f"DELETE FROM {staging}")
            else:
                ddl = STAR_DDL[name].replace(f"TABLE {name}", f"TABLE {staging}", 1)
                stmt.executeUpdate(re.sub(r" REFERENCES \w+ \(\w+\)", "", ddl))

    _in_transaction(conn, run)


def swap_in(conn) -> None:
    """Replace the rows of all tables by those of their staging tables, in one transaction."""
    def run(stmt) -> None:
        for name in reversed(LOAD_ORDER):
            stmt.executeUpdate(f"DELETE FROM {name}")
        for name in LOAD_ORDER:
            columns = ", ".join(STAR_COLUMNS[name])
            stmt.executeUpdate(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_name(name)}")
            stmt.executeUpdate(f"DELETE FROM {staging_name(name)}")

    _in_transaction(conn, run)


def append_tables(frames: dict[str, DataFrame], settings: JdbcSettings) -> None:
    """Append the star's rows to the staging tables."""
    props = dict(settings.properties)
    props.update({"batchsize": str(settings.batch_size), "numPartitions": str(settings.num_partitions)})
    for name in LOAD_ORDER:
        conform(frames[name]).write.jdbc(settings.url, staging_name(name), mode="append", properties=props)
