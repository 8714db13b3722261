"""Clean and star jobs against their reference SQL, on regular and on dirty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airstar.plans import warehouse as W
from tests.sqlcheck import assert_same

CASES = [
    ("scan_raw", W.scan_raw, W.SCAN_RAW_SQL),
    ("parse_utc", W.parse_utc_texts, W.PARSE_UTC_SQL),
    ("strip_city", W.strip_city_texts, W.STRIP_CITY_SQL),
    ("clean_observations", W.clean_observations, W.CLEAN_ROWS_SQL),
    ("clean_summary", W.clean_summary, W.CLEAN_SUMMARY_SQL),
    ("unknown_cities", W.unknown_cities, W.UNKNOWN_CITIES_SQL),
    ("dim_city", W.dim_city, W.DIM_CITY_SQL),
    ("dim_time", W.dim_time, W.DIM_TIME_SQL),
    ("fact_air_quality", W.fact_air_quality, W.FACT_AIR_QUALITY_SQL),
    ("build_star", W.build_star, W.BUILD_STAR_SQL),
    ("coverage_report", W.coverage_report, W.COVERAGE_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    n = assert_same(job(spark, tables_dir), sql, tables_dir)
    assert n > 0


@pytest.mark.parametrize("job", [W.clean_rows, W.dim_time, W.parse_utc_texts], ids=["clean", "dim_time", "parse_utc"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf_small, job):
    from pyspark.sql import functions as F

    def instants(df):
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = instants(job(spark, sf_small))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        elsewhere = instants(job(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere


def _bag(df):
    from collections import Counter

    return Counter(map(tuple, df.collect()))


def test_clean_ignores_repeats_order_and_partitioning(spark, odd_dir):
    from airstar.operators.clean import clean_observations
    from airstar.sources import tables

    raw = tables.raw_readings(spark, odd_dir)
    locations = tables.locations(spark, odd_dir)
    once = _bag(clean_observations(raw, locations))
    shaken = raw.unionByName(raw.sample(fraction=0.5, seed=3)).repartition(13)
    assert _bag(clean_observations(shaken.orderBy(F.rand(5)), locations)) == once


def test_star_joins_back_to_clean(spark, odd_dir):
    from airstar.functions import hour_floor
    from airstar.operators import star

    clean = W.clean_rows(spark, odd_dir)
    cities = star.dim_city(clean)
    times = star.dim_time(clean)
    fact = star.fact_air_quality(clean, cities, times)
    joined = (
        fact.join(cities, "city_id", "left").join(times, "time_id", "left")
        .select("city", "country", "full_datetime", F.col("observed_at").alias("datetime"), "aqi")
    )
    expected = clean.select("city", "country", hour_floor("datetime").alias("full_datetime"),
                            "datetime", "aqi")
    assert _bag(joined) == _bag(expected)
    ids = sorted(r.fact_id for r in fact.select("fact_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_ids_follow_the_order_over_many_files(spark):
    """Numbered rows keep their order across files, with nulls last, and their input runs once."""
    from airstar.operators.ids import positional_ids

    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            runs.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 3000, numPartitions=3).mapInArrow(counted, "id long")
    keyed = rows.distinct().select(F.when(F.col("id") > 0, F.col("id") * 7919 % 3001).alias("k"), F.lit("x").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = positional_ids(keyed, "n", [F.col("k").asc_nulls_last()])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered.columns == ["k", "v", "n"]
    got = [r.k for r in sorted(numbered.collect(), key=lambda r: r.n)]
    assert got == sorted(k * 7919 % 3001 for k in range(1, 3000)) + [None]
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 3001))
    assert len(numbered.inputFiles()) > 4 and runs.value == 3000
