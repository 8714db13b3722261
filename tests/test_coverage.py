"""Runs of hours, worked out by hand on made-up readings."""

from __future__ import annotations

from datetime import datetime

from airstar import schemas
from airstar.operators import coverage as C
from airstar.operators import ingest as I
from airstar.plans import analytics as J
from tests.sqlcheck import assert_same


def _clean(spark, rows):
    """Clean rows from (city, day, hour, pm2_5)."""
    return spark.createDataFrame(
        [(city, "Northland", 1.0, 2.0, datetime(2024, 1, day, hour, 20), 1, *[None] * 5, pm, None, None)
         for city, day, hour, pm in rows], schemas.CLEAN)


def test_episodes_cross_midnight_and_end_at_gaps_nulls_and_the_threshold(spark):
    clean = _clean(spark, [
        ("Alba", 31, 22, 16.0), ("Alba", 31, 23, 20.0), ("Alba", 30, 5, 15.0), ("Alba", 30, 6, 15.5),
        ("Alba", 30, 7, None), ("Alba", 30, 8, 99.0), ("Alba", 30, 10, 99.0), ("Brea", 30, 9, 99.0)])
    clean = clean.unionByName(spark.createDataFrame(
        [("Alba", "Northland", 1.0, 2.0, datetime(2024, 2, 1, 0, 1), 1, *[None] * 5, 30.0, None, None)],
        schemas.CLEAN))
    got = {(r.city, r.start_hour, r.end_hour, r.n_hours, r.pm2_5_mean, r.pm2_5_max)
           for r in C.pollution_episodes(clean, 15.0).collect()}
    day = lambda h: datetime(2024, 1, 30, h)
    assert got == {
        ("Alba", day(6), day(6), 1, 15.5, 15.5), ("Alba", day(8), day(8), 1, 99.0, 99.0),
        ("Alba", day(10), day(10), 1, 99.0, 99.0), ("Brea", day(9), day(9), 1, 99.0, 99.0),
        ("Alba", datetime(2024, 1, 31, 22), datetime(2024, 2, 1, 0), 3, 22.0, 30.0)}


def test_coverage_counts_whole_hours_of_each_request(spark):
    clean = _clean(spark, [("Alba", 5, h, 1.0) for h in [1, 2, 5, 6]])
    at = lambda h, m=0: datetime(2024, 1, 5, h, m)
    asked = [
        (1, " Alba ", at(1), at(6)), (2, "Alba", at(1, 1), at(2, 59)), (3, "Alba", at(0), at(7)),
        (4, "alba", at(1), at(2)), (5, "Alba", at(6), at(1)), (6, "Alba", at(1, 10), at(1, 50)),
        (1, " Alba ", at(1), at(6))]
    ranges = spark.createDataFrame([(*r, True, at(9)) for r in asked], schemas.BACKFILL_RANGES)
    got = {r.range_id: tuple(r)[2:] for r in C.backfill_coverage(ranges, clean).collect()}
    assert got == {
        1: (6, 4, 2, at(3), at(4)), 2: (1, 1, 0, None, None), 3: (8, 4, 4, at(0), at(7)),
        4: (2, 0, 2, at(1), at(2)), 5: (0, 0, 0, None, None), 6: (0, 0, 0, None, None)}


def test_text_after_the_body_is_an_error_and_repeated_keys_are_not(spark):
    # Made-up response bodies.
    bodies = {
        '{"list": []}': "ok", ' {"list": [{"dt": 5, "x": 1, "x": 2}]}\n': "ok", "{}": "ok",
        '{"list": []} trailing': "error", "{}{}": "error", "{},{}": "error", "{}]": "error",
        "": "error", "{": "error", "[]": "error"}
    calls = spark.createDataFrame(
        [(i, "Alba", 1.0, 2.0, None, "07h", None, None, None, 200, " ", b) for i, b in enumerate(bodies)],
        schemas.RESPONSES)
    rows = I.fetch_outcomes(calls).orderBy("call_id").collect()
    assert [r.status for r in rows] == list(bodies.values())
    assert all(r.error.strip() for r in rows if r.status == "error")


def test_episodes_match_reference_sql(spark, odd_dir):
    assert_same(J.pollution_episodes(spark, odd_dir), J.POLLUTION_EPISODES_SQL, odd_dir)


def test_a_sample_does_not_depend_on_how_files_are_split(spark, sf_mid):
    whole = J.sample_readings(spark, sf_mid, 0.2, 7)
    kept = whole.count()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split = J.sample_readings(spark, sf_mid, 0.2, 7)
        assert split.count() == kept and split.exceptAll(whole).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
