"""Hand-made cases: every row below is made up for the test, with the expected outcome worked out
by hand from the rules each operator implements."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from airstar import schemas
from airstar.operators import clean as C
from airstar.operators import ingest as I
from airstar.operators import merge as M
from airstar.operators import quality as Q
from airstar.operators import star as S

UTC = timezone.utc
INGESTED = datetime(2024, 1, 9, tzinfo=UTC)


def _raw(spark, rows):
    """Stored raw rows from (city, datetime text, aqi, co) tuples; other fields fixed."""
    full = [
        (city, 99.0, 99.0, when, aqi, co, None, None, None, None, None, None, None,
         date(2024, 1, 5), "23h", INGESTED)
        for city, when, aqi, co in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_STORED)


def _registry(spark):
    return spark.createDataFrame(
        [("Alba", "Northland", 10.5, 20.25), ("Brea", "Southland", -5.0, 30.0),
         ("Cora", "Westland", 1.0, 2.0)],
        schemas.LOCATIONS,
    )


@pytest.fixture(scope="module")
def star(spark):
    raw = _raw(spark, [
        ("Alba", "2024-01-05 23:05:00+00:00", 1.0, 100.0),
        ("\tAlba ", "2024-01-05 23:55:00+00:00", 2.0, None),
        ("Brea", "2024-01-06 01:10:00+02:00", 3.0, 120.0),
        ("Alba", "2024-01-06 00:00:00+00:00", 4.0, 130.0),
        ("alba", "2024-01-08 09:30:00+00:00", 5.0, 140.0),
    ])
    clean = C.clean_observations(raw, _registry(spark)).cache()
    cities = S.dim_city(clean).cache()
    times = S.dim_time(clean).cache()
    fact = S.fact_air_quality(clean, cities, times).cache()
    return clean, cities, times, fact


def test_clean_keeps_latest_whole_row_and_replaces_coordinates(star):
    clean = star[0]
    rows = clean.orderBy("datetime", "city").collect()
    assert [(r.city, r.aqi, r.co) for r in rows] == [
        ("Brea", 3, 120.0), ("Alba", 2, None), ("Alba", 4, 130.0), ("alba", 5, 140.0)]
    alba = rows[1]
    assert (alba.country, alba.lat, alba.lon) == ("Northland", 10.5, 20.25)
    assert rows[0].datetime == datetime(2024, 1, 5, 23, 10)
    assert (rows[3].country, rows[3].lat, rows[3].lon) == (None, None, None)
    assert [r.city for r in C.unknown_city_names(clean).collect()] == ["alba"]


def test_star_ids_days_and_coverage(star):
    _, cities, times, fact = star
    assert [(r.city_id, r.city) for r in cities.orderBy("city_id").collect()] == [
        (1, "Alba"), (2, "Brea"), (3, "alba")]
    assert [(r.time_id, r.day_name, r.day_of_week, r.is_weekend)
            for r in times.orderBy("time_id").collect()] == [
        (1, "Vendredi", 4, False), (2, "Samedi", 5, True), (3, "Lundi", 0, False)]
    assert [(r.fact_id, r.city_id, r.time_id) for r in fact.orderBy("fact_id").collect()] == [
        (1, 1, 1), (2, 2, 1), (3, 1, 2), (4, 3, 3)]
    report = S.coverage_report(cities, times, fact).first()
    assert (report.expected, report.actual, report.missing) == (9, 4, 5)


def test_not_null_check_flags_the_unknown_city(star):
    _, cities, times, fact = star
    flagged = {r.constraint_name: r.n_violations for r in Q.check_not_null(cities, times, fact).collect()}
    assert {k for k, v in flagged.items() if v} == {"country_not_null", "latitude_not_null", "longitude_not_null"}
    assert all(v in (0, 1) for v in flagged.values())


def test_winner_does_not_depend_on_partitioning(spark):
    raw = _raw(spark, [("Alba", "2024-01-05 23:05:00Z", float(a), float(c)) for a in (1, 2) for c in (5, 7)])
    runs = {
        tuple(C.clean_observations(raw.repartition(n), _registry(spark)).first())
        for n in (1, 3, 7)
    }
    assert len(runs) == 1
    assert next(iter(runs))[5:7] == (2, 7.0)


def test_unparseable_time_fails_the_job(spark):
    raw = _raw(spark, [("Alba", "not a time", 1.0, 1.0)])
    with pytest.raises(Exception, match="unparseable reading time"):
        C.clean_observations(raw, _registry(spark)).collect()


def _calls(spark, bodies):
    rows = [(i, "Alba", 1.0, 2.0, date(2024, 1, 5), "23h", None, None,
             datetime(2024, 1, 5, 23, 1, tzinfo=UTC), 200, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSES)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_payload_edge_cases(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        _check_payload_edge_cases(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def _check_payload_edge_cases(spark):
    bodies = ["{}", '{"list": []}', '{"list": [{"dt": 0}]}', "{truncated",
              '{"list": [{"dt": 5}, {"main": {"aqi": 1}}]}',
              '{"list": [{"dt": 7, "main": null, "components": null, "extra": 1}]}']
    outcomes = {r.call_id: (r.status, r.n_rows) for r in I.fetch_outcomes(_calls(spark, bodies)).collect()}
    assert outcomes == {0: ("ok", 0), 1: ("ok", 0), 2: ("ok", 1), 3: ("error", 0), 4: ("error", 0), 5: ("ok", 1)}
    rows = {r.call_id: r for r in I.flatten_payload(_calls(spark, bodies)).collect()}
    assert set(rows) == {2, 5}
    assert rows[2].datetime == datetime(1970, 1, 1) and rows[2].aqi is None and rows[2].co is None


def test_month_chunks_cases(spark):
    ranges = spark.createDataFrame([
        (1, "Alba", datetime(2023, 12, 24, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC), True, INGESTED),
        (2, "Alba", datetime(2024, 3, 2, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC), True, INGESTED),
        (3, "Alba", datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 1, tzinfo=UTC), True, INGESTED),
    ], schemas.BACKFILL_RANGES)
    chunks = I.month_chunks(ranges).orderBy("range_id", "label").collect()
    first = [(c.label, c.chunk_start, c.chunk_end) for c in chunks if c.range_id == 1]
    assert first == [
        ("2023-12", datetime(2023, 12, 24), datetime(2023, 12, 31, 23, 59, 59)),
        ("2024-01", datetime(2024, 1, 1), datetime(2024, 1, 31, 23, 59, 59)),
        ("2024-02", datetime(2024, 2, 1), datetime(2024, 2, 29, 23, 59, 59)),
        ("2024-03", datetime(2024, 3, 1), datetime(2024, 3, 1)),
    ]
    assert not [c for c in chunks if c.range_id == 2]
    assert [(c.label, c.chunk_start == c.chunk_end) for c in chunks if c.range_id == 3] == [("2024-01", True)]


def test_month_chunks_tile_random_ranges(spark):
    rng = random.Random(7)
    base = datetime(2023, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(300):
        start = base + timedelta(seconds=rng.randrange(0, 3 * 365 * 86400))
        rows.append((i, "Alba", start, start + timedelta(seconds=rng.randrange(0, 200 * 86400)), True, INGESTED))
    ranges = spark.createDataFrame(rows, schemas.BACKFILL_RANGES)
    got = {}
    for c in I.month_chunks(ranges).collect():
        got.setdefault(c.range_id, []).append((c.chunk_start, c.chunk_end, c.label))
    for i, _, start, end, _, _ in rows:
        parts = sorted(got[i])
        assert parts[0][0] == start.replace(tzinfo=None)
        assert parts[-1][1] == end.replace(tzinfo=None)
        for (s1, e1, l1), (s2, _, _) in zip(parts, parts[1:]):
            assert s2 - e1 == timedelta(seconds=1) and s2.day == 1
        assert all(p[2] == p[0].strftime("%Y-%m") for p in parts)


def test_type_checks_round_then_compare(spark):
    cities = spark.createDataFrame([(1, "x" * 101, "Land", 1.0, 2.0)], schemas.DIM_CITY)
    fact = spark.createDataFrame(
        [(1, 1, 1, datetime(2024, 1, 1), 2, 1.0005, None, None, None, None, None, None, None),
         (2, 1, 2, datetime(2024, 1, 1), 2, 10_000_000.0, None, None, None, None, None, None, None),
         (3, 1, 3, datetime(2024, 1, 1), 2, 9_999_999.9994, None, None, None, None, None, None, None)],
        schemas.FACT)
    got = {r.constraint_name: r.n_violations for r in Q.conform_types(cities, fact).collect()}
    assert got["city_type"] == 1 and got["co_type"] == 1 and got["country_type"] == 0
    assert spark.range(1).select(Q.rounded(F.lit(1.0005), 3)).first()[0] == 1.001


def test_key_checks_find_repeats_and_orphans(spark):
    cities = spark.createDataFrame([(1, "Alba", "Land", 1.0, 2.0)], schemas.DIM_CITY)
    times = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), date(2024, 1, 1), 0, 0, "Lundi", False, 1, 1, 2024)], schemas.DIM_TIME)
    fact = spark.createDataFrame(
        [(1, 1, 1, datetime(2024, 1, 1), 2, None, None, None, None, None, None, None, None),
         (2, 1, 1, datetime(2024, 1, 1), 2, None, None, None, None, None, None, None, None),
         (3, 1, 9, datetime(2024, 1, 1), 2, None, None, None, None, None, None, None, None)],
        schemas.FACT)
    unique = {r.constraint_name: r.n_violations for r in Q.check_unique(cities, times, fact).collect()}
    assert unique["fact_air_quality_city_id_time_id_key"] == 1 and unique["fact_air_quality_pkey"] == 0
    fks = {r.constraint_name: r.n_violations for r in Q.check_foreign_keys(cities, times, fact).collect()}
    assert fks == {"fact_air_quality_city_id_fkey": 0, "fact_air_quality_time_id_fkey": 1}


def test_empty_star_gives_zero_counts_and_null_ratio(spark):
    cities = spark.createDataFrame([], schemas.DIM_CITY)
    times = spark.createDataFrame([], schemas.DIM_TIME)
    fact = spark.createDataFrame([], schemas.FACT)
    report = S.coverage_report(cities, times, fact).first()
    assert (report.n_cities, report.n_hours, report.expected, report.actual) == (0, 0, 0, 0)
    assert report.missing_ratio is None


def test_month_old_row_later_in_its_hour_replaces_the_stored_one(spark, tmp_path):
    old = _raw(spark, [("Alba", "2024-01-05 23:05:00Z", 1.0, 1.0), ("Alba", "2024-02-05 10:00:00Z", 1.0, 1.0)])
    late = _raw(spark, [("Alba", "2024-01-05 23:45:00Z", 3.0, 9.0)])
    store = str(tmp_path / "winners")
    M.write_store(M.winners(C.typed_raw(old)), store)
    actions = M.merge_into_store(spark, store, C.typed_raw(late), str(tmp_path / "plan")).collect()
    assert [(a.city, a.action) for a in actions] == [("Alba", "replace")]
    after = M.current_winners(M.read_store(spark, store)).orderBy("datetime").collect()
    assert [(r.aqi, r.co) for r in after] == [(3, 9.0), (1, 1.0)]
    assert M.read_store(spark, store).count() == 3  # the replaced row is kept, not deleted
    from pathlib import Path

    from airstar.sources import versions

    first = Path(versions.current(spark, store))
    dates = sorted(p.name for p in first.iterdir() if p.name.startswith("event_date="))
    assert dates == ["event_date=2024-01-05", "event_date=2024-02-05"]
    M.compact_store(spark, store)
    assert M.read_store(spark, store).count() == 2
    assert Path(versions.current(spark, store)) != first and first.exists()
    compacted = M.current_winners(M.read_store(spark, store)).orderBy("datetime").collect()
    assert [(r.aqi, r.co) for r in compacted] == [(3, 9.0), (1, 1.0)]


def test_registry_listing_a_city_twice_is_refused(spark):
    raw = _raw(spark, [("Alba", "2024-01-05 23:05:00Z", 1.0, 1.0)])
    twice = _registry(spark).unionByName(
        spark.createDataFrame([("Alba", "Elsewhere", 0.0, 0.0)], schemas.LOCATIONS))
    with pytest.raises(ValueError, match="more than once"):
        C.clean_observations(raw, twice).collect()
