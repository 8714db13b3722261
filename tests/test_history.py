"""Versions of clean rows, calls for missing hours, repaired manifests and forecasts."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from airstar import schemas
from airstar.operators import forecast as P
from airstar.operators import history as H
from airstar.plans import forecast, history, ingest
from tests.sqlcheck import assert_same

UTC = timezone.utc
JOBS = {
    "clean_history": (history.clean_history, history.CLEAN_HISTORY_SQL),
    "plan_missing_history": (history.plan_missing_history, history.PLAN_MISSING_HISTORY_SQL),
    "repair_manifest": (history.repair_manifest, history.REPAIR_MANIFEST_SQL),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_jobs_match_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    job, sql = JOBS[name]
    assert assert_same(job(spark, tables_dir), sql, tables_dir) > 0


def _typed(spark, rows):
    """Typed rows, made up for the test, from (city, time, aqi, hour of landing)."""
    return spark.createDataFrame(
        [(city, 1.0, 2.0, at, aqi, *[None] * 8, date(2024, 1, 5), "07h", datetime(2024, 1, 9, landed, tzinfo=UTC))
         for city, at, aqi, landed in rows], schemas.RAW_TYPED)


def test_versions_begin_where_standing_values_change(spark):
    at = lambda minute: datetime(2024, 1, 5, 7, minute, tzinfo=UTC)
    typed = _typed(spark, [
        ("Alba", at(10), 1, 1), ("Alba", at(10), 1, 1),  # landed twice at once
        ("Alba", at(10), 1, 2),  # the same values again
        ("Alba", at(5), 9, 3),  # an earlier reading loses
        ("Alba", at(10), 0, 4), ("Alba", at(10), None, 4),  # a later landing wins, though lower
        ("Alba", at(40), 1, 5), ("Alba", None, 7, 6), ("Alba", None, 7, 7), ("Alba", None, None, 8)])
    found = sorted((r.hour_bucket is None, r.version, r.aqi, r.valid_from.day, r.valid_from.hour, r.valid_to and r.valid_to.hour)
                   for r in H.clean_history(typed).collect())
    assert found == [(False, 1, 1, 9, 1, 4), (False, 2, 0, 9, 4, 5), (False, 3, 1, 9, 5, None),
                     (True, 1, 7, 9, 6, 8), (True, 2, None, 9, 8, None)]


def test_missing_hours_of_partial_months(spark):
    start, end = datetime(2023, 12, 31, 21, tzinfo=UTC), datetime(2024, 1, 1, 3, tzinfo=UTC)
    hours = [start + timedelta(hours=k) for k in (0, 1, 2, 4)]
    typed = _typed(spark, [("Alba", h + timedelta(minutes=59), 1, 1) for h in hours] + [("alba", end, 1, 1)])
    registry = spark.createDataFrame([("Alba", "N", 1.0, 2.0), ("Brea", "N", 3.0, 4.0)], schemas.LOCATIONS)
    landed = spark.createDataFrame([(date(2024, 1, 1), "ALBA", "2024-01", 0, None, None, start)], schemas.MANIFEST)
    found = {(r.city, r.label): (r.run_date, r.start_ts, r.end_ts, r.n_missing, r.forced)
             for r in H.missing_history(typed, registry, landed, start, end).collect()}
    new_year = round(datetime(2024, 1, 1, tzinfo=UTC).timestamp())
    assert found == {
        ("Alba", "2024-01"): (date(2024, 1, 1), new_year, new_year + 3 * 3600 - 1, 2, True),
        ("Brea", "2023-12"): (date(2023, 12, 31), new_year - 3 * 3600, new_year - 1, 3, False),
        ("Brea", "2024-01"): (date(2024, 1, 1), new_year, new_year + 3 * 3600 - 1, 3, False)}


def test_reopened_calls_land_again_once(spark, tmp_path):
    """Of three made-up calls, Alba's rows were lost, Brea's are there and Cora's never landed."""
    day, at = date(2024, 1, 5), datetime(2024, 1, 5, 8, tzinfo=UTC)
    body = '{"list": [{"dt": 1704438000, "main": {"aqi": 2}}]}'
    calls = [(k, city, 1.0, 2.0, day, "07h", None, None, at, 200, None, body) for k, city in enumerate(("Alba", "Brea", "Cora"))]
    raw = ("Brea ", 1.0, 2.0, "2024-01-05 07:00:00Z", 2.0, *[None] * 8, day, "07h", at)
    entries = [(day, city, "07h", 1, at, at, at) for city in ("Alba", "Brea", "Brea")]
    for name, rows in {"aq_responses": calls, "aq_readings_raw": [raw], "aq_landed": entries}.items():
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    tables_dir, repaired, store = str(tmp_path), str(tmp_path / "repaired"), str(tmp_path / "store")
    status = {r.city: (r.status, r.n_rows) for r in history.repair_manifest(spark, tables_dir, repaired).collect()}
    assert status == {"alba": ("reopened", 0), "brea": ("kept", 1)}
    landed = lambda: sorted(r.city for r in ingest.land_responses(spark, tables_dir, store, repaired).collect())
    assert landed() == ["Alba", "Cora"]
    assert landed() == []


def test_forecasts_beat_the_mean_and_know_nothing_of_the_future(spark, sf_mid, tmp_path):
    rows = forecast.forecast_pm25(spark, sf_mid, str(tmp_path)).toPandas()
    assert (rows.groupby("city").hour_start.nunique() == 168).all() and len(rows) == 168 * rows.city.nunique()
    assert rows.forecast.notna().all() and (rows.forecast >= 0).all()
    seen = rows.dropna(subset="actual")
    assert (seen.forecast - seen.actual).abs().mean() <= 0.8 * (seen.baseline - seen.actual).abs().mean()
    ahead = forecast.read_forecast(spark, str(tmp_path))
    assert ahead.agg(F.min("hour_start")).first()[0] > rows.hour_start[rows.actual.notna()].max()


def test_forecast_of_few_readings_follows_the_shared_course(spark):
    start = datetime(2024, 1, 8, 5, tzinfo=UTC)
    clean = lambda rows: spark.createDataFrame(
        [(city, None, None, None, start + timedelta(hours=h), 1, *[None] * 5, pm, None, None) for city, h, pm in rows], schemas.CLEAN)
    past = [("Alba", -24 * d + h, 30.0 if h == 0 else 10.0) for d in range(1, 60) for h in (0, 12)] + [("Brea", -12, 5.0), ("Cora", -1, None)]
    found = {(r.city, r.hour_start.replace(tzinfo=UTC)): r for r in P.forecast_pm25(clean([*past, ("Alba", 0, 900.0), ("Dora", 3, 1.0)]), start).collect()}
    assert len(found) == 2 * 168 and min(h for _, h in found) == start
    high, low = (found["Alba", start + timedelta(hours=h)].forecast for h in (24, 36))
    assert high == pytest.approx(30, rel=0.02) and low == pytest.approx(10, rel=0.1)
    assert found["Brea", start].baseline == 5.0 and found["Brea", start].forecast == pytest.approx(7.5, rel=0.02)
