"""Live collection against an injected transport: isolation of failures, no key leaks, replays."""

from __future__ import annotations

import json
import sys
from datetime import date, datetime, timezone

from pyspark import cloudpickle

from airstar import schemas
from airstar.plans import ingest as G
from airstar.sources import api, landing

# Made up for the test: a fake key, a fake host and canned provider answers.
SECRET = "0123456789abcdeffedcba9876543210"
SETTINGS = api.ApiSettings(base_url="https://air.invalid/v1/air", api_key=SECRET, key_param="key",
                           max_concurrent_calls=2)
AS_OF = datetime(2024, 1, 5, 23, 30, tzinfo=timezone.utc)

# The fake transport below runs in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _body(dt: int) -> str:
    return json.dumps({"coord": {}, "list": [
        {"dt": dt, "main": {"aqi": 2}, "components": {"co": 201.5, "pm2_5": 9.75}}]})


def _make_transport(calls):
    def transport(url: str, timeout: float):
        calls.add(1)
        if "lat=1.0" in url:
            return 200, _body(1704497100)
        if "lat=2.0" in url:
            return 502, None
        if "lat=3.0" in url:
            raise TimeoutError("no answer")
        return 200, json.dumps({"list": [{"dt": 1704497100}, {"main": {"aqi": 1}}]})
    return transport


def _locations(spark):
    return spark.createDataFrame(
        [("Alba", "Northland", 1.0, 10.0), ("Brea", "Southland", 2.0, 20.0),
         ("Cora", "Westland", 3.0, 30.0), ("Dune", "Eastland", 4.0, 40.0),
         ("Eira", None, 5.0, 50.0)],
        schemas.LOCATIONS,
    )


def test_live_round_isolates_failures_and_replays_only_failures(spark, tmp_path):
    store = str(tmp_path / "store")
    landed_before = spark.createDataFrame(
        [(date(2024, 1, 5), "EIRA", "23h", 1, None, None, AS_OF)], schemas.MANIFEST)
    calls = spark.sparkContext.accumulator(0)
    result = {r.city: r for r in G.collect_live(
        spark, _locations(spark), landed_before, AS_OF, SETTINGS, store, _make_transport(calls)
    ).collect()}
    assert calls.value == 4
    assert {c: r.status for c, r in result.items()} == {
        "Alba": "ok", "Brea": "error", "Cora": "error", "Dune": "error", "Eira": "skipped"}
    assert result["Alba"].n_rows == 1 and result["Alba"].label == "23h"
    for r in result.values():
        assert r.error is None or SECRET not in r.error
    staged = spark.read.parquet(f"{store}/{landing.STAGING_DIR}/calls-*")
    assert all(SECRET not in (row.error or "") for row in staged.collect())

    rows = landing.read_landed_rows(spark, store).collect()
    assert [(r.city, r.aqi, r.pm2_5, r.no) for r in rows] == [("Alba", 2, 9.75, None)]
    manifest = landed_before.unionByName(landing.read_manifest(spark, store))
    again = spark.sparkContext.accumulator(0)
    replay = {r.city: r.status for r in G.collect_live(
        spark, _locations(spark), manifest, AS_OF, SETTINGS, str(tmp_path / "store2"),
        _make_transport(again)).collect()}
    assert again.value == 3
    assert replay["Alba"] == "skipped" and replay["Eira"] == "skipped"


def test_history_urls_carry_bounds_and_the_key_is_masked():
    url = api.request_url(SETTINGS, 1.5, -2.25, 1704067200, 1706745599)
    assert url.startswith("https://air.invalid/v1/air/history?")
    assert "start=1704067200" in url and "end=1706745599" in url
    assert SECRET not in api.mask_key(f"HTTP 401: GET {url}", SETTINGS)


def _history_transport(calls):
    def transport(url: str, timeout: float):
        calls.add(1)
        assert "/history?" in url and "start=" in url and "end=" in url
        start = int(url.split("start=")[1].split("&")[0])
        return 200, json.dumps({"list": [{"dt": start, "main": {"aqi": 3}, "components": {"no2": 4.5}},
                                         {"dt": start + 3600, "main": {"aqi": 2}}]})
    return transport


def test_history_load_fetches_month_chunks_and_honours_skipping(spark, tmp_path):
    ranges = spark.createDataFrame([
        (1, " Alba", datetime(2024, 1, 20, tzinfo=timezone.utc), datetime(2024, 2, 10, tzinfo=timezone.utc),
         True, AS_OF),
        (2, "Brea", datetime(2024, 1, 20, tzinfo=timezone.utc), datetime(2024, 1, 25, tzinfo=timezone.utc),
         False, AS_OF),
        (3, "Nowhere", datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 1, 2, tzinfo=timezone.utc),
         True, AS_OF),
    ], schemas.BACKFILL_RANGES)
    # Alba's January chunk and Brea's are landed already; only Brea's request skips nothing.
    landed = spark.createDataFrame(
        [(date(2024, 1, 20), "alba", "2024-01", 5, None, None, AS_OF),
         (date(2024, 1, 20), "Brea", "2024-01", 5, None, None, AS_OF)], schemas.MANIFEST)
    calls = spark.sparkContext.accumulator(0)
    out = G.backfill_live(spark, ranges, _locations(spark), landed, SETTINGS, str(tmp_path / "s"),
                          _history_transport(calls)).collect()
    got = {(r.range_id, r.label): (r.status, r.n_rows) for r in out}
    assert got == {(1, "2024-01"): ("skipped", 0), (1, "2024-02"): ("ok", 2), (2, "2024-01"): ("ok", 2)}
    assert calls.value == 2
    rows = landing.read_landed_rows(spark, str(tmp_path / "s")).collect()
    assert sorted((r.city, r.label, r.aqi) for r in rows) == [
        ("Alba", "2024-02", 2), ("Alba", "2024-02", 3), ("Brea", "2024-01", 2), ("Brea", "2024-01", 3)]
