"""Compaction of landed CSV files and the streaming refresh, on small made-up rows."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

from airstar import schemas
from airstar.operators import star
from airstar.operators.clean import clean_observations
from airstar.streaming import refresh

UTC = timezone.utc


def _rows(spark, specs):
    """Stored raw rows, made up for the test, from (city, time text, aqi, run_date, ingested hour)."""
    return spark.createDataFrame(
        [(city, 1.0, 2.0, when, aqi, 10.0 * aqi, None, None, None, None, None, None, None,
          run_date, "07h", datetime(2024, 1, 9, hour, tzinfo=UTC))
         for city, when, aqi, run_date, hour in specs],
        schemas.RAW_STORED,
    )


SPECS = [
    ("Alba", "2024-01-05 07:10:00Z", 1.0, date(2024, 1, 5), 1),
    (" Alba", "2024-01-05 07:40:00+00:00", 2.0, date(2024, 1, 5), 2),
    ("Brea", "2024-01-06 07:05:00", 3.0, date(2024, 1, 6), 3),
    ("Brea", "2024-01-06 07:05:00", 3.0, date(2024, 1, 6), 3),
    ("Cora\n", None, 4.0, date(2024, 1, 6), 4),
]


def test_streaming_refresh_equals_a_batch_rebuild_across_a_restart(spark, tmp_path):
    registry = spark.createDataFrame(
        [("Alba", "Northland", 10.5, 20.25), ("Brea", "Southland", -5.0, 30.0)], schemas.LOCATIONS)
    everything = _rows(spark, SPECS + [("Alba", "2024-01-05 07:50:00Z", 5.0, date(2024, 1, 5), 0)])
    # The second wave carries a later Alba reading that must replace the first wave's winner.
    waves = [everything.filter("aqi <= 2"), everything.filter("aqi > 2")]
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    for i, wave in enumerate(waves):
        wave.write.parquet(str(tmp_path / "source" / f"wave-{i}"))
        query = refresh.start(spark, str(tmp_path / "source" / "*"), store, checkpoint,
                              max_files_per_trigger=1, compact_every=1)
        query.awaitTermination()
    got = Counter(map(tuple, refresh.clean_table(spark, store, registry).collect()))
    clean = clean_observations(everything, registry)
    assert got == Counter(map(tuple, clean.collect()))
    cities, times = star.dim_city(clean), star.dim_time(clean)
    rebuilt = (cities, times, star.fact_air_quality(clean, cities, times))
    for kept, new in zip(refresh.star_tables(spark, store, registry), rebuilt, strict=True):
        assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, new.collect()))


def _calls(spark, specs):
    """Recorded calls, made up for the test: (call_id, city, label, body)."""
    return spark.createDataFrame(
        [(cid, city, 1.0, 2.0, date(2024, 1, 5), label, None, None,
          datetime(2024, 1, 5, 8, tzinfo=UTC), 200, None, body) for cid, city, label, body in specs],
        schemas.RESPONSES,
    )


def test_streaming_landing_lands_a_call_recorded_twice_once(spark, tmp_path):
    from airstar.streaming import landing

    one = '{"list": [{"dt": 1704438000, "main": {"aqi": 2}}]}'
    two = '{"list": [{"dt": 1704441600, "main": {"aqi": 3}}, {"dt": 1704445200}]}'
    first = _calls(spark, [(1, "Alba", "07h", one), (2, "Brea", "07h", two)])
    second = _calls(spark, [(1, "Alba", "07h", one), (3, "Cora", "07h", "{broken")])
    manifest = spark.createDataFrame([], schemas.MANIFEST)
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    for i, wave in enumerate([first, second]):
        wave.write.parquet(str(tmp_path / "source" / f"wave-{i}"))
        landing.start(spark, str(tmp_path / "source" / "*"), manifest, store, checkpoint).awaitTermination()
    rows = landing.landed_rows(spark, store).collect()
    assert Counter((r.call_id, r.aqi) for r in rows) == Counter({(1, 2): 1, (2, 3): 1, (2, None): 1})


def test_a_replayed_batch_lands_once(spark, tmp_path):
    from airstar.streaming import landing

    batch = _calls(spark, [(1, "Alba", "07h", '{"list": [{"dt": 1704438000}]}')])
    manifest = spark.createDataFrame([], schemas.MANIFEST)
    for _ in range(2):
        landing.land_batch(batch, 0, manifest, str(tmp_path))
    assert landing.landed_rows(spark, str(tmp_path)).count() == 1
    assert [(r.city, r.n_rows) for r in landing.landed_manifest(spark, str(tmp_path)).collect()] == [("Alba", 1)]


def test_earlier_calls_of_a_batchs_run_dates(spark, tmp_path):
    from airstar.streaming import landing

    store, calls = str(tmp_path), f"{tmp_path}/{landing.CALLS_DIR}"
    assert landing.earlier_calls(spark, store, 3, [date(2024, 1, 5)]).count() == 0
    dated = spark.createDataFrame([(1, date(2024, 1, 5)), (2, date(2024, 1, 6))], "call_id bigint, run_date date")
    dated.write.parquet(f"{calls}/batch=0/attempt=a")
    dated.select("call_id").filter("call_id = 2").write.parquet(f"{calls}/batch=1/attempt=a")
    dated.write.parquet(f"{calls}/batch=3/attempt=a")
    found = lambda *dates: sorted(r.call_id for r in landing.earlier_calls(spark, store, 3, list(dates)).collect())
    assert found(date(2024, 1, 5)) == [1, 2]  # the second is stored without its date
    assert found() == [2]


def test_windows_show_open_hours_and_ignore_rows_beyond_the_bound(spark, tmp_path):
    from airstar.streaming import latest

    early = _rows(spark, [("Alba", "2024-01-05 07:10:00Z", 1.0, date(2024, 1, 5), 1),
                          ("Alba", "2024-01-05 07:40:00Z", 2.0, date(2024, 1, 5), 1)])
    later = _rows(spark, [("Alba", "2024-01-05 12:00:00Z", 3.0, date(2024, 1, 5), 2)])
    too_late = _rows(spark, [("Alba", "2024-01-05 07:59:00Z", 4.0, date(2024, 1, 5), 3),
                             ("Alba", "2024-01-05 15:00:00Z", 5.0, date(2024, 1, 5), 3)])
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    for i, wave in enumerate([early, later, too_late]):
        wave.write.parquet(str(tmp_path / "source" / f"wave-{i}"))
        latest.start(spark, str(tmp_path / "source" / "*"), sink, checkpoint,
                     lateness="2 hours").awaitTermination()
    registry = spark.createDataFrame([("Alba", "Northland", 1.0, 2.0)], schemas.LOCATIONS)
    windows = {(r.country, r.window_start.hour, r.aqi)
               for r in latest.current_windows(spark, sink, registry).collect()}
    # 07:00 closed when the 12:00 reading moved the watermark past 09:00; the 07:59 row came
    # after that and is ignored by design.
    assert windows == {("Northland", 7, 2), ("Northland", 12, 3), ("Northland", 15, 5)}
