"""Collection jobs against reference SQL, plus the properties of landing and classification."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from airstar import schemas
from airstar.plans import ingest as G
from airstar.sources import commits, landing
from airstar.sources.warehouse import read_clean
from tests.sqlcheck import assert_same, run_sql

CASES = [
    ("fetch_outcomes", G.fetch_outcomes, G.FETCH_OUTCOMES_SQL),
    ("flatten_payload", G.flatten_payload, G.FLATTEN_PAYLOAD_SQL),
    ("call_errors_by_city", G.call_errors_by_city, G.CALL_ERRORS_BY_CITY_SQL),
    ("poll_plan", G.poll_plan, G.POLL_PLAN_SQL),
    ("month_chunks", G.month_chunks, G.MONTH_CHUNKS_SQL),
    ("backfill_plan", G.backfill_plan, G.BACKFILL_PLAN_SQL),
    ("skip_landed", G.skip_landed, G.SKIP_LANDED_SQL),
    ("manifest_gaps", G.manifest_gaps, G.MANIFEST_GAPS_SQL),
    ("land_responses", G.land_responses, G.LAND_RESPONSES_SQL),
    ("collect_current", G.collect_current, G.COLLECT_CURRENT_SQL),
    ("backfill_history", G.backfill_history, G.BACKFILL_HISTORY_SQL),
    ("full_refresh", G.full_refresh, G.FULL_REFRESH_SQL),
    ("scheduled_rounds", G.scheduled_rounds, G.SCHEDULED_ROUNDS_SQL),
    ("repair_gaps", G.repair_gaps, G.REPAIR_GAPS_SQL),
    ("backfill_coverage", G.backfill_coverage, G.BACKFILL_COVERAGE_SQL),
    ("live_history_agreement", G.live_history_agreement, G.LIVE_HISTORY_AGREEMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_error_text_is_present_and_keeps_no_key(spark, odd_dir):
    outcomes = G.fetch_outcomes(spark, odd_dir).collect()
    keys = run_sql(
        "SELECT DISTINCT regexp_extract(error, '[?&]key=([^&\\s]+)', 1) AS k FROM aq_responses "
        "WHERE error IS NOT NULL", odd_dir,
    ).k
    secrets = {k for k in keys if k}
    assert secrets
    for row in outcomes:
        if row.status == "ok":
            assert row.error is None
        else:
            assert row.error
            assert not any(s in row.error for s in secrets)


def test_a_second_run_on_the_same_store_lands_nothing(spark, sf_small, tmp_path):
    store = str(tmp_path / "store")
    assert G.land_responses(spark, sf_small, store).count() > 0
    assert G.land_responses(spark, sf_small, store).count() == 0
    # Only items whose every call failed are open for another try.
    assert {r.status for r in G.scheduled_rounds(spark, sf_small, store).collect()} == {"skipped", "error"}


def test_rounds_try_failures_again_and_land_each_item_once(spark, sf_small, tmp_path):
    store = str(tmp_path / "store")
    first = {(r.run_date, r.city, r.label): r for r in G.scheduled_rounds(spark, sf_small, store).collect()}
    landed = landing.read_manifest(spark, store)
    n_ok = sum(r.status == "ok" for r in first.values())
    assert landed.count() == landed.select("run_date", "city", "label").distinct().count() == n_ok
    second = G.scheduled_rounds(spark, sf_small, store).collect()
    for r in second:
        before = first[(r.run_date, r.city, r.label)].status
        assert r.status == ("error" if before == "error" else "skipped")
    assert landing.read_manifest(spark, store).count() == n_ok


def test_repaired_hours_stay_repaired(spark, sf_small, tmp_path):
    store = str(tmp_path / "store")
    first = G.repair_gaps(spark, sf_small, store)
    filled = first.filter("status = 'filled'").count()
    assert filled > 0
    repaired = read_clean(spark, f"{store}/clean")
    rebuilt = G.rebuild_clean(spark, sf_small, store)
    assert repaired.exceptAll(rebuilt).count() == rebuilt.exceptAll(repaired).count() == 0
    again = G.repair_gaps(spark, sf_small, store)
    assert again.filter("status = 'filled'").count() == 0
    assert again.count() == first.count() - filled


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_overlapping_runs_land_each_item_once(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(G.overlapping_runs(spark, tables_dir), G.OVERLAPPING_RUNS_SQL, tables_dir)


def _call(call_id: int, city: str, day: date, body: str | None) -> tuple:
    """A made-up recorded call of hour 07h."""
    at = datetime(day.year, day.month, day.day, 7, tzinfo=timezone.utc)
    return call_id, city, 1.0, 2.0, day, "07h", None, None, at, 200 if body else 502, None, body


def test_interleaved_runs_share_the_items_between_them(spark, tmp_path):
    """Each run has an item of its own and one in common; a third left its batch uncommitted."""
    body = '{"list":[{"main":{"aqi":2},"components":{"co":1.5},"dt":1706770800}]}'
    store, day = str(tmp_path / "store"), date(2024, 2, 1)
    calls = [
        spark.createDataFrame([_call(k, city, day, body) for k, city in enumerate(cities, start)], schemas.RESPONSES)
        for start, cities in [(1, ["Alba", "Brin"]), (11, ["brin", "Cors"])]
    ]
    none = spark.createDataFrame([], schemas.MANIFEST)
    seen = landing.snapshot(spark, store)
    landed = lambda: sorted(r.city for r in landing.read_manifest(spark, store).collect())
    G.land_pending(spark, calls[0], none, seen)
    landing.stage(landing.read_landed_rows(spark, store), f"{store}/{landing.RAW_DIR}/batch=stopped")
    G.land_pending(spark, calls[1], none, seen)
    assert landed() == ["Alba", "Brin", "Cors"]
    rows = landing.read_landed_rows(spark, store)
    assert sorted((r.city, r.co) for r in rows.collect()) == [("Alba", 1.5), ("Brin", 1.5), ("Cors", 1.5)]

    before = rows.collect()
    late = landing.snapshot(spark, store)
    assert landing.compact(spark, store) and len(landing.snapshot(spark, store).batches) == 1
    assert sorted(landing.read_landed_rows(spark, store).collect()) == sorted(before)
    assert landed() == ["Alba", "Brin", "Cors"]
    # A run that began before the merge may land a forced item again, and only what it brings.
    G.land_pending(spark, calls[0].where("city = 'Alba'"), none, late)
    assert landed() == ["Alba", "Alba", "Brin", "Cors"]


def test_commits_and_merges_do_not_undo_each_other(spark, tmp_path):
    store = str(tmp_path)
    assert commits.append(spark, store, 1, ["a"]) and not commits.append(spark, store, 1, ["b"])
    assert commits.latest(spark, store) == (1, ["a"])


def test_a_run_reads_the_manifest_of_its_own_dates(spark, tmp_path):
    store = str(tmp_path / "store")
    entry = lambda day: (day, "Alba", "07h", 0, None, None, datetime(2024, 3, 1))
    days = [date(2024, 2, d) for d in range(1, 5)]
    entries = spark.createDataFrame([entry(d) for d in days], schemas.MANIFEST)
    landing.commit(spark, landing.snapshot(spark, store), spark.createDataFrame([], schemas.LANDED_ROWS), entries)
    read = landing.read_manifest(spark, store, days[:1])
    assert read.count() == 1
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [run_date" in plan or "PartitionFilters: [isnotnull(run_date" in plan
