"""Upsert of late rows: actions against reference SQL; the merged table equals a full rebuild."""

from __future__ import annotations

import pytest

from airstar.operators import merge as M
from airstar.plans import upsert as U
from airstar.plans.warehouse import CLEAN_ROWS_SQL
from airstar.sources import tables
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_actions_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    n = assert_same(U.merge_late_rows(spark, tables_dir), U.MERGE_LATE_ROWS_SQL, tables_dir)
    assert n > 0


def test_merged_store_equals_full_rebuild_and_replay_is_harmless(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from airstar.functions import strip_ws
    from airstar.operators.clean import typed_raw

    typed = typed_raw(tables.raw_readings(spark, odd_dir)).withColumn("city", strip_ws("city"))
    cut = F.lit(U.DEFAULT_CUTOFF).cast("timestamp")
    store = str(tmp_path / "winners")
    M.write_store(M.winners(typed.filter(F.col("ingested_at") < cut)), store)
    batch = typed.filter(F.col("ingested_at") >= cut)
    M.merge_into_store(spark, store, batch, str(tmp_path / "plan1"))
    locations = tables.locations(spark, odd_dir)
    assert_same(M.clean_view(M.read_store(spark, store), locations), CLEAN_ROWS_SQL, odd_dir)
    again = M.merge_into_store(spark, store, batch, str(tmp_path / "plan2"))
    assert {r.action for r in again.collect()} == {"keep"}
    assert_same(M.clean_view(M.read_store(spark, store), locations), CLEAN_ROWS_SQL, odd_dir)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_id_changes_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(U.update_star(spark, tables_dir), U.UPDATE_STAR_SQL, tables_dir) > 0


def test_updates_equal_a_rebuild_and_leave_other_months_alone(spark, odd_dir, tmp_path):
    """Landing by landing, with a new city first in name order and a late hour before all others."""
    from datetime import datetime

    from pyspark.sql import functions as F

    from airstar.functions import strip_ws
    from airstar.operators import upkeep
    from airstar.operators.clean import typed_raw
    from airstar.plans.warehouse import DIM_CITY_SQL, DIM_TIME_SQL, FACT_AIR_QUALITY_SQL
    from airstar.sources import commits

    root, locations = str(tmp_path / "star"), tables.locations(spark, odd_dir)
    typed = typed_raw(tables.raw_readings(spark, odd_dir)).withColumn("city", strip_ws("city"))
    turn = F.pmod(F.hash("ingested_at"), F.lit(3))
    for k in range(3):
        upkeep.update(spark, root, typed.where(turn == k))
    assert upkeep.update(spark, root, typed.where(turn == 1)) == []
    for df, sql in zip(upkeep.read(spark, root, locations), [DIM_CITY_SQL, DIM_TIME_SQL, FACT_AIR_QUALITY_SQL], strict=True):
        assert_same(df, sql, odd_dir)

    before, size = commits.latest(spark, root)[1], upkeep.read(spark, root, locations)[2].count()
    # Made-up reading of a made-up city.
    late = typed.limit(1).select(
        F.lit("!first").alias("city"), F.lit(datetime(2023, 1, 5, 7)).alias("datetime"),
        *[c for c in typed.columns if c not in ("city", "datetime")])
    assert upkeep.update(spark, root, late) == ["2023-01"]
    after = commits.latest(spark, root)[1]
    assert {p for p in before if p.startswith("facts/")} < set(after)
    cities, times, fact = upkeep.read(spark, root, locations)
    first = fact.where("fact_id = 1").first()
    assert (first.city_id, first.time_id) == (1, 1) and cities.where("city_id = 1").first().city == "!first"
    assert sorted(r.fact_id for r in fact.select("fact_id").collect()) == list(range(1, size + 2))


def test_a_streamed_batch_is_ranked_once(spark, odd_dir, tmp_path, monkeypatch):
    """The store and the star share the winners of a batch, also when both exist already."""
    from pyspark.sql import functions as F

    from airstar.streaming import refresh

    ranked, rank = [], M.latest_per_hour
    monkeypatch.setattr(M, "latest_per_hour", lambda typed: ranked.append(1) or rank(typed))
    raw = tables.raw_readings(spark, odd_dir)
    for k in range(2):
        refresh.refresh_batch(raw.where(F.pmod(F.hash("ingested_at"), F.lit(2)) == k), k, str(tmp_path), with_star=True)
        assert len(ranked) == k + 1
    assert_same(refresh.clean_table(spark, str(tmp_path), tables.locations(spark, odd_dir)), CLEAN_ROWS_SQL, odd_dir)
