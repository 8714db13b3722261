"""Ordered export, catalog tables and the gated database load."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from airstar.plans import publish as P
from airstar.schemas import CONCENTRATIONS
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_export_round_trip_in_chronological_order(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(P.export_clean_ordered(spark, tables_dir), P.EXPORT_CLEAN_ORDERED_SQL, tables_dir)


def test_export_files_hold_rows_in_order(spark, sf_small, tmp_path):
    import csv
    from datetime import datetime

    from airstar.plans.warehouse import clean_rows

    from pathlib import Path

    path = str(tmp_path / "export")
    version = P.write_clean_csv(clean_rows(spark, sf_small), path)
    parts = sorted(p for p in Path(version).iterdir() if p.name.startswith("part-"))
    keys = []
    for part in parts:
        with part.open(encoding="utf-8", newline="") as f:
            rows = list(csv.reader(f))
        assert rows[0][:5] == ["city", "country", "lat", "lon", "datetime"]
        for r in rows[1:]:
            when = datetime.fromisoformat(r[4].replace("Z", "+00:00")) if r[4] else None
            keys.append((when is None, when.timestamp() if when else 0.0, r[0].encode()))
    assert len(keys) == clean_rows(spark, sf_small).count()
    assert keys == sorted(keys)


@pytest.mark.parametrize("which", ["sf_mid"])
def test_published_tables_join_back(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(P.publish_star_tables(spark, tables_dir, database="airstar_test"),
                P.PUBLISH_STAR_TABLES_SQL, tables_dir)
    tables = {t.name for t in spark.catalog.listTables("airstar_test")}
    assert {"dim_city", "dim_time", "fact_air_quality"} <= tables
    parts = spark.sql("SHOW PARTITIONS airstar_test.fact_air_quality_versions").collect()
    assert len(parts) > 1
    # Publishing again replaces the catalog entries with the new version.
    again = P.publish_star_tables(spark, tables_dir, database="airstar_test")
    assert again.count() == spark.table("airstar_test.fact_air_quality").count()


def test_catalog_readers_never_join_two_builds(spark, sf_small, tmp_path, monkeypatch):
    """While a second star is written, and when it fails at the last step, the first stays whole."""
    from airstar.plans import warehouse as W

    clean = W.clean_rows(spark, sf_small).where("datetime IS NOT NULL")
    first = W.build_star_tables(spark, clean.where("city > 'M'"), str(tmp_path / "star"))
    second = W.build_star_tables(spark, clean, str(tmp_path / "star"))
    P.save_star_tables(*first, "airstar_steps", str(tmp_path))
    read = lambda: sorted(map(tuple, P.published_join(spark, "airstar_steps").collect()))
    before, seen = read(), []
    append = P._append_table

    def append_and_read(session, writer, table, path):
        seen.append(read())
        if table.endswith("star_versions") and len(seen) == 4:
            raise RuntimeError("stopped before the last step")
        append(session, writer, table, path)

    monkeypatch.setattr(P, "_append_table", append_and_read)
    with pytest.raises(RuntimeError):
        P.save_star_tables(*second, "airstar_steps", str(tmp_path))
    assert seen == [before] * 4 and read() == before
    P.save_star_tables(*second, "airstar_steps", str(tmp_path))
    assert len(read()) == clean.count() > len(before)
    files = spark.table("airstar_steps.fact_air_quality_versions").inputFiles()
    buckets = {f.rsplit("/", 1)[0] + f.rsplit("_", 1)[1] for f in files}
    assert len(files) == len(buckets)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_star_versions_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(P.versioned_star(spark, tables_dir), P.VERSIONED_STAR_SQL, tables_dir) > 1


def test_unfinished_versions_expire_but_are_never_read(spark, tmp_path):
    from datetime import datetime, timezone

    from airstar.sources import versions

    root, at = str(tmp_path), [datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2, 3)]
    paths = [versions.new_version(root, t) for t in at]
    for path in paths:
        spark.range(3).write.parquet(path)
    assert versions.published(spark, root) == [] and versions.current(spark, root) is None
    versions.publish(spark, root, paths[0])
    versions.publish(spark, root, paths[2])
    assert versions.published(spark, root) == [(paths[0], at[0]), (paths[2], at[2])]
    assert versions.expired(spark, root, at[1]) == paths[:1]
    assert versions.expired(spark, root, datetime(2025, 1, 1, tzinfo=timezone.utc)) == paths[:2]
    assert spark.read.parquet(paths[0]).count() == 3


def test_load_is_skipped_without_settings(spark, sf_small):
    row = P.load_star_database(spark, sf_small).first()
    assert row.status == "skipped"
    assert row.n_fact > 0 and row.n_dim_city > 0 and row.n_dim_time > 0


def test_load_is_refused_when_checks_fail(spark, odd_dir):
    from airstar.sources.jdbc import JdbcSettings

    # Made-up connection settings: the checks fail first, so no connection is ever opened.
    row = P.load_star_database(spark, odd_dir, JdbcSettings(url="jdbc:none://nowhere/db")).first()
    assert row.status == "refused"
    assert row.n_violations > 0


def test_load_failure_is_returned(spark, tmp_path):
    from datetime import datetime

    from airstar.sources.jdbc import JdbcSettings

    cities = spark.createDataFrame([(1, "Alba", "Northland", 10.5, 20.25)],
                                   "city_id int, city string, country string, latitude double, longitude double")
    times = spark.createDataFrame(
        [(1, datetime(2024, 1, 5, 23), datetime(2024, 1, 5).date(), 23, 4, "Vendredi", False, 5, 1, 2024)],
        "time_id int, full_datetime timestamp, date date, hour int, day_of_week int, day_name string, "
        "is_weekend boolean, day int, month int, year int")
    fact = spark.createDataFrame(
        [(1, 1, 1, datetime(2024, 1, 5, 23, 55), 2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "fact_id bigint, city_id int, time_id int, observed_at timestamp, aqi int, co double, no double, "
        "no2 double, o3 double, so2 double, pm2_5 double, pm10 double, nh3 double")
    # Made-up URL with no driver behind it: the load must report failure, not raise.
    row = P.load_star(cities, times, fact, JdbcSettings(url="jdbc:none://nowhere/db")).first()
    assert (row.status, row.n_violations) == ("failed", 0)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_skipped_load_reports_counts_and_violations(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(P.load_star_database(spark, tables_dir), P.LOAD_STAR_DATABASE_SQL, tables_dir)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(P.export_star_csv, P.EXPORT_STAR_CSV_SQL),
                                     (P.loadable_star, P.LOADABLE_STAR_SQL)], ids=["csv", "loadable"])
def test_star_outputs_match_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) > 0


def test_texts_survive_the_star_csv(spark, tmp_path):
    from airstar import schemas
    from airstar.plans.warehouse import build_star_tables
    from airstar.sources.warehouse import STAR_TABLES

    # Made-up city names that CSV could mangle.
    names = ["", "NA", " Alba ", 'Say "hi", all', "two\nlines", "É\u0301", "back\\slash", "\\N"]
    clean = spark.createDataFrame(
        [(n, None, None, 1.5, None, 1, *[0.1] * 8) for n in names], schemas.CLEAN)
    star = build_star_tables(spark, clean, str(tmp_path / "star"))
    path = P.write_star_csv(*star, str(tmp_path / "csv"))
    back = P._read_csv(spark, f"{path}/dim_city", STAR_TABLES["dim_city"])
    assert sorted(r.city for r in back.collect()) == sorted(names)
    assert {r.country for r in back.collect()} == {None}


def test_refused_readings_name_the_rules_they_break(spark):
    from datetime import datetime

    from airstar import schemas
    from airstar.operators.quality import load_refusals

    when = datetime(2024, 1, 5, 7)
    clean = spark.createDataFrame([
        ("Alba", "Northland", 1.0, 2.0, when, 2, *[None] * 8),
        ("Brea", None, None, None, when, 2, *[1.0] * 8),
        ("Cora", "Westland", 1.0, 2.0, None, 40000, float("nan"), 9999999.9996, -5.0, *[1.0] * 5),
    ], schemas.CLEAN)
    assert {r.city: r.refused_by for r in load_refusals(clean).collect()} == {
        "Alba": [], "Brea": ["country_missing", "lat_missing", "lon_missing"],
        "Cora": ["datetime_missing", "aqi_type", "co_type", "no_type"]}


def test_readers_keep_one_star_until_the_next_is_complete(spark, sf_small, tmp_path, monkeypatch):
    from airstar.plans import warehouse as W

    root = str(tmp_path / "star")
    clean = W.clean_rows(spark, sf_small)
    W.build_star_tables(spark, clean.filter("city > 'M'"), root)
    before = [df.count() for df in W.store.read_star(spark, root)]
    seen = []
    write = W.store.write_star_table

    def write_and_read(df, version, name):
        write(df, version, name)
        seen.append([t.count() for t in W.store.read_star(spark, root)])

    monkeypatch.setattr(W.store, "write_star_table", write_and_read)
    after = [df.count() for df in W.build_star_tables(spark, clean, root)]
    assert seen == [before] * 3
    assert [df.count() for df in W.store.read_star(spark, root)] == after != before


class _Recorder:
    """Stands in for a JDBC connection to an empty database and records its statements."""

    def __init__(self):
        self.sent = []

    def __getattr__(self, name):
        return lambda *args: self

    def next(self):
        return False

    def executeUpdate(self, sql):
        self.sent.append(" ".join(sql.split()))

    def commit(self):
        self.sent.append("COMMIT")


def test_target_is_created_with_indexes_then_replaced_fact_first():
    from airstar.sources import jdbc

    conn = _Recorder()
    jdbc.prepare_staging(conn)
    made = [s.split(" (")[0] for s in conn.sent]
    assert made == [
        "CREATE TABLE dim_city", "CREATE TABLE dim_city_next",
        "CREATE TABLE dim_time", "CREATE INDEX idx_time_date ON dim_time", "CREATE TABLE dim_time_next",
        "CREATE TABLE fact_air_quality", "CREATE INDEX idx_fact_city ON fact_air_quality",
        "CREATE INDEX idx_fact_time ON fact_air_quality", "CREATE TABLE fact_air_quality_next", "COMMIT"]
    assert "observed_at TIMESTAMP WITH TIME ZONE NOT NULL" in conn.sent[5]
    assert "REFERENCES" in conn.sent[5] and "REFERENCES" not in conn.sent[8]

    conn = _Recorder()
    jdbc.swap_in(conn)
    assert [" ".join(s.split()[:3]) for s in conn.sent] == [
        "DELETE FROM fact_air_quality", "DELETE FROM dim_time", "DELETE FROM dim_city",
        "INSERT INTO dim_city", "DELETE FROM dim_city_next", "INSERT INTO dim_time", "DELETE FROM dim_time_next",
        "INSERT INTO fact_air_quality", "DELETE FROM fact_air_quality_next", "COMMIT"]
    assert conn.sent[3].endswith("SELECT city_id, city, country, latitude, longitude FROM dim_city_next")


def test_a_failed_append_leaves_the_live_tables_alone(spark, sf_small, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from airstar.plans import warehouse as W
    from airstar.sources import jdbc

    clean = W.clean_rows(spark, sf_small).where("country IS NOT NULL AND datetime IS NOT NULL AND length(city) <= 100")
    clean = clean.select(*[F.lit(1.0).alias(c) if t == "double" else F.col(c) for c, t in clean.dtypes])
    star = W.build_star_tables(spark, clean, str(tmp_path / "star"))
    conn = _Recorder()
    monkeypatch.setattr(jdbc, "connect", lambda *args: conn)
    # Made-up URL with no driver behind it: every append fails.
    settings = jdbc.JdbcSettings(url="jdbc:none://nowhere/db")
    assert P.load_star(*star, settings).first().status == "failed"
    live = ("dim_city", "dim_time", "fact_air_quality")
    assert conn.sent and not [s for s in conn.sent if s.startswith("DELETE") and s.endswith(live)]
    monkeypatch.setattr(jdbc, "append_tables", lambda *args: None)
    assert P.load_star(*star, settings).first().status == "loaded"
    assert [s for s in conn.sent if s.endswith(live)][:1] == ["DELETE FROM fact_air_quality"]


def test_builds_start_from_the_winners_of_what_landed(spark):
    """Each build's clean rows equal those of all raw rows landed before it."""
    from airstar.operators import clean

    utc = lambda month, day: datetime(2024, month, day, tzinfo=timezone.utc)
    landed = [utc(1, 5), utc(1, 20), utc(2, 3), utc(2, 9), utc(3, 1), None]
    rows = [(city, f"2024-01-0{1 + k % 2} 10:{(k * 17 + len(city)) % 60:02d}:00", float(k), at)
            for city in ("Rome ", "Rome", "Oslo") for k, at in enumerate(landed)]
    raw = spark.createDataFrame(rows, "city string, datetime string, aqi double, ingested_at timestamp")
    raw = raw.select("*", *(F.lit(1.0).alias(c) for c in ("lat", "lon", *CONCENTRATIONS)),
                     F.lit(None).cast("date").alias("run_date"), F.lit("x").alias("label"))
    places = spark.createDataFrame([("Rome", "IT", 1.0, 2.0)], "city string, country string, lat double, lon double")
    times = [utc(2, 1), utc(3, 1)]
    known = P.landed_by_build(raw, times)
    assert known.groupBy("city", F.date_trunc("hour", "datetime"), "build").count().where("count > 1").isEmpty()
    for nth, at in enumerate(times):
        want = clean.clean_observations(raw.where(F.col("ingested_at") < F.lit(at)), places)
        got = clean.clean_from_typed(known.where(F.col("build") <= nth), places)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
