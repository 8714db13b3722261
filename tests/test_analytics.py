"""Dashboard and report jobs against reference SQL, and approximate ones against exact answers."""

from __future__ import annotations

import math

import pytest

from airstar.plans import analytics as J
from airstar.plans import checks as C
from tests.sqlcheck import assert_same, run_sql

CASES = [
    ("daily_city_means", J.daily_city_means, J.DAILY_CITY_MEANS_SQL),
    ("monthly_city_stats", J.monthly_city_stats, J.MONTHLY_CITY_STATS_SQL),
    ("hourly_profile", J.hourly_profile, J.HOURLY_PROFILE_SQL),
    ("weekday_weekend", J.weekday_weekend, J.WEEKDAY_WEEKEND_SQL),
    ("aqi_distribution", J.aqi_distribution, J.AQI_DISTRIBUTION_SQL),
    ("city_ranking_pm25", J.city_ranking_pm25, J.CITY_RANKING_PM25_SQL),
    ("worst_hours_topk", J.worst_hours_topk, J.WORST_HOURS_TOPK_SQL),
    ("missing_hours_per_city", J.missing_hours_per_city, J.MISSING_HOURS_PER_CITY_SQL),
    ("coverage_by_day", J.coverage_by_day, J.COVERAGE_BY_DAY_SQL),
    ("gap_runs", J.gap_runs, J.GAP_RUNS_SQL),
    ("rolling_24h_mean", J.rolling_24h_mean, J.ROLLING_24H_MEAN_SQL),
    ("daily_change", J.daily_change, J.DAILY_CHANGE_SQL),
    ("country_daily_means", J.country_daily_means, J.COUNTRY_DAILY_MEANS_SQL),
    ("threshold_exceedances", J.threshold_exceedances, J.THRESHOLD_EXCEEDANCES_SQL),
    ("city_latest_reading", J.city_latest_reading, J.CITY_LATEST_READING_SQL),
    ("registry_unobserved", J.registry_unobserved, J.REGISTRY_UNOBSERVED_SQL),
    ("daily_worst_city", J.daily_worst_city, J.DAILY_WORST_CITY_SQL),
    ("pollutant_peaks", J.pollutant_peaks, J.POLLUTANT_PEAKS_SQL),
    ("conform_types", C.conform_types, C.CONFORM_TYPES_SQL),
    ("check_not_null", C.check_not_null, C.CHECK_NOT_NULL_SQL),
    ("check_unique", C.check_unique, C.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", C.check_foreign_keys, C.CHECK_FOREIGN_KEYS_SQL),
    ("star_integrity", C.star_integrity, C.STAR_INTEGRITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_quantiles_hold_the_rank_window(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.city: r for r in J.approx_pm25_quantiles(spark, tables_dir).collect()}
    values = run_sql(
        f"WITH clean AS ({J.CLEAN_ROWS_SQL}) SELECT city, list_sort(list(pm2_5)) AS v "
        "FROM clean WHERE pm2_5 IS NOT NULL GROUP BY city",
        tables_dir,
    )
    assert set(got) == set(values.city)
    for city, v in zip(values.city, values.v):
        v = list(v)
        n = len(v)
        row = got[city]
        assert row.n_values == n
        for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            r = max(1, math.ceil(q * n))
            lo, hi = r - 0.01 * n, r + 0.01 * n
            positions = [i + 1 for i, x in enumerate(v) if x == value]
            assert positions, (city, q, value)
            assert any(lo <= p <= hi for p in positions) or r in positions, (city, q, value, r)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_distinct_city_hours_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = run_sql(J.EXACT_DISTINCT_CITY_HOURS_SQL, tables_dir)
    want = {c: (h, n) for c, h, n in exact.itertuples(index=False, name=None)}
    want = {(None if isinstance(k, float) else k): v for k, v in want.items()}
    got = {r.country: (r.n_city_hours, r.n_rows) for r in J.approx_distinct_city_hours(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for country, (est, n_rows) in got.items():
        true_h, true_n = want[country]
        assert n_rows == true_n
        assert abs(est - true_h) <= 0.05 * true_h, (country, est, true_h)


def test_sample_is_reproducible_and_within_bounds(spark, sf_mid):
    from collections import Counter

    a = J.sample_readings(spark, sf_mid, 0.2, 7).collect()
    b = J.sample_readings(spark, sf_mid, 0.2, 7).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    everything = Counter(map(tuple, spark.read.parquet(f"{sf_mid}/aq_readings_raw.parquet").collect()))
    n = sum(everything.values())
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    for row, k in Counter(map(tuple, a)).items():
        assert everything[row] >= k


def test_sample_does_not_depend_on_where_the_table_lies(spark, sf_small, tmp_path):
    import shutil

    samples = []
    for place in ("one", "another/place"):
        (tmp_path / place).mkdir(parents=True)
        shutil.copy(f"{sf_small}/aq_readings_raw.parquet", tmp_path / place)
        samples.append(sorted(map(repr, J.sample_readings(spark, str(tmp_path / place), 0.2, 7).collect())))
    assert samples[0] == samples[1] != []
