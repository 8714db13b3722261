"""Raw-table diagnostics against reference SQL."""

from __future__ import annotations

import pytest

from airstar.plans import diagnostics as D
from tests.sqlcheck import assert_same

CASES = [
    ("raw_repeated_rows", D.raw_repeated_rows, D.RAW_REPEATED_ROWS_SQL),
    ("ingest_lag_by_day", D.ingest_lag_by_day, D.INGEST_LAG_BY_DAY_SQL),
    ("late_arrivals", D.late_arrivals, D.LATE_ARRIVALS_SQL),
    ("label_hour_drift", D.label_hour_drift, D.LABEL_HOUR_DRIFT_SQL),
    ("out_of_range_readings", D.out_of_range_readings, D.OUT_OF_RANGE_READINGS_SQL),
    ("hour_conflicts", D.hour_conflicts, D.HOUR_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    n = assert_same(job(spark, tables_dir), sql, tables_dir)
    assert n > 0
