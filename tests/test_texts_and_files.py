"""Texts and files in unusual forms, made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from airstar.functions import parse_utc
from airstar.operators import ingest
from airstar.plans import publish
from airstar.schemas import CLEAN, RESPONSES
from airstar.sources import versions


def test_a_time_followed_by_a_line_break_fails(spark):
    with pytest.raises(Exception, match="unparseable reading time"):
        spark.createDataFrame([("2024-01-05 07:10:00\n",)], "t string").select(parse_utc("t")).collect()


def test_a_blank_stored_error_gets_a_description(spark):
    blank = {"call_id": 1, "city": "Alba", "http_status": 502, "error": " "}
    row = tuple(blank.get(f.name) for f in RESPONSES.fields)
    nullable = spark.createDataFrame([row], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESPONSES.fields))
    assert ingest.fetch_outcomes(nullable).first().error == "HTTP 502"


def test_export_keeps_texts_as_they_are(spark, tmp_path):
    when = datetime(2024, 1, 5, 7, tzinfo=timezone.utc)
    cities = ["", " padded ", "two\nlines", 'a "quoted", name']
    known = {"datetime": when}
    clean = spark.createDataFrame([tuple({**known, "city": c}.get(f.name) for f in CLEAN.fields) for c in cities], CLEAN)
    publish.write_clean_csv(clean, str(tmp_path / "export"))
    back = publish.read_clean_csv(spark, str(tmp_path / "export"))
    assert {r.city for r in back.collect()} == set(cities)
    assert back.where(F.col("country").isNull()).count() == 4


def test_the_pointer_is_replaced_whole(spark, tmp_path):
    root = str(tmp_path)
    for name in ("v-1", "v-2"):
        versions.publish(spark, root, f"{root}/{name}")
        assert versions.current(spark, root) == f"{root}/{name}"
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == [versions.POINTER]
