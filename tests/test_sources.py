"""The JSON web-service source over file URLs, and raw landing rules (answers made up for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from lakemart.plans import bronze
from lakemart.sources import lake as L
from lakemart.sources.rest import read_json_api
from lakemart.sources.tables import ROW_ORD


def _serve(folder, year, body):
    with open(os.path.join(folder, f"h_{year}.json"), "w", encoding="utf-8") as f:
        f.write(body)


def test_json_api_reads_each_parameter(spark):
    d = tempfile.mkdtemp(prefix="api-")
    _serve(d, 2017, json.dumps([{"date": "2017-01-01", "name": "New Year", "type": "national", "extra": 1}]))
    _serve(d, 2018, json.dumps([{"date": "2018-01-01", "name": "New Year", "type": "national"},
                                {"date": "2018-04-21", "name": "Spring", "type": "optional"}]))
    df = read_json_api(spark, f"file://{d}/h_{{param}}.json", ["2017", "2018"], bronze.HOLIDAY_RECORD_SCHEMA)
    got = sorted((r["param"], r["date"], r["name"]) for r in df.collect())
    assert got == [("2017", "2017-01-01", "New Year"), ("2018", "2018-01-01", "New Year"), ("2018", "2018-04-21", "Spring")]


def test_json_api_fails_on_missing_or_unreadable_answer(spark):
    d = tempfile.mkdtemp(prefix="api-")
    with pytest.raises(Exception):
        read_json_api(spark, f"file://{d}/h_{{param}}.json", ["1999"], bronze.HOLIDAY_RECORD_SCHEMA).collect()
    _serve(d, 2000, "{not json")
    with pytest.raises(Exception):
        read_json_api(spark, f"file://{d}/h_{{param}}.json", ["2000"], bronze.HOLIDAY_RECORD_SCHEMA).collect()


def test_holiday_years_replaced_independently(spark):
    d = tempfile.mkdtemp(prefix="api-")
    lake = tempfile.mkdtemp(prefix="lake-")
    for y in (2016, 2017):
        _serve(d, y, json.dumps([{"date": f"{y}-01-01", "name": "A", "type": "national"}] * (y - 2014)))
    url = f"file://{d}/h_{{param}}.json"
    bronze.ingest_holidays(spark, url, [2016, 2017], lake, "20180101_000000")
    _serve(d, 2017, json.dumps([{"date": "2017-05-01", "name": "B", "type": "national"}]))
    bronze.ingest_holidays(spark, url, [2017], lake, "20180102_000000")
    got = {r["year"]: r["row_count"] for r in bronze.holiday_year_counts(spark, lake).collect()}
    assert got == {2016: 2, 2017: 1}


def test_ingest_needs_a_csv(spark):
    with pytest.raises(FileNotFoundError):
        bronze.ingest_directory(spark, tempfile.mkdtemp(prefix="empty-"), tempfile.mkdtemp(prefix="lake-"), "20180101_000000")


def test_snapshot_rows_keep_their_order_by_file_name(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    bronze.land_table(spark.range(0, 40, 1, 4), lake, "numbers", "20180101_000000", "numbers.csv")
    rows = L.read_latest_ordered(spark, bronze.bronze_dir(lake, "numbers")).orderBy(ROW_ORD).collect()
    assert [r["id"] for r in rows] == list(range(40))
    files = {r[ROW_ORD]["file"] for r in rows}
    assert len(files) == 4 and all(f.startswith("part-") for f in files)
