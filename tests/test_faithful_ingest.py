"""Values that must arrive unchanged, or fail visibly, on the way into the lake (all input is made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from lakemart import session
from lakemart.operators.quality import QualityGateError, enforce
from lakemart.plans import bronze, reports
from lakemart.plans.silver import clean_export
from lakemart.sources import lake as L
from lakemart.sources.csv import read_csv, read_csv_text


def test_whole_numbers_written_as_decimals_stay(spark):
    values = [("o", "40.0", "10.50"), ("p", None, " 3 "), ("q", "9223372036854775807.000", "1.2000000000000000"), ("r", "-2e3", "+.5")]
    lines = spark.createDataFrame(values, "order_id string, order_item_id string, price string")
    rows = clean_export("order_lines", lines).orderBy("order_id").collect()
    assert [(r["order_item_id"], str(r["price"])) for r in rows] == [(40, "10.50"), (None, "3.00"), (2**63 - 1, "1.20"), (-2000, "0.50")]


@pytest.mark.parametrize("item,price", [("4x", "1"), ("4.5", "1"), ("4", "10.005"), ("40.0000000000004", "1"), ("1e-13", "1"), (".", "1"), ("9223372036854775808", "1")])
def test_numbers_that_would_change_fail(spark, item, price):
    lines = spark.createDataFrame([("o", item, price)], "order_id string, order_item_id string, price string")
    with pytest.raises(PySparkException, match="can't be read as"):
        clean_export("order_lines", lines).collect()


def test_digits_beyond_64_bits_stay_text(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,n,t\n12345678901234567890123,1,#NA\n7,2,-nan\n")
    rows = read_csv(spark, str(tmp_path / "codes.csv")).orderBy("n").collect()
    assert [(r["code"], r["n"], r["t"]) for r in rows] == [("12345678901234567890123", 1, "#NA"), ("7", 2, "-nan")]


def test_declared_types_never_blank_a_value(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,n\n1,2.0\n2,x\n")
    with pytest.raises(PySparkException, match="can't be read as"):
        read_csv(spark, str(tmp_path / "codes.csv"), schema={"n": "bigint"}).collect()


def test_stopped_landing_goes_on_with_its_own_stamp(spark, tmp_path, monkeypatch):
    source, lake, stamp = tmp_path / "source", str(tmp_path / "lake"), "20180101_000000"
    source.mkdir()
    for table in ("a", "b"):
        (source / f"{table}.csv").write_text("x\n1\n2\n")
    land = bronze.land_table

    def stop_at_b(df, lake, table, *rest):
        if table == "b":
            raise RuntimeError("stopped")
        return land(df, lake, table, *rest)

    monkeypatch.setattr(bronze, "land_table", stop_at_b)
    with pytest.raises(RuntimeError, match="stopped"):
        bronze.ingest_directory(spark, str(source), lake, stamp)
    monkeypatch.setattr(bronze, "land_table", land)
    for _ in range(2):
        assert bronze.ingest_directory(spark, str(source), lake, stamp) == {"a": 2, "b": 2}
    (source / "b.csv").write_text("x\n1\n2\n3\n")
    with pytest.raises(FileExistsError, match="other files"):
        bronze.ingest_directory(spark, str(source), lake, stamp)
    assert bronze.ingest_directory(spark, str(source), lake, "20180102_000000") == {"a": 2, "b": 3}


def test_single_line_tables_are_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "long.csv").write_text("x,y\n" + "".join(f"{i},text\n" for i in range(50_000)))
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")
    try:
        counts = bronze.ingest_directory(spark, str(tmp_path), str(tmp_path / "lake"), "20180101_000000", single_line={"long"})
        parts = list((tmp_path / "lake/bronze/long/snapshot=20180101_000000").glob("part-*.parquet"))
    finally:
        spark.conf.set(limit, before)
    assert counts == {"long": 50_000} and len(parts) > 3
    assert [r["x"] for r in L.read_latest_ordered(spark, str(tmp_path / "lake/bronze/long")).orderBy("_row_ord").collect()] == [
        str(i) for i in range(50_000)
    ]


@pytest.mark.parametrize("share", ["300", "2k", "40k"])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_files_with_line_breaks_in_fields_are_read_by_many_tasks(spark, tmp_path, share, newline):
    texts = ["plain", 'two\nlines', 'a ""quoted""\n\n,part', "", "é,\n" * 9]
    rows = [f'"{i}","{texts[i % 5]}",in"ch' for i in range(1500)]
    (tmp_path / "notes.csv").write_bytes("\n".join(["id,text,unit", *rows, ""]).replace("\n", newline).encode())
    limits = {"spark.sql.files.maxPartitionBytes": share, "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        df = read_csv_text(spark, str(tmp_path / "notes.csv"))
        tasks, found = df.rdd.getNumPartitions(), df.orderBy("_row_ord").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 1
    assert [tuple(r)[:3] for r in found] == [(str(i), texts[i % 5].replace('""', '"') or None, 'in"ch') for i in range(1500)]


def test_large_files_land_in_parts(spark, tmp_path):
    """A snapshot in one part would be cleaned, and sorted in memory, by one task."""
    (tmp_path / "notes.csv").write_text("id,text\n" + "".join(f'{i},"two\nlines"\n' for i in range(20_000)))
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "50k")
    try:
        counts = bronze.ingest_directory(spark, str(tmp_path), str(tmp_path / "lake"), "20180101_000000")
    finally:
        spark.conf.set(limit, before)
    parts = list((tmp_path / "lake/bronze/notes/snapshot=20180101_000000").glob("part-*.parquet"))
    assert counts == {"notes": 20_000} and len(parts) > 3


def test_bad_holiday_answers_leave_the_stored_year(spark, tmp_path):
    answers, lake = tmp_path / "answers", str(tmp_path / "lake")
    answers.mkdir()
    url = f"file://{answers}/{{param}}.json"

    def land(year, answer):
        (answers / f"{year}.json").write_text(json.dumps(answer))
        bronze.ingest_holidays(spark, url, [year], lake, "20180101_000000")
        return {r["year"]: r["row_count"] for r in bronze.holiday_year_counts(spark, lake).collect()}

    day = {"date": "2017-01-01", "name": "New year", "type": "national"}
    land(2016, [day])
    assert land(2017, [day, day]) == {2016: 1, 2017: 2}
    for bad in ({"message": "rate limited"}, [{"name": "no date"}]):
        with pytest.raises(PySparkException):
            land(2017, bad)
    assert {r["year"]: r["row_count"] for r in bronze.holiday_year_counts(spark, lake).collect()} == {2016: 1, 2017: 2}
    assert land(2017, []) == {2016: 1}


def test_long_answer_times_do_not_overflow(spark):
    times = [(1, dt.datetime(1, 1, 1), dt.datetime(9999, 1, 1))] * 40
    reviews = spark.createDataFrame(times, "review_score long, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    assert reports.review_response_hours(reviews).first()["avg_hours"] == pytest.approx(9998 * 365.2425 * 24, rel=1e-4)


def test_one_basket_has_no_frequent_set(spark):
    lines = spark.createDataFrame([("o", "a"), ("o", "b")], "order_id string, product_id string")
    products = spark.createDataFrame([("a", "x"), ("b", "y")], "product_id string, product_category_name string")
    assert reports.frequent_category_sets(lines, products).count() == 0


def test_gate_error_carries_the_whole_report():
    report = [("exists", "t", None, 0, True), ("unique", "t", "k", 2, False)]
    with pytest.raises(QualityGateError) as error:
        enforce(report)
    assert error.value.report == report and error.value.failed == report[1:]


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return self

        def get(self, key, default=None):
            return default

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext, conf = Context(), Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_root(Session())
