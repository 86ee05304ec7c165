"""Semantics the engine must preserve, each on small hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import ORDERS, ORDERS_SCHEMA, golden, ordered
from lakemart.functions.numeric import cents_quotient, rounded_quotient
from lakemart.functions.text import normalize_name
from lakemart.operators.clean import dedup_by_key, normalize_columns
from lakemart.operators.quality import TableChecks, enforce, QualityGateError, table_check_rows
from lakemart.operators.ranking import ntile_by
from lakemart.plans import star
from lakemart.plans.silver import clean_export
from lakemart.sources import lake as L
from lakemart.sources.csv import read_csv, read_csv_text


def test_header_normalisation_and_collision(spark):
    assert normalize_name(" Order-Item  ID ") == "order_item__id"
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a-b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_repeats_dropped_before_trimming(spark):
    raw = ordered(spark, [("a", "x"), ("a", "x"), ("a ", "x")], "order_id string, v string")
    cleaned = clean_export("order_headers", raw)
    assert cleaned.count() == 2
    rows = table_check_rows(cleaned, TableChecks("t", unique_key="order_id"))
    assert [r for r in rows if r[0] == "unique"] == [("unique", "t", "order_id", 1, False)]


def test_unicode_whitespace_trimmed_blank_kept(spark):
    raw = ordered(spark, [("\t x\n ",), ("   ",), (" Y\u3000",), (None,)], "s string")
    got = [r["s"] for r in clean_export("any", raw).orderBy("_row_ord").collect()]
    assert got == ["x", "", "Y", None]


def test_timestamps_strict(spark):
    vals = ["2018-02-28 10:00:00", "2018-02-28", "junk", "2018-02-30 00:00:00", "0000-00-00 00:00:00",
            "", "N/A", " 2018-01-01 00:00:00", "2018-01-01 00:00:00\n", "2018-01-01T00:00:00", None]
    raw = ordered(spark, [(v,) for v in vals], "order_purchase_timestamp string")
    got = [r[0] for r in clean_export("order_headers", raw, dedup=False).orderBy("_row_ord").collect()]
    assert got[:2] == [dt.datetime(2018, 2, 28, 10), dt.datetime(2018, 2, 28)]
    assert all(v is None for v in got[2:])


def test_csv_fidelity(spark):
    d = tempfile.mkdtemp(prefix="lakemart-csv-")
    path = os.path.join(d, "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffid,text,n\n")
        f.write('1,"a, b\nc ""q""",7\n')
        f.write("2,NA,\n")
        f.write('3," padded ",05\n')
        f.write("4\n")
    rows = read_csv_text(spark, path).orderBy("_row_ord").collect()
    assert [r["id"] for r in rows] == ["1", "2", "3", "4"]
    assert rows[0]["text"] == 'a, b\nc "q"'
    assert rows[1]["text"] is None and rows[1]["n"] is None
    assert rows[2]["text"] == " padded "
    assert rows[3]["text"] is None
    typed = read_csv(spark, path)
    types = dict(typed.dtypes)
    assert types["n"] == "bigint" and types["text"] == "string"
    kept = read_csv(spark, path, schema={"n": "string"}).orderBy("_row_ord").collect()
    assert kept[2]["n"] == "05"


def test_lookup_matches_null_and_fans_out(spark):
    products = ordered(spark, [("p1", "a"), ("p2", None), ("p3", "z")], "product_id string, product_category_name string")
    tr = spark.createDataFrame([("a", "A1"), ("a", "A2"), (None, "none")], "product_category_name string, product_category_name_english string")
    got = sorted((r[0], r[-1]) for r in star.dim_product(products, tr).collect())
    assert got == [("p1", "A1"), ("p1", "A2"), ("p2", "none"), ("p3", None)]
    no_tr = star.dim_product(products, None)
    assert {r["product_category_name_english"] for r in no_tr.collect()} == {None}


def test_unique_counts_surplus_with_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k int")
    rows = table_check_rows(df, TableChecks("t", unique_key="k"))
    assert ("unique", "t", "k", 2, False) in rows
    one_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert ("unique", "t", "k", 0, True) in table_check_rows(one_null, TableChecks("t", unique_key="k"))


def test_non_negative_and_gate(spark):
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0"),), (None,)], "payment_value decimal(18,2)")
    rows = table_check_rows(df, TableChecks("order_payments", non_negative=("payment_value",)))
    assert ("non_negative", "order_payments", "payment_value", 1, False) in rows
    with pytest.raises(QualityGateError):
        enforce(rows)
    missing = table_check_rows(None, TableChecks("x"))
    assert missing[0] == ("exists", "x", None, 1, False)


def test_exact_half_cent_rounding(spark):
    df = spark.createDataFrame([(201, 2), (-201, 2), (1005, 1000), (1, 0), (None, 3)], "n long, q long")
    got = [tuple(r) for r in df.select(cents_quotient("n", "q"), rounded_quotient("n", "q")).collect()]
    assert got == [(1.01, 100.5), (-1.01, -100.5), (0.01, 1.01), (None, None), (None, None)]


def test_first_row_per_key_follows_file_order(spark):
    raw = ordered(spark, [("k", 3), ("k", 1), ("j", 2)], "key string, v int")
    got = sorted((r["key"], r["v"]) for r in dedup_by_key(raw, ["key"]).collect())
    assert got == [("j", 2), ("k", 3)]


def test_snapshots_need_success_marker(spark):
    root = tempfile.mkdtemp(prefix="lakemart-snap-")
    t = os.path.join(root, "t")
    L.write_snapshot(spark.createDataFrame([(1,)], "x int"), t, "20180101_000000")
    L.write_snapshot(spark.createDataFrame([(2,), (3,)], "x int"), t, "20180102_000000")
    with pytest.raises(FileExistsError):
        L.write_snapshot(spark.createDataFrame([(9,)], "x int"), t, "20180102_000000")
    assert L.read_latest(spark, t).count() == 2
    os.remove(os.path.join(t, "snapshot=20180102_000000", "_SUCCESS"))
    assert [r[0] for r in L.read_latest(spark, t).collect()] == [1]
    L.write_snapshot(spark.createDataFrame([], "x int"), t, "20180103_000000")
    assert L.read_latest(spark, t).count() == 0
    with pytest.raises(FileNotFoundError):
        L.latest_snapshot_path(spark, os.path.join(root, "none"))


def test_ntile_matches_window_definition(spark, duck):
    for n in (1, 4, 5, 7, 23):
        df = spark.createDataFrame([(f"u{i:03d}", i % 3) for i in range(n)], "id string, v int")
        got = {r["id"]: r["b"] for r in ntile_by(df, [F.col("v").asc(), F.col("id").asc()], 5, "b").collect()}
        want = dict(
            duck.sql(
                "SELECT id, ntile(5) OVER (ORDER BY v, id) FROM (SELECT 'u' || lpad(CAST(i AS VARCHAR), 3, '0') AS id, i % 3 AS v "
                f"FROM range({n}) t(i))"
            ).fetchall()
        )
        assert got == want


def test_duplicate_orders_keep_first_header(spark):
    rows = [ORDERS[0], ("o1", "cX", "canceled", "2017-01-01 00:00:00", None, None)] + ORDERS[1:]
    t = golden(spark)
    orders = clean_export("order_headers", ordered(spark, rows, ORDERS_SCHEMA), dedup=False)
    fact = star.fact_orders(orders, t["items"], t["payments"], t["reviews"])
    o1 = fact.where("order_id = 'o1'").collect()
    assert len(o1) == 1 and o1[0]["customer_id"] == "c1"


def test_missing_checked_column_fails_its_check(spark):
    df = spark.createDataFrame([(1,)], "other int")
    rows = table_check_rows(df, TableChecks("t", unique_key="k", non_negative=("v",)))
    assert ("unique", "t", "k", None, False) in rows and ("non_negative", "t", "v", None, False) in rows
    assert ("min_rows", "t", None, 0, True) in rows
