"""Versions, quarantine, erasure, snapshots and arrivals. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from conftest import assert_matches_sql
from fixtures import CUSTOMERS, CUSTOMERS_SCHEMA, ITEMS, ITEMS_SCHEMA, ORDERS, ORDERS_SCHEMA, PAYMENTS, PAYMENTS_SCHEMA
from fixtures import PRODUCTS, PRODUCTS_SCHEMA, REVIEWS, REVIEWS_SCHEMA, ordered
from lakemart.plans import erasure as erasing
from lakemart.plans import bronze
from lakemart.plans.allocation import allocate_payments, payment_allocation_from
from lakemart.plans.allocation_sql import PAYMENT_ALLOCATION_SQL
from lakemart.plans.erasure import Erasure
from lakemart.plans.periods import daily_order_backlog, daily_order_backlog_from, person_address_history, person_address_history_from
from lakemart.plans.periods_sql import DAILY_ORDER_BACKLOG_SQL, PERSON_ADDRESS_HISTORY_SQL
from lakemart.plans.quarantine import refresh_with_quarantine
from lakemart.plans.silver import clean_export
from lakemart.plans.snapshots import snapshot_changes, snapshot_history
from lakemart.plans.versions import StarVersions
from lakemart.sources import lake as L
from lakemart.streaming.arrivals import land_csv_arrivals


@pytest.fixture
def cleaned(spark):
    raw = {
        "order_headers": ordered(spark, ORDERS, ORDERS_SCHEMA),
        "order_lines": ordered(spark, ITEMS, ITEMS_SCHEMA),
        "order_payments": ordered(spark, PAYMENTS, PAYMENTS_SCHEMA),
        "order_reviews": ordered(spark, REVIEWS, REVIEWS_SCHEMA),
        "shoppers": ordered(spark, CUSTOMERS, CUSTOMERS_SCHEMA),
        "products": ordered(spark, PRODUCTS, PRODUCTS_SCHEMA),
    }
    return {t: clean_export(t, df) for t, df in raw.items()}


def test_versions_switch_whole_and_back(spark, cleaned, tmp_path, monkeypatch):
    star = StarVersions(spark, str(tmp_path / "star"))
    assert star.current() is None
    assert star.publish(cleaned | {"order_headers": cleaned["order_headers"].where("order_id = 'o1'")}) == 1
    assert star.publish(cleaned) == 2 and star.read()["fact_orders"].count() == len(ORDERS)
    with pytest.raises(FileNotFoundError, match="shoppers"):
        star.publish(cleaned | {"shoppers": None})
    bad = cleaned | {"products": cleaned["products"].withColumn("product_id", cleaned["products"]["product_id"].cast("long").cast("string"))}
    with pytest.raises(PySparkException):  # some of the tables are written before this one fails
        star.publish(bad)
    assert (star.versions(), star.current()) == ([1, 2], 2)
    star.switch_to(1)
    assert star.current() == 1 and [r["order_id"] for r in star.read()["fact_orders"].collect()] == ["o1"]
    with pytest.raises(ValueError):
        star.switch_to(3)
    assert star.publish(cleaned) == 3 and star.current() == 3


def test_quarantine_keeps_every_distinct_row_once(spark, tmp_path):
    lake, stamp = str(tmp_path), "20180101_000000"
    headers = [("o1 ", "2018-01-01"), ("o1 ", "2018-01-01"), ("o2", ""), ("o3", None)]
    payments = [("o1", "1", "5.00"), ("o1", "2", "-5"), ("oX", "1", "-1.0"), (None, "1", "2"), ("o3", "x", "1e-9")]
    bronze.land_table(spark.createDataFrame(headers, "order_id string, order_purchase_timestamp string"), lake, "order_headers", stamp, "h")
    schema = "order_id string, payment_sequential string, payment_value string"
    bronze.land_table(spark.createDataFrame(payments, schema), lake, "order_payments", stamp, "p")
    tables = {"order_headers": None, "order_payments": "payment_sequential"}
    for _ in range(2):
        got = {tuple(r)[1:] for r in refresh_with_quarantine(spark, lake, tables).collect()}
        assert got == {
            ("o2", None, "bad_timestamp"),
            ("o1", "2", "negative_payment"),
            ("oX", "1", "negative_payment, unknown_order"),
            ("o3", "x", "bad_number"),
        }
    assert sorted(r["order_id"] for r in L.read_table(spark, lake, "silver", "order_headers").collect()) == ["o1", "o3"]
    assert {str(r["payment_value"]) for r in L.read_table(spark, lake, "silver", "order_payments").collect()} == {"5.00", "2.00"}
    kept = L.read_table(spark, lake, "quarantine", "order_payments").where("order_id = 'o3'").first()
    assert (kept["payment_sequential"], kept["payment_value"]) == ("x", "1e-9")


def test_stopped_erasure_loses_no_other_row(spark, tmp_path, monkeypatch):
    lake = str(tmp_path)
    people = [(f"c{i}", f"u{i % 4}") for i in range(20)] + [("c99", None)]
    shoppers = spark.createDataFrame(people, "customer_id string, customer_unique_id string").coalesce(1)
    headers = spark.createDataFrame([(f"o{i}", f"c{i}") for i in range(20)] + [("oX", None)], "order_id string, customer_id string").coalesce(1)
    for stamp in ("1", "2"):
        bronze.land_table(shoppers.where("customer_unique_id != 'u1'") if stamp == "2" else shoppers, lake, "shoppers", stamp, "s")
        bronze.land_table(headers, lake, "order_headers", stamp, "h")
    L.write_table(headers, lake, "silver", "order_headers")
    asked = spark.createDataFrame([("u1",), (None,)], "id string")

    marker = erasing.L.create_marker
    monkeypatch.setattr(erasing.L, "create_marker", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        Erasure(spark, lake, "r1").run(asked)
    monkeypatch.setattr(erasing.L, "create_marker", marker)
    # the stopped run may also leave a table half replaced
    half = tmp_path / "bronze/order_headers/snapshot=1"
    (half / "_SUCCESS").unlink()
    for part in half.glob("part-*"):
        part.unlink()

    for _ in range(2):
        report = {tuple(r)[:3]: tuple(r)[3:] for r in Erasure(spark, lake, "r1").run(asked).collect()}
        assert report == {
            ("bronze", "shoppers", "1"): (16, 5),
            ("bronze", "shoppers", "2"): (15, 0),
            ("bronze", "order_headers", "1"): (16, 5),
            ("bronze", "order_headers", "2"): (16, 5),
            ("silver", "order_headers", None): (16, 5),
        }
    left = [f"o{i}" for i in range(20) if i % 4 != 1] + ["oX"]
    for stamp in ("1", "2"):
        path = L.snapshot_path(bronze.bronze_dir(lake, "order_headers"), stamp)
        assert [r["order_id"] for r in spark.read.parquet(path).collect()] == left
    copies = [spark.read.parquet(str(p)).count() for p in (tmp_path / "erasures/r1/staged").iterdir()]
    assert copies == [0] * 5
    with pytest.raises(ValueError, match="other people"):
        Erasure(spark, lake, "r1").run(spark.createDataFrame([("u2",)], "id string"))


def test_snapshot_changes_ignore_order_and_repeats(spark):
    schema = "id string, a string, b string, c string"
    old = [("1", "x", None, "s"), ("1", "x", None, "s"), ("2", "x", "y", None), ("3", None, "y", "s"), (None, "n", None, None), ("5", "a", "b", "c")]
    new = [("3", "y", None, "s"), ("1", "x", None, "s"), (None, "N", None, None), ("4", "x", "y", "s"), ("5", "a", "b", "c "), ("5", "a", "b", "c ")]
    older, newer = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    got = {tuple(r) for r in snapshot_changes(older, newer, "id").collect()}
    assert got == {("2", "removed", None), ("4", "added", None), ("3", "changed", "a, b"), (None, "changed", "a"), ("5", "changed", "c")}
    assert snapshot_changes(older, older.repartition(3).union(older), "id").count() == 0


def test_snapshot_history_reconciles_columns(spark, tmp_path):
    table = str(tmp_path)
    L.write_snapshot(spark.createDataFrame([("a", 40.0), ("b", None)], "id string, n double"), table, "1")
    L.write_snapshot(spark.createDataFrame([(7, " a", 3)], "gone int, id string, n int"), table, "2")
    L.write_snapshot(spark.createDataFrame([(2**60, "x", "a")], "n long, new string, id string"), table, "3")
    rows = sorted(map(tuple, snapshot_history(spark, table).collect()), key=str)
    assert rows == [("1", 40, None, "a"), ("1", None, None, "b"), ("2", 3, None, " a"), ("3", 2**60, "x", "a")]
    L.write_snapshot(spark.createDataFrame([("a", 40.5)], "id string, n double"), table, "0")
    with pytest.raises(PySparkException, match="can't be read as"):
        snapshot_history(spark, table).collect()


def test_arrivals_land_once_in_any_order(spark, tmp_path):
    folder, table, checkpoint = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "cp")
    folder.mkdir()
    for names in (["b", "c"], ["a"], []):
        for name in names:
            (folder / f"{name}.csv").write_text(f'x,y\n1,"two\nlines, {name}"\nNA,""\n')
        land_csv_arrivals(spark, str(folder), ["x", "y"], table, checkpoint, files_per_batch=1)
    got = sorted(map(tuple, spark.read.parquet(table).collect()), key=str)
    assert got == sorted([r for n in "abc" for r in (("1", f"two\nlines, {n}", f"{n}.csv"), (None, None, f"{n}.csv"))], key=str)
    (folder / "d.csv").write_text("y,x\n1,2\n")
    with pytest.raises(PySparkException):
        land_csv_arrivals(spark, str(folder), ["x", "y"], table, checkpoint)


def test_allocated_cents_add_up(spark):
    orders = [("a", "0.10"), ("b", "-0.10"), ("c", "1.00"), ("d", None), ("e", "5.00"), ("f", "99999999999999.99")]
    lines = [("a", i, "1.00", None) for i in (3, 1, 2)] + [("b", i, "1.00", "0") for i in (1, 2, 3)] + [("c", 1, None, "-5"), ("c", 2, None, None), ("c", 3, "0", "0")]
    lines += [("d", 1, "1", "1"), ("z", 1, "1", "1"), ("f", 1, "33333333333333.33", "1"), ("f", 2, "0.01", "0")]
    lines = spark.createDataFrame([(o, i, "p", "s", p, f) for o, i, p, f in lines], "order_id string, order_item_id long, product_id string, seller_id string, price string, freight_value string")
    lines = lines.withColumns({c: lines[c].cast("decimal(18,2)") for c in ("price", "freight_value")})
    orders = spark.createDataFrame(orders, "order_id string, payment_value string")
    got = allocate_payments(orders.select("order_id", orders["payment_value"].cast("decimal(28,2)").alias("payment_value")), lines)
    cents = {}
    for r in got.orderBy("order_id", "order_item_id").collect():
        cents.setdefault(r["order_id"], []).append(int(r["allocated"] * 100))
    assert (cents["a"], cents["b"], cents["c"]) == ([4, 3, 3], [-3, -3, -4], [34, 33, 33])
    assert sum(cents["f"]) == 9999999999999999 and set(cents) == set("abcf")


def test_backlog_counts_orders_until_they_move(spark):
    def day(d, hour=0):
        return dt.datetime(2018, 1, d, hour)

    events = [("1", "a", " Created", day(1)), ("2", "a", "shipped", day(3)), ("2", "a", "SHIPPED", day(3)), ("3", "b", "created", day(3, 5)), ("4", "b", "canceled", day(3, 5))]
    rows = spark.createDataFrame([(e, o, None, s, t, t) for e, o, s, t in events], "event_id string, order_id string, seller_id string, order_status string, status_ts timestamp_ntz, landed_ts timestamp_ntz")
    got = {(r["date"].day, r["order_status"]): r["order_count"] for r in daily_order_backlog(rows).collect()}
    assert len(got) == 12 and {k for k, n in got.items() if n} == {(1, "created"), (2, "created"), (3, "shipped")}
    assert daily_order_backlog(rows.limit(0)).count() == 0


def test_returning_to_an_address_starts_a_new_period(spark):
    orders = [(f"o{i}", f"c{i}", dt.datetime(2018, 1, 1 + i // 2)) for i in range(6)]
    zips = ["1", "1", "2", None, None, "1"]
    customers = spark.createDataFrame([(f"c{i}", "u", z) for i, z in enumerate(zips)], "customer_id string, customer_unique_id string, customer_zip_code_prefix string")
    got = person_address_history(spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"), customers)
    rows = [(r["period_no"], r["zip_code_prefix"], r["order_count"], r["is_current"]) for r in got.orderBy("period_no").collect()]
    assert rows == [(1, "1", 2, False), (2, "2", 1, False), (3, None, 2, False), (4, "1", 1, True)]


@pytest.mark.parametrize(
    "query,sql",
    [
        (payment_allocation_from, PAYMENT_ALLOCATION_SQL),
        (daily_order_backlog_from, DAILY_ORDER_BACKLOG_SQL),
        (person_address_history_from, PERSON_ADDRESS_HISTORY_SQL),
    ],
)
def test_queries_match_sql(spark, duck, exports_dir, query, sql):
    assert_matches_sql(query(spark, exports_dir), duck, sql)
