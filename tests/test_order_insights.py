"""Reconciliation, privacy, offers, profiles and completion. Small rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from lakemart.plans import completion, offers, privacy, profiling, reconciliation
from lakemart.plans.completion_sql import DELIVERY_COMPLETION_CURVE_SQL
from lakemart.plans.offers_sql import NEAREST_SELLER_OFFERS_SQL, PRODUCT_RECOMMENDATIONS_SQL
from lakemart.plans.privacy_sql import ANONYMOUS_ORDER_EXTRACT_SQL
from lakemart.plans.profiling_sql import column_profile_sql
from lakemart.plans.reconciliation_sql import REVENUE_RECONCILIATION_SQL
from lakemart.sources.tables import EXPORT_TABLES

CASES = {
    "completion": (completion.delivery_completion_curve_from, DELIVERY_COMPLETION_CURVE_SQL),
    "nearest_sellers": (offers.nearest_seller_offers_from, NEAREST_SELLER_OFFERS_SQL),
    "recommendations": (offers.product_recommendations_from, PRODUCT_RECOMMENDATIONS_SQL),
    "anonymous_orders": (privacy.anonymous_order_extract_from, ANONYMOUS_ORDER_EXTRACT_SQL),
    "reconciliation": (reconciliation.revenue_reconciliation_from, REVENUE_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, duck, exports_dir, name):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, exports_dir), duck, sql)


def test_profile_matches_sql(spark, duck, exports_dir):
    kinds = {t: {r[0]: r[1] == "VARCHAR" for r in duck.sql(f"DESCRIBE {t}").fetchall()} for t in EXPORT_TABLES}
    assert_matches_sql(profiling.column_profile_from(spark, exports_dir), duck, column_profile_sql(kinds))


def test_profile_of_odd_values(spark):
    long = "x" * 40
    rows = [(0.0, "a"), (-0.0, "A"), (float("nan"), "  "), (float("nan"), ""), (float("nan"), long), (None, long), (1.5, None)]
    tables = {"t": spark.createDataFrame(rows, "n double, s string"), "none": spark.createDataFrame([], "k int")}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profiling.column_profile(tables).collect()}
    assert got == {("t", "n"): (7, 1, 0, 3, 3), ("t", "s"): (7, 1, 2, 5, 2), ("none", "k"): (0, 0, 0, 0, 0)}


def test_open_orders_keep_the_curve_down(spark):
    def order(bought, came, status="shipped"):
        return (bought, came, status)

    rows = [
        order("2018-09-01 00:00:00", "2018-09-03 00:00:00", "delivered"),
        order("2018-09-01 00:00:00", "2018-09-11 00:00:00", "delivered"),
        order("2018-09-26 00:00:00", None),  # five days old at the cut
        order("2018-09-02 00:00:00", None),
        order("2018-09-02 00:00:00", None, "Canceled"),
        order("2018-09-02 00:00:00", None, "DELIVERED"),
        order("2018-09-02 00:00:00", "2018-09-01 00:00:00", "delivered"),
    ]
    typed = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("order_purchase_timestamp", "order_delivered_customer_date")]
    orders = spark.createDataFrame(rows, "order_purchase_timestamp string, order_delivered_customer_date string, order_status string")
    got = completion.delivery_completion_curve(orders.select(*typed, "order_status")).orderBy("day_count").collect()
    assert [tuple(r)[:4] for r in got] == [("2018-09", 2, 4, 1), ("2018-09", 10, 2, 1)]
    assert [r["arrived_share"] for r in got] == pytest.approx([0.25, 1 - 0.75 * 0.5])


def test_areas_grow_until_enough_people_share_them(spark):
    def orders_of(people, zip_code, month):
        return [(f"{zip_code}-{p}-{month}", p, zip_code, month) for p in people]

    rows = orders_of("abcde", "12345", "2018-01") + orders_of("ab", "12399", "2018-01") + orders_of("cde", "12388", "2018-01")
    rows += orders_of("aaaa", "99999", "2018-01") + orders_of("abcd", "12345", "2018-02")
    df = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, month string")
    fact = df.select("customer_id", F.to_date(F.concat("month", F.lit("-03"))).alias("order_date"), F.lit("x").alias("order_status"),
                     F.lit(1).alias("payment_value"), F.lit(1).alias("delivery_days"), F.lit(1.0).alias("review_score"))
    got = privacy.anonymous_orders(fact, df.dropDuplicates(["customer_id"])).groupBy("month", "area").count().collect()
    # one person's four orders in 99999 and the four people of February stay hidden
    assert sorted(tuple(r) for r in got) == [("2018-01", "123*", 5), ("2018-01", "12345", 5)]


def test_every_step_is_accounted_for(spark):
    pays = [("o1", 1, "10.10"), ("o1", 1, "10.10"), ("o1", 2, None), (" o2 ", 1, "5.00"), ("gone", 1, "2.00"), (None, 1, "1.00"), ("o3", 1, "7.00")]
    payments = spark.createDataFrame(pays, "order_id string, payment_sequential long, v string").select(
        "order_id", "payment_sequential", F.col("v").cast("decimal(18,2)").alias("payment_value"))
    fact = spark.createDataFrame([("o1", "p1"), ("o2", None), ("o3", "p3")], "order_id string, product_id string")
    products = spark.createDataFrame([("p1",), ("p1",), ("p3",), (None,)], "product_id string")
    got = [tuple(r)[1:] for r in reconciliation.revenue_reconciliation(payments, fact, products).orderBy("step_no").collect()]
    assert got == [
        ("raw", 7, Decimal("35.20")), ("repeated_rows", -1, Decimal("-10.10")), ("unknown_orders", -2, Decimal("-3.00")),
        ("orders", 4, Decimal("22.10")), ("double_categories", 2, Decimal("10.10")), ("categories", 6, Decimal("32.20"))]
    none = reconciliation.revenue_reconciliation(payments.where("false"), fact, products).collect()
    assert [tuple(r)[2:] for r in none] == [(0, Decimal("0.00"))] * 6


def test_recommendations_rank_rare_products_first(spark):
    baskets = {"ann": "abc", "bob": "ab", "cat": "b", "dan": "c", "eve": "c", "fay": "z"}
    rows = [(p, i) for p, items in baskets.items() for i in items] * 2 + [(None, "a"), ("ann", None)]
    got = offers.product_recommendations(spark.createDataFrame(rows, "person string, product_id string"), most=2).collect()
    # a has fewer buyers than b, so it comes before b among the products bought with c
    assert sorted(tuple(r) for r in got) == [("a", 1, "b", 2), ("a", 2, "c", 1), ("b", 1, "a", 2), ("b", 2, "c", 1), ("c", 1, "a", 1), ("c", 2, "b", 1)]
