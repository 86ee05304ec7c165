"""End-to-end runs over CSV exports built from the golden fixture (made up for the tests).

Invariants: a rerun adds raw snapshots but leaves the star schema equal; a
failing gate publishes nothing and leaves the star schema and views as they
were; views show a later publish without being registered again.
"""

from __future__ import annotations

import csv
import os
import tempfile

from fixtures import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, TRANSLATION
from lakemart.plans import jobs
from lakemart.plans.silver import refresh_silver
from lakemart.sources import lake as L

HEADERS = {
    "order_headers": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_lines": ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"],
    "order_payments": ["order_id", "payment_type", "payment_installments", "payment_value"],
    "order_reviews": ["order_id", "review_score"],
    "shoppers": ["Customer ID", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "products": ["product_id", "product_category_name"],
    "category_names": ["product_category_name", "product_category_name_english"],
}
ROWS = {
    "order_headers": ORDERS, "order_lines": ITEMS, "order_payments": PAYMENTS, "order_reviews": REVIEWS,
    "shoppers": CUSTOMERS, "products": PRODUCTS, "category_names": TRANSLATION,
}


def write_exports(folder: str, rows=ROWS) -> str:
    os.makedirs(folder, exist_ok=True)
    for t, data in rows.items():
        with open(os.path.join(folder, f"{t}.csv"), "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow(HEADERS[t])
            for r in data:
                w.writerow(["" if v is None else v for v in r])
    return folder


def gold_rows(spark, lake, name):
    return sorted(tuple(r) for r in spark.read.parquet(L.table_path(lake, "gold", name)).collect())


def test_reports_over_published_tables_match_exports(spark):
    from lakemart.plans import reports
    from lakemart.plans.inputs import Inputs, Published

    root = tempfile.mkdtemp(prefix="pipe-")
    src, lake = write_exports(os.path.join(root, "src")), os.path.join(root, "lake")
    jobs.run_pipeline(spark, src, lake, "20180901_000000")
    pub = Published(spark, lake)
    fresh = Inputs(spark, os.path.join(root, "parquet"))
    for t in ("order_headers", "order_lines", "order_payments", "order_reviews", "shoppers", "products", "merchants"):
        if t in ROWS:
            spark.read.parquet(L.table_path(lake, "silver", t)).drop("_row_ord", "_source_file", "_ingestion_ts").write.parquet(
                fresh.exports.path(t))
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    got = sorted((tuple(r) for r in reports.state_monthly_revenue(pub.fact(), pub.dim_customer()).collect()), key=key)
    want = sorted((tuple(r) for r in reports.state_monthly_revenue(fresh.fact(), fresh.dim_customer()).collect()), key=key)
    assert got == want and len(got) == 5


def test_failed_fetch_fails_the_run_and_keeps_gold(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="pipe-")
    src, lake = write_exports(os.path.join(root, "src")), os.path.join(root, "lake")
    jobs.run_pipeline(spark, src, lake, "20180901_000000", database="fetch_test")
    before = gold_rows(spark, lake, "fact_orders")
    missing = f"file://{root}/no_such_service/{{param}}.json"
    with pytest.raises(Exception):
        jobs.run_pipeline(spark, src, lake, "20180902_000000", holiday_url=missing, holiday_years=[2018], database="fetch_test")
    assert gold_rows(spark, lake, "fact_orders") == before
