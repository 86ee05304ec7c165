"""One query per building block, each run over whole export tables.

Every operator of the engine has a query here that applies it, alone, to a
full table, so it can be timed and checked at any data size. Composite
queries (the fact, the KPIs, the jobs) are built from the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.aggregates import count_true, first_non_null, sorted_distinct_list
from lakemart.functions.numeric import cents_quotient, percent, to_cents
from lakemart.functions.temporal import calendar_parts, elapsed_days, is_late, year_month
from lakemart.operators.clean import dedup_by_key, dedup_rows, drop_missing, project, trim_strings
from lakemart.operators.relational import join_dimension, lookup_join, sort_nulls_last
from lakemart.plans.bronze import with_lineage
from lakemart.plans.inputs import Inputs
from lakemart.plans.kpis import category_label
from lakemart.plans.star import PRODUCT_COLUMNS, distinct_dates
from lakemart.session import scratch_dir
from lakemart.sources import lake as L
from lakemart.sources.tables import ROW_ORD

FIXED_STAMP = "20181001_000000"


def _i(spark, export_dir) -> Inputs:
    return Inputs(spark, export_dir)


# ---------------------------------------------------------------------------
# Sources and sinks
# ---------------------------------------------------------------------------


def lineage_columns_from(spark, export_dir: str) -> DataFrame:
    """Payments as landed: every row with its source file name and run stamp."""
    raw = _i(spark, export_dir).raw("order_payments", ordered=False)
    return with_lineage(raw, FIXED_STAMP, source_file="order_payments.parquet")


def snapshot_write_from(spark, export_dir: str) -> DataFrame:
    """Order headers written as a raw snapshot and read back from the newest snapshot."""
    table_dir = scratch_dir(spark, "snapshots")
    L.write_snapshot(_i(spark, export_dir).raw("order_headers", ordered=False), table_dir, FIXED_STAMP)
    return L.read_latest(spark, table_dir)


def keyed_overwrite_from(spark, export_dir: str) -> DataFrame:
    """Holidays stored by year; 2017 written again replaces only 2017. Rows per stored year."""
    hol = _i(spark, export_dir).raw("holidays", ordered=False).withColumn("year", F.substring("date", 1, 4).cast("int"))
    path = scratch_dir(spark, "keyed")
    L.write_keyed(hol, path, "year")
    L.write_keyed(hol.where(F.col("year") == 2017), path, "year")
    return spark.read.parquet(path).groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("row_count"))


def table_scan_from(spark, export_dir: str) -> DataFrame:
    """Cleaned order lines written as a Silver table and scanned back by name."""
    lake = scratch_dir(spark, "lake")
    L.write_table(_i(spark, export_dir).clean("order_lines").drop(ROW_ORD), lake, "silver", "order_lines")
    return L.read_table(spark, lake, "silver", "order_lines")


def table_overwrite_from(spark, export_dir: str) -> DataFrame:
    """A Silver table written twice; the second write replaces the first whole."""
    lake = scratch_dir(spark, "lake")
    lines = _i(spark, export_dir).clean("order_lines").drop(ROW_ORD)
    L.write_table(lines.where("order_item_id > 1"), lake, "silver", "order_lines")
    rows = L.write_table(lines, lake, "silver", "order_lines")
    scanned = L.read_table(spark, lake, "silver", "order_lines").count()
    return spark.createDataFrame([("order_lines", rows, scanned)], "table_name string, rows_written long, rows_read long")


# ---------------------------------------------------------------------------
# Cleaning and projection
# ---------------------------------------------------------------------------


def dedup_rows_from(spark, export_dir: str) -> DataFrame:
    """Payments with rows repeated in every column kept once."""
    return dedup_rows(_i(spark, export_dir).raw("order_payments", ordered=False))


def trim_strings_from(spark, export_dir: str) -> DataFrame:
    """Shoppers with every text value trimmed of Unicode whitespace."""
    return trim_strings(_i(spark, export_dir).raw("shoppers", ordered=False))


def project_columns_from(spark, export_dir: str) -> DataFrame:
    """Products reduced to the dimension's columns, skipping any the export lacks."""
    wanted = list(PRODUCT_COLUMNS) + ["product_volume_cm3"]
    return project(_i(spark, export_dir).raw("products", ordered=False), wanted, strict=False)


def dedup_by_key_from(spark, export_dir: str) -> DataFrame:
    """The first raw products row per product id, in file order."""
    return dedup_by_key(_i(spark, export_dir).raw("products"), ["product_id"]).drop(ROW_ORD)


def filter_not_null_from(spark, export_dir: str) -> DataFrame:
    """Fact rows that have a delivery duration."""
    return drop_missing(_i(spark, export_dir).fact(), "delivery_days")


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def lookup_join_from(spark, export_dir: str) -> DataFrame:
    """Every cleaned product row with its English category names, NULL matching NULL."""
    i = _i(spark, export_dir)
    products = i.clean("products").drop(ROW_ORD)
    tr = i.clean("category_names").select("product_category_name", "product_category_name_english")
    return lookup_join(products, tr, "product_category_name")


def dimension_join_from(spark, export_dir: str) -> DataFrame:
    """Fact rows with their customer's person, city and state; unknown customers keep NULLs."""
    i = _i(spark, export_dir)
    return join_dimension(
        i.fact().select("order_id", "customer_id", "payment_value"),
        i.dim_customer().select("customer_id", "customer_unique_id", "customer_city", "customer_state"),
        "customer_id",
    )


# ---------------------------------------------------------------------------
# Aggregates
# ---------------------------------------------------------------------------


def sorted_distinct_list_from(spark, export_dir: str) -> DataFrame:
    """Per order, its distinct payment types sorted and joined ('' when none)."""
    pays = _i(spark, export_dir).clean("order_payments")
    return pays.groupBy("order_id").agg(sorted_distinct_list("payment_type").alias("payment_types"))


def first_non_null_from(spark, export_dir: str) -> DataFrame:
    """Per order, its first non-NULL product and seller in file order, chosen separately."""
    lines = _i(spark, export_dir).clean("order_lines")
    return lines.groupBy("order_id").agg(
        first_non_null("product_id").alias("product_id"), first_non_null("seller_id").alias("seller_id")
    )


def distinct_dates_from(spark, export_dir: str) -> DataFrame:
    """Calendar dates on which orders were placed."""
    return distinct_dates(_i(spark, export_dir).headers(), "order_purchase_timestamp")


def count_distinct_from(spark, export_dir: str) -> DataFrame:
    """Per purchase month: distinct orders, distinct customers and the revenue beside them."""
    f = _i(spark, export_dir).fact()
    return f.groupBy(year_month("order_date").alias("year_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("payment_value").alias("revenue"),
    )


def conditional_count_from(spark, export_dir: str) -> DataFrame:
    """Per status: orders, late orders among them, and undelivered ones."""
    f = _i(spark, export_dir).fact()
    return f.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        count_true(F.col("is_late")).alias("late_orders"),
        count_true(F.col("delivery_days").isNull()).alias("undelivered"),
    )


# ---------------------------------------------------------------------------
# Sorting
# ---------------------------------------------------------------------------


def sort_nulls_last_from(spark, export_dir: str) -> DataFrame:
    """Orders from longest to shortest delivery, undelivered last, ties by order id."""
    f = _i(spark, export_dir).fact().select("order_id", "delivery_days")
    return sort_nulls_last(f, "delivery_days", True, F.col("order_id").asc())


# ---------------------------------------------------------------------------
# Scalar functions
# ---------------------------------------------------------------------------


def _headers(spark, export_dir):
    return _i(spark, export_dir).first_headers()


def truncate_to_date_from(spark, export_dir: str) -> DataFrame:
    """Each order's purchase date (time of day dropped)."""
    return _headers(spark, export_dir).select("order_id", F.to_date("order_purchase_timestamp").alias("order_date"))


def year_month_from(spark, export_dir: str) -> DataFrame:
    """Each order's purchase month as yyyy-MM."""
    return _headers(spark, export_dir).select("order_id", year_month("order_purchase_timestamp").alias("year_month"))


def calendar_parts_from(spark, export_dir: str) -> DataFrame:
    """Year, month, day, month label, weekday name and quarter of each order's purchase date."""
    h = _headers(spark, export_dir)
    parts = calendar_parts(F.to_date("order_purchase_timestamp"))
    return h.select("order_id", *[v.alias(k) for k, v in parts.items()])


def late_flag_from(spark, export_dir: str) -> DataFrame:
    """Whether each order was delivered strictly after its estimate (false if unknown)."""
    h = _headers(spark, export_dir)
    return h.select("order_id", is_late("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late"))


def elapsed_days_from(spark, export_dir: str) -> DataFrame:
    """Whole 24-hour periods from purchase to delivery, floored."""
    h = _headers(spark, export_dir)
    return h.select("order_id", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"))


def label_fallback_from(spark, export_dir: str) -> DataFrame:
    """Each product's display category: English name, else the original."""
    return category_label(_i(spark, export_dir).dim_product())


def rounded_ratio_from(spark, export_dir: str) -> DataFrame:
    """Per status: mean order payment and freight share of goods, rounded half away from zero."""
    f = _i(spark, export_dir).fact()
    agg = f.groupBy("order_status").agg(
        F.sum("payment_value").alias("_paid"),
        F.count("payment_value").alias("_n"),
        F.sum("freight_amount").alias("_freight"),
        F.sum("product_amount").alias("_goods"),
    )
    return agg.select(
        "order_status",
        cents_quotient(to_cents("_paid"), "_n").alias("avg_payment"),
        percent(to_cents("_freight"), to_cents("_goods")).alias("freight_pct"),
    )
