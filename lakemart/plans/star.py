"""Gold layer: the order fact and the customer, product and date dimensions.

Inputs are cleaned tables that still carry ``_row_ord`` (file order). Child
tables are aggregated per order *before* they meet the orders, so the joins
never fan out, and every shuffle in the fact is keyed on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.aggregates import first_non_null, sorted_distinct_list, sum_or_zero
from lakemart.functions.temporal import calendar_parts, elapsed_days, is_late
from lakemart.operators.clean import dedup_by_key, project
from lakemart.operators.relational import attach_rollups, lookup_join
from lakemart.sources.tables import ROW_ORD

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)

# Product columns as the export spells them ("lenght" included).
PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "order_date",
    "order_status",
    "item_count",
    "product_amount",
    "freight_amount",
    "payment_value",
    "payment_installments",
    "payment_types",
    "review_score",
    "is_late",
    "delivery_days",
)

DATE_COLUMNS = ("date", "year", "month", "day", "year_month", "day_name", "quarter")


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid (0 if all NULL), most installments, sorted type list."""
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            sum_or_zero("payment_value").alias("payment_value"),
            F.max("payment_installments").alias("payment_installments"),
            sorted_distinct_list("payment_type").alias("payment_types"),
            F.count(F.lit(1)).alias("payment_count"),
        )
    )


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: first non-NULL product and seller in file order, line count, totals.

    Product and seller are chosen separately, so they may come from
    different lines; file order, not ``order_item_id``, decides.
    """
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            first_non_null("product_id", ROW_ORD).alias("product_id"),
            first_non_null("seller_id", ROW_ORD).alias("seller_id"),
            F.count("order_item_id").alias("item_count"),
            sum_or_zero("price").alias("product_amount"),
            sum_or_zero("freight_value").alias("freight_amount"),
        )
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean of non-NULL scores (unrounded) and the number of reviews."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg("review_score").cast("double").alias("review_score"),
            F.count(F.lit(1)).alias("review_count"),
        )
    )


def first_per_order(orders: DataFrame) -> DataFrame:
    """The first order row per ``order_id`` in file order."""
    return dedup_by_key(orders, ["order_id"])


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order of any status, with item, payment and review totals.

    Orders without lines, payments or reviews keep NULL in those columns;
    child rows whose order is unknown are dropped by the left joins.
    """
    head = first_per_order(orders).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    items_r = item_rollup(items)
    pays_r = payment_rollup(payments).drop("payment_count")
    revs_r = review_rollup(reviews).drop("review_count")
    wide = attach_rollups(head, "order_id", [items_r, pays_r, revs_r])
    return wide.select(
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        F.to_date("order_purchase_timestamp").alias("order_date"),
        "order_status",
        "item_count",
        F.col("product_amount").cast("decimal(28,2)").alias("product_amount"),
        F.col("freight_amount").cast("decimal(28,2)").alias("freight_amount"),
        F.col("payment_value").cast("decimal(28,2)").alias("payment_value"),
        "payment_installments",
        "payment_types",
        "review_score",
        is_late("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late"),
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id`` (not per person): the first in file order."""
    return dedup_by_key(project(customers, CUSTOMER_COLUMNS, strict=True), ["customer_id"]).select(
        *CUSTOMER_COLUMNS
    )


def dim_product(products: DataFrame, translation: DataFrame | None = None) -> DataFrame:
    """First row per product with its measures, plus the English category.

    Measures missing from the export are skipped. The translation is matched
    NULL-to-NULL and may fan out when a category has two English names;
    without a translation every product gets a NULL English name.
    """
    base = dedup_by_key(project(products, PRODUCT_COLUMNS, strict=False), ["product_id"]).drop(ROW_ORD)
    if translation is not None and "product_category_name" in translation.columns:
        lookup = translation.select("product_category_name", "product_category_name_english")
        out = lookup_join(base, lookup, "product_category_name")
    else:
        out = base.withColumn("product_category_name_english", F.lit(None).cast("string"))
    return out


def distinct_dates(df: DataFrame, col: str) -> DataFrame:
    """Distinct calendar dates of a timestamp column, NULLs dropped."""
    return df.select(F.to_date(col).alias("date")).where(F.col("date").isNotNull()).distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar attributes of every date with at least one order, sorted; gaps stay gaps."""
    dates = distinct_dates(orders, "order_purchase_timestamp")
    parts = calendar_parts(F.col("date"))
    return dates.select("date", *[parts[c].alias(c) for c in DATE_COLUMNS[1:]]).orderBy("date")


# ---------------------------------------------------------------------------
# Entry points over a folder of raw exports: clean, then model.
# ---------------------------------------------------------------------------


# What the fact takes from the tables that belong to orders.
CHILD_COLUMNS = {
    "order_lines": ("order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("payment_value", "payment_installments", "payment_type"),
    "order_reviews": ("review_score",),
}


def fact_from_exports(exports) -> DataFrame:
    """The order fact over a folder of raw exports, with one shuffle per table.

    Orders skip the repeat check: only their first row per ``order_id`` is
    used, and that row is never the copy a repeat check would drop.
    """
    from lakemart.plans.silver import clean_order_rows, cleaned

    children = [clean_order_rows(t, exports.raw(t), columns) for t, columns in CHILD_COLUMNS.items()]
    return fact_orders(cleaned(exports, "order_headers", dedup=False), *children)


def fact_orders_from(spark, export_dir: str) -> DataFrame:
    """The order fact built from the raw exports in ``export_dir``."""
    from lakemart.sources.tables import Exports

    return fact_from_exports(Exports(spark, export_dir))


def dim_customer_from(spark, export_dir: str) -> DataFrame:
    """:func:`dim_customer` over the raw exports in ``export_dir``."""
    from lakemart.plans.silver import cleaned
    from lakemart.sources.tables import Exports

    return dim_customer(cleaned(Exports(spark, export_dir), "shoppers", dedup=False))


def dim_product_from(spark, export_dir: str) -> DataFrame:
    """:func:`dim_product` over the raw exports in ``export_dir``."""
    from lakemart.plans.silver import cleaned
    from lakemart.sources.tables import Exports

    ex = Exports(spark, export_dir)
    return dim_product(cleaned(ex, "products", dedup=False), cleaned(ex, "category_names"))


def dim_date_from(spark, export_dir: str) -> DataFrame:
    """:func:`dim_date` over the raw exports in ``export_dir``."""
    from lakemart.plans.silver import cleaned
    from lakemart.sources.tables import Exports

    return dim_date(cleaned(Exports(spark, export_dir), "order_headers", dedup=False))


def order_payment_rollup_from(spark, export_dir: str) -> DataFrame:
    """:func:`payment_rollup` over the cleaned payments export in ``export_dir``."""
    from lakemart.plans.silver import cleaned
    from lakemart.sources.tables import Exports

    r = payment_rollup(cleaned(Exports(spark, export_dir), "order_payments"))
    return r.select(
        "order_id",
        F.col("payment_value").cast("decimal(28,2)").alias("payment_value"),
        "payment_installments",
        "payment_types",
        "payment_count",
    )


def order_item_rollup_from(spark, export_dir: str) -> DataFrame:
    """:func:`item_rollup` over the cleaned order lines export in ``export_dir``."""
    from lakemart.plans.silver import cleaned
    from lakemart.sources.tables import Exports

    r = item_rollup(cleaned(Exports(spark, export_dir), "order_lines"))
    return r.select(
        "order_id",
        "product_id",
        "seller_id",
        "item_count",
        F.col("product_amount").cast("decimal(28,2)").alias("product_amount"),
        F.col("freight_amount").cast("decimal(28,2)").alias("freight_amount"),
    )


def order_review_rollup_from(spark, export_dir: str) -> DataFrame:
    """:func:`review_rollup` over the cleaned reviews export in ``export_dir``."""
    from lakemart.plans.silver import cleaned
    from lakemart.sources.tables import Exports

    return review_rollup(cleaned(Exports(spark, export_dir), "order_reviews"))
