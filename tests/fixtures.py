"""Small hand-built tables for semantics tests (made up for the tests).

Rows are given in file order; ``ordered`` tags them with ``_row_ord`` the
way a scan of a raw export would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources.tables import ROW_ORD


def ordered(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    df = spark.createDataFrame([(i,) + tuple(r) for i, r in enumerate(rows)], f"_i long, {schema}")
    return df.withColumn(ROW_ORD, F.struct(F.lit("fixture").alias("file"), F.col("_i").alias("pos"))).drop("_i")


ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 23:00:00", "2018-01-03 01:00:00", "2018-01-10 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-15 10:00:00", "2018-01-20 09:00:00", "2018-01-20 00:00:00"),
    ("o3", "c1", "canceled", "2018-02-01 08:00:00", None, "2018-02-10 00:00:00"),
    ("o4", "c9", "delivered", "2018-02-01 12:00:00", "2018-02-01 11:00:00", "2018-02-01 11:00:00"),
    ("o5", "c2", "created", "junk", None, None),
]
ORDERS_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string"
)

ITEMS = [
    ("o1", 2, "p2", "s2", "30", "3"),
    ("o1", 1, "p1", "s1", "70", "7"),
    ("o2", 1, None, "s1", "10", "1"),
    ("o2", 2, "p1", "s2", "40", "4"),
    ("o4", 1, "p3", "s3", None, "2"),
]
ITEMS_SCHEMA = "order_id string, order_item_id long, product_id string, seller_id string, price string, freight_value string"

PAYMENTS = [
    ("o1", "voucher", 1, "10"),
    ("o1", "card", 3, "95"),
    ("o1", "voucher", 1, "5"),
    ("o2", "slip", 1, "55"),
    ("o3", None, 1, "20"),
    ("o4", "slip", 1, None),
]
PAYMENTS_SCHEMA = "order_id string, payment_type string, payment_installments long, payment_value string"

REVIEWS = [("o1", 4), ("o1", 5), ("o2", 1), ("o4", None)]
REVIEWS_SCHEMA = "order_id string, review_score long"

CUSTOMERS = [("c1", "u1", "01000", "x", "SP"), ("c2", "u2", "02000", "y", "RJ")]
CUSTOMERS_SCHEMA = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
)

PRODUCTS = [("p1", "livros"), ("p2", "casa"), ("p3", None)]
PRODUCTS_SCHEMA = "product_id string, product_category_name string"

TRANSLATION = [("livros", "books")]
TRANSLATION_SCHEMA = "product_category_name string, product_category_name_english string"


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    """The fixture tables, cleaned the way the Silver layer cleans them."""
    from lakemart.plans.silver import clean_export

    return {
        "orders": clean_export("order_headers", ordered(spark, ORDERS, ORDERS_SCHEMA)),
        "items": clean_export("order_lines", ordered(spark, ITEMS, ITEMS_SCHEMA)),
        "payments": clean_export("order_payments", ordered(spark, PAYMENTS, PAYMENTS_SCHEMA)),
        "reviews": clean_export("order_reviews", ordered(spark, REVIEWS, REVIEWS_SCHEMA)),
        "customers": clean_export("shoppers", ordered(spark, CUSTOMERS, CUSTOMERS_SCHEMA)),
        "products": clean_export("products", ordered(spark, PRODUCTS, PRODUCTS_SCHEMA)),
        "translation": clean_export("category_names", ordered(spark, TRANSLATION, TRANSLATION_SCHEMA)),
    }
