"""Keeping the order fact current by recomputing only orders whose inputs changed.

Each load is a full set of the four order tables. Per order, a fingerprint
is taken of exactly what the fact depends on: the first header row, and for
lines, payments and reviews the row count, an order-insensitive sum of row
hashes and, for lines, the first non-NULL product and seller in file order.
Orders whose fingerprint differs from the stored one (or that appear or
vanish) are recomputed from the new load and appended to the stored fact as
a keyed delta (vanished orders as deletions), merged by ``order_id`` when
read. Unchanged orders are never re-aggregated or rewritten.

The fact is written before the fingerprints. If a load stops in between,
applying it again finds the same orders changed and converges, and applying
the same load twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.aggregates import first_non_null
from lakemart.operators.clean import data_columns
from lakemart.plans import star
from lakemart.sources.lake import KeyedDeltaTable, VersionedTable
from lakemart.sources.tables import ROW_ORD

FP_COLUMNS = ("fp_headers", "fp_items", "fp_payments", "fp_reviews")


def _row_hash(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in data_columns(df)])


def _multiset_fp(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.xxhash64(F.count(F.lit(1)), F.sum(_row_hash(df).cast("decimal(38,0)"))).alias(name)
    )


def order_fingerprints(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order id seen in any table, with one fingerprint per table."""
    head = star.first_per_order(orders)
    fh = head.select("order_id", _row_hash(head.drop(ROW_ORD)).alias("fp_headers"))
    fi = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.xxhash64(
            F.count(F.lit(1)),
            F.sum(_row_hash(items).cast("decimal(38,0)")),
            first_non_null("product_id"),
            first_non_null("seller_id"),
        ).alias("fp_items")
    )
    fp = _multiset_fp(payments, "fp_payments")
    fr = _multiset_fp(reviews, "fp_reviews")
    return fh.join(fi, "order_id", "full_outer").join(fp, "order_id", "full_outer").join(fr, "order_id", "full_outer")


class IncrementalFact:
    """A stored order fact plus per-order fingerprints, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fact = KeyedDeltaTable(spark, f"{root.rstrip('/')}/fact", ["order_id"])
        self.fingerprints = VersionedTable(spark, f"{root.rstrip('/')}/fingerprints")

    def apply(self, orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> int:
        """Merge one full load of cleaned tables; returns the number of orders recomputed."""
        new_fp = order_fingerprints(orders, items, payments, reviews)
        old_fp = self.fingerprints.read()
        if old_fp is None:
            touched = new_fp.select("order_id")
        else:
            o = old_fp.select("order_id", *[F.col(c).alias(f"_old_{c}") for c in FP_COLUMNS])
            j = new_fp.join(o, "order_id", "full_outer")
            same = F.lit(True)
            for c in FP_COLUMNS:
                same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
            touched = j.where(~same).select("order_id")
        touched = touched.checkpoint(eager=True)
        n = touched.count()
        if n == 0:
            return 0

        def only(df: DataFrame) -> DataFrame:
            return df.join(touched, "order_id", "left_semi")

        recomputed = star.fact_orders(only(orders), only(items), only(payments), only(reviews))
        gone = touched.join(recomputed.select("order_id"), "order_id", "left_anti")
        self.fact.write_delta(recomputed, deleted_keys=gone)
        self.fingerprints.write(new_fp)
        return n

    def read(self) -> DataFrame:
        return self.fact.read().select(*star.FACT_COLUMNS)
