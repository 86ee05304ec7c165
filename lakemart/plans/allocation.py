"""Payments spread over order lines to the cent, by largest remainders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.numeric import to_cents
from lakemart.plans.inputs import Inputs

SHARE = "decimal(38,0)"


def _weight(amount: str) -> Column:
    return F.greatest(F.coalesce(to_cents(amount), F.lit(0)), F.lit(0).cast("bigint"))


def allocate_payments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, order_item_id, product_id, seller_id, allocated`` per line.

    ``orders`` has one ``order_id, payment_value`` per order. A line weighs its
    price and freight, NULL and negative ones nothing; lines that all weigh
    nothing share alike. Shares are cut to whole cents, and the cents left go one
    each to the largest parts cut off, ties to the smaller ``order_item_id``. An
    order's amounts add up to its payment, also to a negative one.
    """
    own = Window.partitionBy("order_id")
    weighed = orders.where(F.col("payment_value").isNotNull()).select("order_id", to_cents("payment_value").alias("cents")).join(lines, "order_id")
    weighed = weighed.withColumn("weight", _weight("price") + _weight("freight_value")).withColumn("total", F.sum("weight").over(own))
    weight = F.when(F.col("total") > 0, F.col("weight")).otherwise(1).cast("decimal(19,0)")
    total = F.when(F.col("total") > 0, F.col("total")).otherwise(F.count(F.lit(1)).over(own)).cast(SHARE)
    # whole numbers throughout: cents * weight = total * whole + rest, with 0 <= rest < total
    product = F.col("cents").cast("decimal(19,0)") * weight
    shares = weighed.select("*", product.cast(SHARE).alias("product"), total.alias("parts"))
    shares = shares.withColumn("rest", F.pmod("product", "parts"))
    shares = shares.withColumn("whole", ((F.col("product") - F.col("rest")) / F.col("parts")).cast("bigint"))
    left = F.col("cents") - F.sum("whole").over(own)
    turn = F.row_number().over(own.orderBy(F.desc("rest"), "order_item_id", "product_id", "seller_id"))
    cents = F.col("whole") + F.when(turn <= left, 1).otherwise(0)
    return shares.select("order_id", "order_item_id", "product_id", "seller_id", (cents.cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("allocated"))


def payment_allocation_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every order's payment spread over its cleaned lines."""
    inputs = Inputs(spark, export_dir)
    return allocate_payments(inputs.fact().select("order_id", "payment_value"), inputs.clean("order_lines"))
