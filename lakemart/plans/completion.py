"""How many orders have arrived after so many days, open orders taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.aggregates import count_true
from lakemart.functions.temporal import elapsed_days, year_month
from lakemart.plans.inputs import Inputs

EXPORT_CUT = "2018-10-01 00:00:00"


def delivery_completion_curve(orders: DataFrame, cut: str = EXPORT_CUT) -> DataFrame:
    """``year_month, day_count, at_risk, delivered, arrived_share`` per purchase month.

    ``orders`` has one cleaned row per order. An order still open at ``cut``
    counts among those that could have arrived up to its age and no further
    (the product-limit estimate), so recent months don't look faster than they
    are. Orders that never come, that arrived at an unknown time or before
    their purchase are left out. The windows order days, not orders.
    """
    status = F.lower(F.coalesce("order_status", F.lit("")))
    arrived = F.col("order_delivered_customer_date")
    usable = F.col("order_purchase_timestamp").isNotNull() & ~status.isin("canceled", "unavailable") & ~((status == "delivered") & arrived.isNull())
    days = elapsed_days("order_purchase_timestamp", F.coalesce(arrived, F.lit(cut).cast("timestamp_ntz")))
    aged = orders.where(usable).select(year_month("order_purchase_timestamp").alias("year_month"), days.alias("day_count"), arrived.isNotNull().alias("came"))
    daily = aged.where("day_count >= 0").groupBy("year_month", "day_count").agg(F.count(F.lit(1)).alias("n"), count_true(F.col("came")).alias("delivered"))
    month = Window.partitionBy("year_month")
    curve = daily.withColumn("at_risk", F.sum("n").over(month.orderBy(F.desc("day_count"))))
    waiting = F.product(1 - F.col("delivered") / F.col("at_risk")).over(month.orderBy("day_count"))
    curve = curve.withColumn("arrived_share", 1 - waiting)
    return curve.where("delivered > 0").select("year_month", "day_count", "at_risk", "delivered", "arrived_share")


def delivery_completion_curve_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """:func:`delivery_completion_curve` over the cleaned order headers."""
    return delivery_completion_curve(Inputs(spark, export_dir).first_headers())
