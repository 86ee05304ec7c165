"""Order data for outsiders, in which nobody stands alone by place and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.temporal import year_month
from lakemart.plans.inputs import Inputs
from lakemart.session import stored
from lakemart.sources.lake import matching

FEWEST_PEOPLE = 5
# Characters of the zip prefix that an area keeps when the whole prefix covers too few people.
KEPT_CHARACTERS = (3, 1)


def anonymous_orders(fact: DataFrame, customers: DataFrame, fewest: int = FEWEST_PEOPLE) -> DataFrame:
    """``month, area`` and what happened to each order, without ids and exact dates.

    An area is the customer's zip prefix, shortened step by step until at least
    ``fewest`` people ordered from it in that month. Orders for which even the
    whole country has fewer people are withheld, as are those of unknown
    customers. Only one row per person, month and prefix takes part in finding
    the areas, and those that found theirs leave before the next step.
    """
    orders = fact.withColumn("month", year_month("order_date")).join(
        customers.select("customer_id", F.col("customer_unique_id").alias("person"), F.col("customer_zip_code_prefix").alias("zip")),
        "customer_id",
    )
    left = stored(orders.select("month", "zip", "person").distinct())
    areas = [F.col("zip"), *[F.concat(F.substring("zip", 1, n), F.lit("*")) for n in KEPT_CHARACTERS], F.lit("*")]
    placed = []
    for area in areas:
        here = left.withColumn("area", area)
        enough = here.groupBy("month", "area").agg(F.count_distinct("person").alias("n")).where(F.col("n") >= fewest)
        enough = stored(enough.select("month", "area"))
        placed.append(matching(here.select("month", "zip", "area").distinct(), enough, ["month", "area"]))
        left = stored(matching(here, enough, ["month", "area"], "left_anti").drop("area"))
    found = reduce(DataFrame.unionByName, placed).select(F.col("month").alias("_month"), F.col("zip").alias("_zip"), "area")
    same = F.col("month").eqNullSafe(F.col("_month")) & F.col("zip").eqNullSafe(F.col("_zip"))
    return orders.join(found, same).select("month", "area", "order_status", "payment_value", "delivery_days", "review_score")


def anonymous_order_extract_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """:func:`anonymous_orders` over the order fact of the raw exports."""
    inputs = Inputs(spark, export_dir)
    return anonymous_orders(inputs.fact(), inputs.dim_customer())
