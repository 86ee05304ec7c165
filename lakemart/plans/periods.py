"""Events turned into periods: how long an order waits, and where a person lives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.plans.feed import dedup_events, normalize_status, step_rank
from lakemart.plans.inputs import Inputs

OPEN_STEPS = ("created", "approved", "invoiced", "shipped")


def daily_order_backlog(updates: DataFrame) -> DataFrame:
    """``date, order_status, order_count``: orders at each open step at the end of each date.

    Dates run without gaps over the feed. An order enters a step on the date
    whose last event says so and leaves it on the next date that says otherwise.
    These +1 and -1 are summed per date first, so only one row per date and step
    is added up along time, and no order is joined to dates.
    """
    date = F.to_date("status_ts")
    status = normalize_status("order_status")
    last = F.max(F.struct("status_ts", step_rank(status).alias("rank"), "event_id", status.alias("status"))).alias("last")
    days = dedup_events(updates).groupBy("order_id", date.alias("date")).agg(last).select("order_id", "date", "last.status")
    until = F.lead("date").over(Window.partitionBy("order_id").orderBy("date"))
    stays = days.select("date", "status", until.alias("until")).where(F.col("status").isin(*OPEN_STEPS))
    moves = stays.select("date", "status", F.lit(1).alias("n")).unionByName(
        stays.where("until IS NOT NULL").select(F.col("until").alias("date"), "status", F.lit(-1).alias("n"))
    )
    span = updates.agg(F.min(date).alias("first"), F.max(date).alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    steps = calendar.select("date", F.explode(F.array(*[F.lit(s) for s in OPEN_STEPS])).alias("status"), F.lit(0).alias("n"))
    daily = moves.unionByName(steps).groupBy("date", "status").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("status").orderBy("date"))
    return daily.select("date", F.col("status").alias("order_status"), so_far.cast("bigint").alias("order_count"))


def person_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per period in which a person's orders went to the same zip prefix.

    ``orders`` has one ``order_id, customer_id, order_purchase_timestamp`` per
    order, ``customers`` one row per customer id. A person who returns to an
    earlier prefix starts a new period. Orders without a known customer or
    purchase time are left out.
    """
    known = orders.where("order_purchase_timestamp IS NOT NULL").join(
        customers.select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")), "customer_id"
    )
    in_time = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    moved = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("zip_code_prefix").eqNullSafe(F.lag("zip_code_prefix").over(in_time))
    numbered = known.withColumn("moved", moved.cast("int")).withColumn("period_no", F.sum("moved").over(in_time).cast("int"))
    periods = numbered.groupBy("customer_unique_id", "period_no").agg(
        F.first("zip_code_prefix").alias("zip_code_prefix"),
        F.min("order_purchase_timestamp").alias("valid_from"),
        F.count(F.lit(1)).alias("order_count"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("period_no"))
    return periods.withColumn("valid_to", valid_to).select(
        "customer_unique_id", "period_no", "zip_code_prefix", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "order_count"
    )


def daily_order_backlog_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """:func:`daily_order_backlog` over the exported status feed."""
    return daily_order_backlog(Inputs(spark, export_dir).raw("order_updates", ordered=False))


def person_address_history_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """:func:`person_address_history` over the cleaned exports."""
    inputs = Inputs(spark, export_dir)
    return person_address_history(inputs.first_headers(), inputs.dim_customer())
