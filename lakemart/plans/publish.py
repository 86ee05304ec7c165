"""Publishing the order fact for readers that prune by date or query by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources.lake import write_keyed


def write_fact_by_date(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by ``order_date``; only dates present are replaced.

    Orders without a date land in Spark's default NULL partition. Rows are
    rebalanced by date before the write: small dates share a task, and
    adaptive execution splits a large one (or a large NULL date) over as many
    tasks as its size needs.
    """
    write_keyed(fact.hint("rebalance", F.col("order_date")), path, "order_date")


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Orders per ``order_date`` partition as read back from the written table."""
    return spark.read.parquet(path).groupBy(F.col("order_date").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def fact_orders_by_date_write_from(spark, export_dir: str) -> DataFrame:
    """Build the fact, publish it partitioned by date, and count what was written."""
    from lakemart.plans.inputs import Inputs
    from lakemart.session import scratch_dir

    path = scratch_dir(spark, "fact-by-date")
    write_fact_by_date(Inputs(spark, export_dir).fact(), path)
    return partition_counts(spark, path)


def late_order_pct_by_path_from(spark, export_dir: str) -> DataFrame:
    """Publish the fact as Parquet, then answer the late-order KPI by naming its path."""
    from lakemart.plans.inputs import Inputs
    from lakemart.plans.views import late_pct_by_path
    from lakemart.session import scratch_dir

    path = scratch_dir(spark, "fact-orders")
    Inputs(spark, export_dir).fact().write.mode("overwrite").parquet(path)
    return late_pct_by_path(spark, path)
