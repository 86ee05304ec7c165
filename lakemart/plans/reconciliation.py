"""Every payment accounted for, from the raw export to the revenue by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.inputs import Inputs
from lakemart.plans.silver import clean_export


def revenue_reconciliation(payments: DataFrame, fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """``step_no, step, payment_count, amount``: what each step of the way adds or takes away.

    ``payments`` are as exported. Steps 1 to 3 add up to 4, and 4 and 5 to 6.
    Each step is summed from its own rows, not worked out from the others, so
    that a wrong sum shows. Repeated rows travel as one row with their number.
    """
    counted = payments.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("copies"))
    cleaned = clean_export("order_payments", counted, dedup=False).select("order_id", "payment_value", "copies")
    labels = dim_product.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count(F.lit(1)).alias("labels"))
    # an order counts once in each category of its main product, and once without a category
    times = F.greatest(F.coalesce("labels", F.lit(1)), F.lit(1))
    orders = fact.select("order_id", "product_id").join(labels, "product_id", "left").select("order_id", times.alias("times"))
    rows = cleaned.join(orders, "order_id", "left")
    known = F.col("times").isNotNull()
    steps = {
        "raw": F.col("copies"),
        "repeated_rows": 1 - F.col("copies"),
        "unknown_orders": F.when(known, 0).otherwise(-1),
        "orders": F.when(known, 1).otherwise(0),
        "double_categories": F.when(known, F.col("times") - 1).otherwise(0),
        "categories": F.when(known, F.col("times")).otherwise(0),
    }
    value = F.coalesce("payment_value", F.lit(0))
    sums = [F.sum(n.cast("bigint")).alias(f"{s}_count") for s, n in steps.items()]
    sums += [F.sum(value * n.cast("decimal(18,0)")).alias(f"{s}_amount") for s, n in steps.items()]
    lines = [
        F.struct(
            F.lit(no).alias("step_no"),
            F.lit(s).alias("step"),
            F.coalesce(f"{s}_count", F.lit(0)).cast("bigint").alias("payment_count"),
            F.coalesce(f"{s}_amount", F.lit(0)).cast("decimal(28,2)").alias("amount"),
        )
        for no, s in enumerate(steps, 1)
    ]
    return rows.agg(*sums).select(F.inline(F.array(*lines)))


def revenue_reconciliation_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """:func:`revenue_reconciliation` over the raw exports."""
    inputs = Inputs(spark, export_dir)
    return revenue_reconciliation(inputs.raw("order_payments", ordered=False), inputs.fact(), inputs.dim_product())
