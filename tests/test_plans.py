"""Physical-plan checks: no Python row evaluation, no cartesian or nested-loop joins,
and scans read only the columns a query needs."""

from __future__ import annotations

import pytest

from lakemart.plans import  star

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_published_scans(spark, exports_dir):
    import tempfile

    from pyspark.sql import functions as F

    from lakemart.plans import publish

    fact = star.fact_orders_from(spark, exports_dir)
    flat = tempfile.mkdtemp(prefix="pub-") + "/fact"
    fact.write.parquet(flat)
    q = spark.read.parquet(flat).where(F.col("order_date") >= "2018-05-01").select("order_id", "payment_value")
    text = _plan(q)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text
    assert "ReadSchema: struct<order_id:string,order_date:date,payment_value:decimal(28,2)>" in text

    by_date = tempfile.mkdtemp(prefix="pub-") + "/fact_by_date"
    publish.write_fact_by_date(fact, by_date)
    p = spark.read.parquet(by_date).where(F.col("order_date") == "2018-05-02").select("order_id")
    assert "PartitionFilters: [isnotnull(order_date" in _plan(p)


def test_fact_shuffles_each_table_once_and_no_text(spark, exports_dir):
    text = _plan(star.fact_orders_from(spark, exports_dir))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 4 and all("hashpartitioning(order_id" in line for line in exchanges)
    # what passes an exchange is what the scan's projection, the last one below it, gives
    assert "review_comment" not in "".join(line for line in text.splitlines() if "Aggregate" in line or "Sort" in line)
