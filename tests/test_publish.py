"""Publishing the fact by date and answering a KPI by path."""

import datetime as dt

from conftest import assert_matches_sql
from lakemart.plans import publish, publish_sql


def test_by_date(spark, duck, exports_dir):
    assert_matches_sql(publish.fact_orders_by_date_write_from(spark, exports_dir), duck, publish_sql.FACT_ORDERS_BY_DATE_WRITE_SQL)


def test_by_path(spark, duck, exports_dir):
    assert_matches_sql(publish.late_order_pct_by_path_from(spark, exports_dir), duck, publish_sql.LATE_ORDER_PCT_BY_PATH_SQL)


def test_rewriting_some_dates_leaves_the_others(spark, tmp_path):
    first, second = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    path, schema = str(tmp_path / "fact"), "order_id string, order_date date"
    publish.write_fact_by_date(spark.createDataFrame([("a", first), ("b", second), ("c", None)], schema), path)
    publish.write_fact_by_date(spark.createDataFrame([("d", second), ("e", second)], schema), path)
    assert {tuple(r) for r in publish.partition_counts(spark, path).collect()} == {(first, 1), (second, 2), (None, 1)}
