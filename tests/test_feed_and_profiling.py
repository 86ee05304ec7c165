"""Status-feed and profiling queries against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from lakemart.plans import feed, feed_sql, profiling, profiling_sql

CASES = [
    ("feed_event_dedup", feed.feed_event_dedup_from, feed_sql.FEED_EVENT_DEDUP_SQL),
    ("status_lead_times", feed.status_lead_times_from, feed_sql.STATUS_LEAD_TIMES_SQL),
    ("landing_lag_profile", feed.landing_lag_profile_from, feed_sql.LANDING_LAG_PROFILE_SQL),
    ("order_feed_upsert", feed.order_feed_upsert_from, feed_sql.ORDER_FEED_UPSERT_SQL),
    ("export_feed_reconciliation", feed.export_feed_reconciliation_from, feed_sql.EXPORT_FEED_RECONCILIATION_SQL),
    ("duplicate_row_report", profiling.duplicate_row_report_from, profiling_sql.DUPLICATE_ROW_REPORT_SQL),
    ("key_duplicate_report", profiling.key_duplicate_report_from, profiling_sql.KEY_DUPLICATE_REPORT_SQL),
    ("orphan_reference_report", profiling.orphan_reference_report_from, profiling_sql.ORPHAN_REFERENCE_REPORT_SQL),
    ("order_timestamp_parse", profiling.order_timestamp_parse_from, profiling_sql.ORDER_TIMESTAMP_PARSE_SQL),
    ("clean_order_reviews", profiling.clean_order_reviews_from, profiling_sql.CLEAN_ORDER_REVIEWS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, exports_dir, name, fn, sql):
    assert_matches_sql(fn(spark, exports_dir), duck, sql)
