"""Reports against independent DuckDB SQL over the same exports."""

from __future__ import annotations

import itertools

import pytest

from conftest import assert_matches_sql
from lakemart.plans import reports
from lakemart.plans import reports_sql as S

CASES = [
    ("state_monthly_revenue", reports.state_monthly_revenue_from, S.STATE_MONTHLY_REVENUE_SQL, False),
    ("running_monthly_revenue", reports.running_monthly_revenue_from, S.RUNNING_MONTHLY_REVENUE_SQL, True),
    ("basket_size_distribution", reports.basket_size_distribution_from, S.BASKET_SIZE_DISTRIBUTION_SQL, True),
    ("order_status_funnel", reports.order_status_funnel_from, S.ORDER_STATUS_FUNNEL_SQL, False),
    ("weekday_hour_orders", reports.weekday_hour_orders_from, S.WEEKDAY_HOUR_ORDERS_SQL, False),
    ("daily_orders_with_holidays", reports.daily_orders_with_holidays_from, S.DAILY_ORDERS_WITH_HOLIDAYS_SQL, False),
    ("late_rate_by_state", reports.late_rate_by_state_from, S.LATE_RATE_BY_STATE_SQL, False),
    ("category_review_scores", reports.category_review_scores_from, S.CATEGORY_REVIEW_SCORES_SQL, False),
    ("payment_type_mix", reports.payment_type_mix_from, S.PAYMENT_TYPE_MIX_SQL, False),
    ("installment_profile", reports.installment_profile_from, S.INSTALLMENT_PROFILE_SQL, True),
    ("review_response_hours", reports.review_response_hours_from, S.REVIEW_RESPONSE_HOURS_SQL, False),
    ("seller_scorecard", reports.seller_scorecard_from, S.SELLER_SCORECARD_SQL, False),
    ("top_sellers", reports.top_sellers_from, S.TOP_SELLERS_SQL, True),
    ("seller_monthly_rank", reports.seller_monthly_rank_from, S.SELLER_MONTHLY_RANK_SQL, False),
    ("seller_customer_state_flows", reports.seller_customer_state_flows_from, S.SELLER_CUSTOMER_STATE_FLOWS_SQL, False),
    ("freight_ratio_by_category", reports.freight_ratio_by_category_from, S.FREIGHT_RATIO_BY_CATEGORY_SQL, False),
    ("repeat_buyers", reports.repeat_buyers_from, S.REPEAT_BUYERS_SQL, False),
    ("customer_cohort_retention", reports.customer_cohort_retention_from, S.CUSTOMER_COHORT_RETENTION_SQL, False),
    ("rfm_scores", reports.rfm_scores_from, S.RFM_SCORES_SQL, False),
    ("category_pairs_in_orders", reports.category_pairs_in_orders_from, S.CATEGORY_PAIRS_IN_ORDERS_SQL, False),
    ("zip_centroids", reports.zip_centroids_from, S.ZIP_CENTROIDS_SQL, False),
    ("delivery_distance_by_state", reports.delivery_distance_by_state_from, S.DELIVERY_DISTANCE_BY_STATE_SQL, False),
    ("holiday_sales_lift", reports.holiday_sales_lift_from, S.HOLIDAY_SALES_LIFT_SQL, False),
    ("seller_shipping_breaches", reports.seller_shipping_breaches_from, S.SELLER_SHIPPING_BREACHES_SQL, False),
    ("product_size_freight", reports.product_size_freight_from, S.PRODUCT_SIZE_FREIGHT_SQL, False),
    ("geo_spelling_variants", reports.geo_spelling_variants_from, S.GEO_SPELLING_VARIANTS_SQL, False),
    ("seller_delivery_performance", reports.seller_delivery_performance_from, S.SELLER_DELIVERY_PERFORMANCE_SQL, False),
]


@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, duck, exports_dir, name, fn, sql, ordered):
    assert_matches_sql(fn(spark, exports_dir), duck, sql, ordered=ordered)


def test_frequent_category_sets_brute_force(spark, duck, exports_dir):
    """Every set meeting the support threshold, checked by enumerating all subsets."""
    import math

    baskets = [set(r[1]) for r in duck.sql(
        f"WITH {S.BASKETS_CTE} SELECT order_id, list(cat) FROM b GROUP BY 1"
    ).fetchall()]
    n = len(baskets)
    threshold = max(2, math.ceil(0.0005 * n))
    counts: dict[tuple, int] = {}
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    expected = sorted((list(k), len(k), c) for k, c in counts.items() if c >= threshold)
    got = reports.frequent_category_sets_from(spark, exports_dir).collect()
    actual = sorted((list(r["items"]), r["size"], r["support_count"]) for r in got)
    assert actual == expected
    for r in got:
        assert abs(r["support"] - r["support_count"] / n) < 1e-12
