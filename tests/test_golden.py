"""The five-order fixture from raw rows to the fact and every KPI.

Expected values are worked out by hand from the rules: file order decides
"first", empty groups sum to 0 but childless orders stay NULL, durations
floor, undelivered orders are not late, and NULLs sort last.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import golden
from lakemart.plans import star


@pytest.fixture(scope="module")
def model(spark):
    t = golden(spark)
    fact = star.fact_orders(t["orders"], t["items"], t["payments"], t["reviews"])
    return {
        "fact": fact,
        "dim_customer": star.dim_customer(t["customers"]),
        "dim_product": star.dim_product(t["products"], t["translation"]),
        "dim_date": star.dim_date(t["orders"]),
    }


def D(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


def test_fact(model):
    got = {r["order_id"]: r.asDict() for r in model["fact"].collect()}
    expected = {
        "o1": ("p2", "s2", dt.date(2018, 1, 1), 2, D(100), D(10), D(110), 3, "card, voucher", 4.5, False, 1),
        "o2": ("p1", "s1", dt.date(2018, 1, 15), 2, D(50), D(5), D(55), 1, "slip", 1.0, True, 4),
        "o3": (None, None, dt.date(2018, 2, 1), None, None, None, D(20), 1, "", None, False, None),
        "o4": ("p3", "s3", dt.date(2018, 2, 1), 1, D(0), D(2), D(0), 1, "slip", None, False, -1),
        "o5": (None, None, None, None, None, None, None, None, None, None, False, None),
    }
    cols = ["product_id", "seller_id", "order_date", "item_count", "product_amount", "freight_amount", "payment_value",
            "payment_installments", "payment_types", "review_score", "is_late", "delivery_days"]
    assert set(got) == set(expected)
    for oid, exp in expected.items():
        assert tuple(got[oid][c] for c in cols) == exp, oid
    assert list(model["fact"].columns) == list(star.FACT_COLUMNS)


def test_dim_date(model):
    rows = [(r["date"], r["day_name"]) for r in model["dim_date"].collect()]
    assert rows == [(dt.date(2018, 1, 1), "Monday"), (dt.date(2018, 1, 15), "Monday"), (dt.date(2018, 2, 1), "Thursday")]
