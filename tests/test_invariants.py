"""Invariants of the star schema over the sf0.01 exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakemart.plans import star
from lakemart.plans.silver import clean_export
from lakemart.sources.tables import Exports


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_survives_repartitioning(spark, exports_dir):
    """File order travels with each row, so reshuffled inputs give the same fact."""
    ex = Exports(spark, exports_dir)

    def load(parts):
        raw = {t: ex.raw(t) for t in ("order_headers", "order_lines", "order_payments", "order_reviews")}
        if parts:
            raw = {t: df.repartition(parts, F.rand(seed=3)) for t, df in raw.items()}
        return star.fact_orders(
            clean_export("order_headers", raw["order_headers"], dedup=False),
            clean_export("order_lines", raw["order_lines"]),
            clean_export("order_payments", raw["order_payments"]),
            clean_export("order_reviews", raw["order_reviews"]),
        )

    assert _rows(load(None)) == _rows(load(7))


def test_one_row_per_order_and_payments_conserved(spark, exports_dir):
    ex = Exports(spark, exports_dir)
    fact = star.fact_orders_from(spark, exports_dir)
    assert fact.count() == fact.select("order_id").distinct().count()
    orders = clean_export("order_headers", ex.raw("order_headers"), dedup=False).select("order_id").distinct()
    pays = clean_export("order_payments", ex.raw("order_payments")).join(orders, "order_id", "left_semi")
    paid = pays.agg(F.sum("payment_value")).first()[0]
    assert fact.agg(F.sum("payment_value")).first()[0] == paid
