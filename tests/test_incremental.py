"""Keyed delta tables and the incrementally maintained fact (rows made up for the tests)."""

from __future__ import annotations

import tempfile

from fixtures import golden
from lakemart.plans import star
from lakemart.plans.incremental import IncrementalFact
from lakemart.sources.lake import KeyedDeltaTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_delta_table_latest_row_per_key(spark):
    t = KeyedDeltaTable(spark, tempfile.mkdtemp(prefix="delta-"), ["k"], compact_every=3)
    schema = "k string, v int"
    t.write_delta(spark.createDataFrame([("a", 1), ("b", 1)], schema))
    t.write_delta(spark.createDataFrame([("a", 2)], schema), deleted_keys=spark.createDataFrame([("b",)], "k string"))
    assert _rows(t.read()) == [("a", 2)]
    again = t.write_delta(spark.createDataFrame([("c", 3)], schema), seq=2)
    assert again == 2
    assert _rows(t.read()) == [("a", 1), ("b", 1), ("c", 3)]
    for i in range(3):
        t.write_delta(spark.createDataFrame([("d", i)], schema))
    assert t._latest_base() is not None
    assert _rows(t.read()) == [("a", 1), ("b", 1), ("c", 3), ("d", 2)]


def test_incremental_fact_equals_rebuild(spark):
    g = golden(spark)
    store = IncrementalFact(spark, tempfile.mkdtemp(prefix="incr-"))
    first = {k: v for k, v in g.items() if k in ("orders", "items", "payments", "reviews")}
    partial = dict(first)
    partial["orders"] = first["orders"].where("order_id <> 'o2'")
    partial["payments"] = first["payments"].where("order_id <> 'o1'")
    assert store.apply(**partial) > 0
    changed = store.apply(**first)
    assert changed == 2
    assert _rows(store.read()) == _rows(star.fact_orders(**first))
    assert store.apply(**first) == 0
    fewer = dict(first)
    fewer["orders"] = first["orders"].where("order_id <> 'o3'")
    store.apply(**fewer)
    assert _rows(store.read()) == _rows(star.fact_orders(**fewer))
