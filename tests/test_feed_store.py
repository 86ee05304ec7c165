"""The status feed: merge order independence, repeats, recovery, and streaming restarts.

Feed rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lakemart.plans import feed
from lakemart.plans.feed import FeedStore, order_feed_current
from lakemart.sources.lake import KeyedDeltaTable, matching
from lakemart.streaming import feed_streams as S

T = dt.datetime
SCHEMA = S.FEED_SCHEMA
ROWS = [
    ("e1", "o1", "s1", "created", T(2018, 1, 1, 10), T(2018, 1, 1, 10, 5)),
    ("e2", "o1", "s1", "approved", T(2018, 1, 1, 12), T(2018, 1, 1, 12, 5)),
    ("e3", "o1", None, " SHIPPED\t", T(2018, 1, 3, 9), T(2018, 1, 3, 9, 1)),
    ("e2", "o1", "s1", "approved", T(2018, 1, 1, 12), T(2018, 1, 9, 0, 0)),
    ("e4", "o2", "s2", "created", T(2018, 1, 2, 8), T(2018, 1, 2, 8, 1)),
    ("e5", "o2", "s2", "Delivered", T(2018, 1, 5, 8), T(2018, 1, 5, 8, 1)),
    ("e6", "o2", "s2", "canceled", T(2018, 1, 5, 8), T(2018, 1, 5, 8, 1)),
    ("e6", "o2", "s2", "canceled", T(2018, 1, 5, 8), T(2018, 1, 5, 8, 1)),
    ("e7", "o3", None, "created", T(2018, 1, 4, 8), T(2018, 2, 4, 8)),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_status_rules(spark):
    cur = {r["order_id"]: r for r in order_feed_current(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert cur["o1"]["order_status"] == "shipped" and cur["o1"]["seller_id"] == "s1" and cur["o1"]["event_count"] == 3
    assert cur["o2"]["order_status"] == "canceled" and cur["o2"]["event_count"] == 3
    assert cur["o3"]["seller_id"] is None and cur["o1"]["first_status_ts"] == T(2018, 1, 1, 10)


def test_merge_order_independent_and_repeatable(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    one_shot = _rows(order_feed_current(df))
    a = FeedStore(spark, tempfile.mkdtemp(prefix="feed-a-"))
    b = FeedStore(spark, tempfile.mkdtemp(prefix="feed-b-"))
    early, late = df.where(F.col("landed_ts") < T(2018, 1, 4)), df.where(F.col("landed_ts") >= T(2018, 1, 4))
    a.merge(early)
    a.merge(late)
    b.merge(late)
    b.merge(early)
    assert _rows(a.read()) == one_shot == _rows(b.read())
    assert a.merge(late) == 0 and _rows(a.read()) == one_shot


def test_merge_recovers_after_stop_between_writes(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store = FeedStore(spark, tempfile.mkdtemp(prefix="feed-c-"))
    store.merge(df.where(F.col("order_id") == "o1"))
    # events of a second landing are stored, but the run stops before the state write
    rest = df.where(F.col("order_id") != "o1")
    rest.dropDuplicates(["event_id"]).write.mode("overwrite").parquet(store._batch_path(2))
    assert store.merge(rest) == 0
    assert _rows(store.read()) == _rows(order_feed_current(df))


_LANDED = [1_500_000_000]


def _land(spark, rows, folder, name):
    """Drop one feed file into the landing folder, later than every earlier one."""
    tmp = os.path.join(folder, "_tmp_" + name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(tmp, part), target)
    _LANDED[0] += 60
    os.utime(target, (_LANDED[0], _LANDED[0]))


def test_stream_upsert_resumes_after_restart(spark):
    root = tempfile.mkdtemp(prefix="feed-stream-")
    land = os.path.join(root, "land")
    os.makedirs(land)
    store, cp = os.path.join(root, "store"), os.path.join(root, "cp")
    _land(spark, ROWS[:3], land, "a")
    _land(spark, ROWS[3:6], land, "b")
    S.stream_order_feed_upsert(spark, land, store, cp, files_per_batch=1)
    _land(spark, ROWS[6:], land, "c")
    out = S.stream_order_feed_upsert(spark, land, store, cp, files_per_batch=1)
    assert _rows(out) == _rows(order_feed_current(spark.createDataFrame(ROWS, SCHEMA)))


def test_stream_counts_resume_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="feed-counts-")
    land = os.path.join(root, "land")
    os.makedirs(land)
    out, cp = os.path.join(root, "out"), os.path.join(root, "cp")
    _land(spark, ROWS[:4], land, "a")
    S.stream_purchase_counts(spark, land, out, cp, files_per_batch=1)
    _land(spark, ROWS[4:], land, "b")
    _land(spark, ROWS[:2], land, "c")
    got = {r["window_start"]: r["order_count"] for r in S.stream_purchase_counts(spark, land, out, cp, files_per_batch=1).collect()}
    assert got == {T(2018, 1, 1, 10): 1, T(2018, 1, 2, 8): 1, T(2018, 1, 4, 8): 1}


def test_watermark_drops_late_events(spark):
    """An event older than the watermark is dropped; lateness is judged against the
    watermark of the batch before, as Spark does with chained stateful operators."""
    root = tempfile.mkdtemp(prefix="feed-wm-")
    land = os.path.join(root, "land")
    os.makedirs(land)
    _land(spark, [("a1", "x1", None, "created", T(2018, 1, 1, 10, 30), T(2018, 1, 1, 10, 31)),
                  ("a2", "x2", None, "created", T(2018, 1, 1, 15, 0), T(2018, 1, 1, 15, 1))], land, "a")
    _land(spark, [("a4", "x4", None, "created", T(2018, 1, 2, 9, 0), T(2018, 1, 2, 9, 1))], land, "b")
    _land(spark, [("a3", "x3", None, "created", T(2018, 1, 1, 10, 45), T(2018, 1, 2, 16, 0))], land, "c")
    got = {r["window_start"]: r["order_count"] for r in S.stream_watermarked_hourly_counts(
        spark, land, os.path.join(root, "out"), os.path.join(root, "cp"), files_per_batch=1).collect()}
    assert got == {T(2018, 1, 1, 10): 1, T(2018, 1, 1, 15): 1}


def test_earlier_landed_copy_wins_in_any_merge_order(spark):
    """A re-sent copy that differs: the copy that landed first counts, whichever is merged first."""
    first = [("r1", "o9", "s9", "approved", T(2018, 3, 1, 10), T(2018, 3, 1, 11))]
    resent = [("r1", "o9", "s9", "canceled", T(2018, 3, 1, 10), T(2018, 3, 5, 11))]
    one_shot = _rows(order_feed_current(spark.createDataFrame(first + resent, SCHEMA)))
    store = FeedStore(spark, tempfile.mkdtemp(prefix="feed-r-"))
    store.merge(spark.createDataFrame(resent, SCHEMA))
    store.merge(spark.createDataFrame(first, SCHEMA))
    assert _rows(store.read()) == one_shot
    assert store.read().first()["order_status"] == "approved"
    assert store.merge(spark.createDataFrame(resent, SCHEMA)) == 0


def test_new_events_are_added_without_reading_earlier_ones_again(spark, monkeypatch):
    looked_up = []
    monkeypatch.setattr(feed, "matching", lambda rows, keys, columns, *how: looked_up.append(columns) or matching(rows, keys, columns, *how))
    df = spark.createDataFrame(ROWS, SCHEMA)
    store = FeedStore(spark, tempfile.mkdtemp(prefix="feed-n-"))
    for landing in (df.where("landed_ts < '2018-01-03'"), df.where("landed_ts >= '2018-01-03'")):
        store.merge(landing)
    assert looked_up == [] and _rows(store.read()) == _rows(order_feed_current(df))


def test_backlog_adds_each_landing_to_the_orders(spark, monkeypatch):
    def again(*_):
        raise AssertionError("orders were summarised again although every event is new")

    monkeypatch.setattr(FeedStore, "_summarise_again", again)
    events = [(f"b{i}", f"o{i % 3}", None if i % 2 else f"s{i}", "shipped", T(2018, 1, 1 + i), T(2018, 1, 2 + i)) for i in range(12)]
    df = spark.createDataFrame(events, SCHEMA)
    store = FeedStore(spark, tempfile.mkdtemp(prefix="feed-b-"))
    assert store.merge_in_order(df, landings=4) == 12
    assert len(store._batches()) == 4 and _rows(store.read()) == _rows(order_feed_current(df))


def test_merge_in_order_of_landing(spark):
    df = spark.createDataFrame([*ROWS, ("e8", "o3", "s3", "approved", T(2018, 1, 5, 8), None)], SCHEMA)
    store = FeedStore(spark, tempfile.mkdtemp(prefix="feed-o-"))
    assert store.merge_in_order(df, landings=3) == 8
    assert len(store._batches()) > 1 and _rows(store.read()) == _rows(order_feed_current(df))


def test_merging_sorts_only_what_a_landing_touches(spark):
    """Looking up keys filters the stored rows before their newest row is chosen."""
    table = KeyedDeltaTable(spark, tempfile.mkdtemp(prefix="keyed-"), ["k"])
    table.write_delta(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string"))
    table.write_delta(spark.createDataFrame([(1, "d")], "k int, v string"))
    some = table.read(keys=spark.createDataFrame([(1,), (None,)], "k int"))
    assert sorted(r["v"] for r in some.collect()) == ["c", "d"]
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")
    assert sorted(r["v"] for r in table.read(before=2).collect()) == ["a", "b", "c"]


def test_late_alerts_are_raised_once(spark):
    root = tempfile.mkdtemp(prefix="feed-alerts-")
    land = os.path.join(root, "land")
    os.makedirs(land)
    headers = spark.createDataFrame([(o, T(2018, 1, 4)) for o in ("o2", "o4", "o5")], "order_id string, order_estimated_delivery_date timestamp_ntz")

    def run():
        found = S.stream_late_delivery_alerts(spark, land, headers, os.path.join(root, "state"), os.path.join(root, "cp"), files_per_batch=1)
        return sorted((r["order_id"], r["delivered_ts"]) for r in found.collect())

    _land(spark, ROWS, land, "a")
    assert run() == [("o2", T(2018, 1, 5, 8))]
    assert run() == []
    _land(spark, [ROWS[5], ("f1", "o4", None, "delivered", T(2018, 1, 6), T(2018, 1, 6)), ("f2", "o5", None, "delivered", T(2018, 1, 6), T(2018, 1, 6))], land, "b")
    _land(spark, [("f3", "o5", None, "delivered", T(2018, 1, 3), T(2018, 1, 7))], land, "c")
    assert run() == [("o4", T(2018, 1, 6))]


def test_stalled_orders_count_late_events_after_restart(spark):
    root = tempfile.mkdtemp(prefix="feed-stalled-")
    land = os.path.join(root, "land")
    os.makedirs(land)

    def run():
        return {r["order_id"] for r in S.stream_stalled_orders(spark, land, os.path.join(root, "state"), os.path.join(root, "cp")).collect()}

    approved = [(f"g{i}", f"p{i}", None, "approved", T(2018, 1, 1), T(2018, 1, 1)) for i in (1, 2)]
    _land(spark, [*approved, ("g3", "p3", None, "created", T(2018, 2, 1), T(2018, 2, 1))], land, "a")
    assert run() == {"p1", "p2"}
    _land(spark, [("g4", "p1", None, "shipped", T(2018, 1, 3), T(2018, 3, 1))], land, "b")
    assert run() == {"p2"}
