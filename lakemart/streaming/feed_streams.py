"""Structured Streaming jobs over the order status feed.

The feed lands as Parquet files in a folder, in arrival order. Each job reads
it with ``readStream``, keeps its progress in a checkpoint folder, and
writes through ``foreachBatch`` into a Parquet table whose writes are
idempotent per batch, so a job stopped after any batch and started again
from its checkpoint ends with the same table: nothing counted twice, nothing
lost. Runs use ``availableNow``: consume what has landed, then stop.

Stateful work uses Spark's state store (dedup, aggregation, watermarks);
``lakemart.session.build_session`` configures the RocksDB provider, which
keeps large state on local disk and checkpoints it with the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.feed import CLOSING_STEPS, FeedStore, normalize_status
from lakemart.sources import lake as L
from lakemart.sources.lake import KeyedDeltaTable

FEED_SCHEMA = (
    "event_id string, order_id string, seller_id string, order_status string, "
    "status_ts timestamp_ntz, landed_ts timestamp_ntz"
)



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder as a stream; files are taken in arrival order."""
    r = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing_dir)


def run_until_caught_up(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], mode: str = "update", name: str | None = None) -> None:
    """Process everything that has landed, batch by batch, then stop."""
    w = df.writeStream.outputMode(mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _upsert_into(spark: SparkSession, root: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """Sink for update-mode results: each batch appends the new rows of its keys.

    The delta's sequence number is the batch id, so a batch replayed after a
    restart rewrites the same delta instead of adding another.
    """
    table = KeyedDeltaTable(spark, root, key)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_delta(batch, seq=batch_id + 1)

    return write


def _merge_into(
    spark: SparkSession, root: str, summarise: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Sink that keeps one summary row per order in a keyed table, without streaming state.

    ``summarise`` turns a batch of events into rows per order; ``combine``
    merges rows of one order, and must give the same however often a row takes
    part, so that a replayed batch changes nothing. A batch reads and writes
    the summaries of its own orders only.
    """
    table = KeyedDeltaTable(spark, root, ["order_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = summarise(batch).persist()
        known = table.read(keys=rows, before=batch_id + 1)
        table.write_delta(rows if known is None else combine(rows.unionByName(known)), seq=batch_id + 1)
        rows.unpersist()

    return write


def utc_instant(ntz: Column) -> Column:
    """A zone-less wall-clock time as the UTC instant with the same digits."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz))


def wall_clock(instant: Column) -> Column:
    """Inverse of :func:`utc_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def stream_order_feed_upsert(spark: SparkSession, landing_dir: str, store_root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge every landed batch into the current-status store; returns the store table."""
    store = FeedStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    run_until_caught_up(read_feed_stream(spark, landing_dir, files_per_batch), checkpoint, merge, mode="append")
    return store.read()


def stream_purchase_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct created orders per purchase hour; late events update earlier hours.

    ``out_dir`` holds a :class:`KeyedDeltaTable`: a batch writes only the hours it changed.
    """
    s = read_feed_stream(spark, landing_dir, files_per_batch)
    created = s.where(normalize_status("order_status") == "created").select(
        F.window("status_ts", "1 hour").alias("w"), "order_id"
    )
    counts = created.dropDuplicates(["w", "order_id"]).groupBy("w").agg(F.count(F.lit(1)).alias("order_count"))
    result = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_count"
    )
    run_until_caught_up(result, checkpoint, _upsert_into(spark, out_dir, ["window_start"]), mode="update")
    counted = KeyedDeltaTable(spark, out_dir, ["window_start"]).read()
    if counted is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, order_count bigint")
    return counted


def stream_seller_daily_shipments(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct orders shipped per seller and day.

    Repeats are removed on (seller, day, order), which spreads even one very
    large seller over many state partitions; the count per (seller, day) is
    then partially aggregated before its shuffle.
    """
    s = read_feed_stream(spark, landing_dir, files_per_batch)
    shipped = s.where((normalize_status("order_status") == "shipped") & F.col("seller_id").isNotNull()).select(
        "seller_id", F.to_date("status_ts").alias("ship_date"), "order_id"
    )
    counts = shipped.dropDuplicates(["seller_id", "ship_date", "order_id"]).groupBy("seller_id", "ship_date").agg(
        F.count(F.lit(1)).alias("shipped_orders")
    )
    run_until_caught_up(counts, checkpoint, _upsert_into(spark, out_dir, ["seller_id", "ship_date"]), mode="update")
    counted = KeyedDeltaTable(spark, out_dir, ["seller_id", "ship_date"]).read()
    if counted is None:
        return spark.createDataFrame([], "seller_id string, ship_date date, shipped_orders bigint")
    return counted


def stream_watermarked_hourly_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None, lateness: str = "2 hours"
) -> DataFrame:
    """Created orders per hour; events later than the watermark are dropped.

    Each hour is emitted once, when the watermark passes its end, and its
    state is then released; the last open hours stay in state until later
    events arrive. Repeats are removed within the watermark.
    """
    s = read_feed_stream(spark, landing_dir, files_per_batch)
    created = (
        s.where(normalize_status("order_status") == "created")
        .select("order_id", utc_instant(F.col("status_ts")).alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["order_id"])
    )
    counts = created.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("order_count"))
    result = counts.select(
        wall_clock(F.col("w.start")).alias("window_start"), wall_clock(F.col("w.end")).alias("window_end"), "order_count"
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:08d}")

    run_until_caught_up(result, checkpoint, append, mode="append")
    if not L.exists(spark, out_dir):
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, order_count bigint")
    return spark.read.parquet(out_dir).drop("batch")


def stream_late_delivery_alerts(
    spark: SparkSession, landing_dir: str, first_headers: DataFrame, state_root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """One alert per order delivered after its estimate, each returned by one run only.

    Every order's earliest delivery is kept under ``state_root``. Once all that
    has landed is read, late orders without an alert so far are added to the
    alerts kept beside it and returned. So a run after a restart gives new
    alerts only, and a delivery event sent again changes nothing.
    """

    def earliest(rows: DataFrame) -> DataFrame:
        least = rows.groupBy("order_id").agg(F.min(F.struct("delivered_ts", "seller_id")).alias("d"))
        return least.select("order_id", "d.delivered_ts", "d.seller_id")

    def deliveries(events: DataFrame) -> DataFrame:
        delivered = events.where(normalize_status("order_status") == "delivered")
        return earliest(delivered.select("order_id", F.col("status_ts").alias("delivered_ts"), "seller_id"))

    kept, raised = f"{state_root}/deliveries", KeyedDeltaTable(spark, f"{state_root}/alerts", ["order_id"])
    feed = read_feed_stream(spark, landing_dir, files_per_batch)
    run_until_caught_up(feed, checkpoint, _merge_into(spark, kept, deliveries, earliest), mode="append")
    state = KeyedDeltaTable(spark, kept, ["order_id"]).read()
    if state is None:
        return spark.createDataFrame(
            [], "order_id string, seller_id string, delivered_ts timestamp_ntz, estimated_ts timestamp_ntz, hours_late double"
        )
    alerts, before = late_delivery_alerts(state, first_headers), raised.read()
    if before is not None:
        alerts = L.matching(alerts, before, ["order_id"], "left_anti")
    return raised.changes(raised.write_delta(alerts))


def late_delivery_alerts(deliveries: DataFrame, first_headers: DataFrame) -> DataFrame:
    """Orders whose earliest delivery is strictly after their estimated date."""
    from lakemart.functions.temporal import elapsed_hours

    est = first_headers.where(F.col("order_estimated_delivery_date").isNotNull()).select(
        "order_id", F.col("order_estimated_delivery_date").alias("estimated_ts")
    )
    j = deliveries.join(est, "order_id")
    return j.where(F.col("delivered_ts") > F.col("estimated_ts")).select(
        "order_id", "seller_id", "delivered_ts", "estimated_ts", elapsed_hours("estimated_ts", "delivered_ts").alias("hours_late")
    )


def stream_stalled_orders(
    spark: SparkSession, landing_dir: str, state_root: str, checkpoint: str, files_per_batch: int | None = None, days: int = 7
) -> DataFrame:
    """Orders approved but not shipped, delivered or cancelled within ``days`` days.

    Per order a keyed table holds the first approval, the first closing event
    and the latest event time. Every batch is merged into it, so late events
    count; orders are judged against the latest event time of the whole feed.
    """
    st = normalize_status("order_status")

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(
            F.min("approved_ts").alias("approved_ts"), F.min("closed_ts").alias("closed_ts"), F.max("last_ts").alias("last_ts")
        )

    def summarise(events: DataFrame) -> DataFrame:
        return combine(
            events.select(
                "order_id",
                F.when(st == "approved", F.col("status_ts")).alias("approved_ts"),
                F.when(st.isin(*CLOSING_STEPS), F.col("status_ts")).alias("closed_ts"),
                F.col("status_ts").alias("last_ts"),
            )
        )

    feed = read_feed_stream(spark, landing_dir, files_per_batch)
    run_until_caught_up(feed, checkpoint, _merge_into(spark, state_root, summarise, combine), mode="append")
    state = KeyedDeltaTable(spark, state_root, ["order_id"]).read()
    if state is None:
        return spark.createDataFrame([], "order_id string, approved_ts timestamp_ntz, deadline_ts timestamp_ntz")
    return stalled_orders(state, days)


def stalled_orders(per_order: DataFrame, days: int = 7) -> DataFrame:
    """Stalled orders from per-order (approved_ts, closed_ts, last_ts).

    The feed's latest event time is one aggregated value, read once and
    compared as a literal.
    """
    now = per_order.agg(F.max("last_ts").alias("_now")).first()["_now"]
    deadline = F.timestamp_add("DAY", F.lit(days), F.col("approved_ts"))
    cand = per_order.where(F.col("approved_ts").isNotNull()).select(
        "order_id", "approved_ts", deadline.alias("deadline_ts"), "closed_ts"
    )
    if now is None:
        return cand.where(F.lit(False)).select("order_id", "approved_ts", "deadline_ts")
    return cand.where(
        (F.col("closed_ts").isNull() | (F.col("closed_ts") > F.col("deadline_ts")))
        & (F.col("deadline_ts") <= F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))
    ).select("order_id", "approved_ts", "deadline_ts")
