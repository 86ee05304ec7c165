"""The sellers' order status feed: dedup, current status, lead times and lag.

Feed rows can land late, be re-sent with the same ``event_id`` or be repeated
exactly. Statuses are compared trimmed and lower-cased. The current status
of an order is that of its event with the greatest ``status_ts``; on equal
times the later step of the order's life wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.aggregates import count_true
from lakemart.functions.temporal import MICROS_PER_DAY, elapsed_hours, elapsed_micros
from lakemart.functions.text import trim_unicode
from lakemart.operators.clean import dedup_by_key
from lakemart.sources.lake import KeyedDeltaTable, create_marker, exists, is_complete, list_dirs, matching

# Steps of an order's life, in order; used to break ties on equal status_ts.
STATUS_STEPS = ("created", "approved", "invoiced", "shipped", "delivered", "canceled", "unavailable")

# Statuses that end the wait after approval.
CLOSING_STEPS = ("shipped", "delivered", "canceled", "unavailable")

FEED_COLUMNS = ("event_id", "order_id", "seller_id", "order_status", "status_ts", "landed_ts")

# Marks a stored landing none of whose events was stored before.
ONLY_NEW = "_only_new"


def normalize_status(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(trim_unicode(c))


def step_rank(status: Column) -> Column:
    """1-based position of a normalised status in :data:`STATUS_STEPS`; 0 if unknown."""
    return F.array_position(F.array(*[F.lit(s) for s in STATUS_STEPS]), status).cast("int")


def dedup_events(updates: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy that landed first, columns as stored."""
    return dedup_by_key(updates.select(*FEED_COLUMNS), ["event_id"], order=F.col("landed_ts")).select(*FEED_COLUMNS)


def summarise(events: DataFrame) -> DataFrame:
    """Per order: its winning event, first time, distinct events and latest known seller.

    ``events`` must already be one row per ``event_id``. Everything is one
    aggregation with map-side partial aggregates, so an order with very many
    events never gathers them in one place.
    """
    e = events.select(
        "order_id",
        "event_id",
        "seller_id",
        "status_ts",
        normalize_status("order_status").alias("status"),
    ).withColumn("_rank", step_rank(F.col("status")))
    sold = F.struct("status_ts", "_rank", "event_id", "seller_id")
    return e.groupBy("order_id").agg(
        F.max(F.struct("status_ts", "_rank", "event_id", "status", "seller_id")).alias("latest"),
        F.min("status_ts").alias("first_status_ts"),
        F.count("event_id").alias("event_count"),
        F.max(F.when(F.col("seller_id").isNotNull(), sold)).alias("sold"),
    )


def combine(summaries: DataFrame) -> DataFrame:
    """One summary per order from summaries of different events."""
    return summaries.groupBy("order_id").agg(
        F.max("latest").alias("latest"),
        F.min("first_status_ts").alias("first_status_ts"),
        F.sum("event_count").alias("event_count"),
        F.max("sold").alias("sold"),
    )


def status_columns(summaries: DataFrame) -> DataFrame:
    """The current-status table's columns of :func:`summarise`'s rows."""
    return summaries.select(
        "order_id",
        F.col("latest.status").alias("order_status"),
        F.col("latest.status_ts").alias("status_ts"),
        "first_status_ts",
        "event_count",
        F.coalesce("latest.seller_id", "sold.seller_id").alias("seller_id"),
    )


def current_status(events: DataFrame) -> DataFrame:
    """Per order: winning status and time, first time, distinct events, seller."""
    return status_columns(summarise(events))


def order_feed_current(updates: DataFrame) -> DataFrame:
    """The current-status table over every feed row, computed in one pass."""
    return current_status(dedup_events(updates))


class FeedStore:
    """A persistent current-status table kept up to date by merging feed landings.

    Layout under ``root``: ``events/batch=<n>/`` holds the first copy of each
    new event of landing ``n``; ``orders/`` is a keyed delta table of
    :func:`summarise`'s rows, whose delta ``n`` holds the orders that landing
    ``n`` touched. A merge writes the new events first and then the delta; if
    it stops in between, the next merge finishes the orders before doing
    anything else. New events are added to their orders' summaries; only where
    an event turns up that landed before its stored copy are the orders
    concerned summarised again from all their events. Merging a landing twice
    finds no new event and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = KeyedDeltaTable(spark, f"{self.root}/orders", ["order_id"])

    def _batches(self) -> list[int]:
        out = []
        for d in list_dirs(self.spark, f"{self.root}/events"):
            if d.startswith("batch=") and is_complete(self.spark, f"{self.root}/events/{d}"):
                out.append(int(d.split("=", 1)[1]))
        return sorted(out)

    def _batch_path(self, n: int) -> str:
        return f"{self.root}/events/batch={n:08d}"

    def _stored(self) -> DataFrame | None:
        """Stored copies of events; an event has several if an earlier-landed copy came in later."""
        paths = [self._batch_path(n) for n in self._batches()]
        return self.spark.read.parquet(*paths) if paths else None

    def _catch_up(self) -> None:
        done = self.state.last_seq()
        pending = [self._batch_path(n) for n in self._batches() if n > done]
        if not pending:
            return
        added = self.spark.read.parquet(*pending)
        again = recomputed = gone = None
        if not all(exists(self.spark, f"{path}/{ONLY_NEW}") for path in pending):
            again, recomputed = self._summarise_again(added)
            gone = matching(again, recomputed, ["order_id"], "left_anti")
            added = matching(added, again, ["order_id"], "left_anti")
        rows = summarise(added).persist()
        known = self.state.read(keys=rows)
        changed = rows if known is None else combine(rows.unionByName(known))
        self.state.write_delta(
            changed if recomputed is None else changed.unionByName(recomputed), deleted_keys=gone, seq=self._batches()[-1]
        )
        rows.unpersist()
        if again is not None:
            again.unpersist()

    def _summarise_again(self, added: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The orders with an event of ``added`` that is stored more than once, and their summaries from all events."""
        stored = self._stored()
        copies = matching(stored, added, ["event_id"])
        several = copies.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        orders = matching(copies, several, ["event_id"]).select("order_id").distinct().persist()
        # every copy of these orders' events, wherever it is, decides which copy landed first
        copies = matching(stored, matching(stored, orders, ["order_id"]), ["event_id"])
        return orders, summarise(matching(dedup_events(copies), orders, ["order_id"]))

    def merge(self, landing: DataFrame) -> int:
        """Merge one landing of feed rows; returns the number of new events.

        Of the stored events only ids and landing times are read, and a small
        landing is sent to them instead of shuffling them.
        """
        self._catch_up()
        # never NULL, so that one shuffle by it serves the repeats and the joins
        key = F.coalesce(F.concat(F.lit("="), "event_id"), F.lit("")).alias("_id")
        rows = landing.select(*FEED_COLUMNS, key)
        new = dedup_by_key(rows, ["_id"], order=F.col("landed_ts")).withColumn("_seen", F.lit(None).cast("boolean"))
        stored = self._stored()
        if stored is not None:
            # a copy is kept unless an equal-or-earlier-landed copy is stored
            seen = stored.select(key, "landed_ts").join(rows.select("_id"), "_id", "left_semi")
            seen = seen.groupBy("_id").agg(F.min("landed_ts").alias("_seen_ts"), F.lit(True).alias("_seen"))
            new = new.drop("_seen").join(seen, "_id", "left").where(F.col("_seen").isNull() | (F.col("landed_ts") < F.col("_seen_ts")))
        new = new.select(*FEED_COLUMNS, "_seen").persist()
        count, earlier = new.agg(F.count(F.lit(1)), F.count("_seen")).first()
        if count:
            path = self._batch_path(max(self._batches(), default=0) + 1)
            new.select(*FEED_COLUMNS).write.mode("overwrite").parquet(path)
            if not earlier:
                create_marker(self.spark, f"{path}/{ONLY_NEW}")
            self._catch_up()
        new.unpersist()
        return count

    def merge_in_order(self, updates: DataFrame, landings: int = 4) -> int:
        """Merge a backlog as ``landings`` parts of about equal size, the earliest landed first."""
        shares = [i / landings for i in range(1, landings)]
        cuts = updates.agg(F.percentile_approx("landed_ts", shares).alias("cuts")).first()["cuts"] if shares else None
        if not cuts:
            return self.merge(updates)
        bounds = [F.lit(c.isoformat(sep=" ")).cast("timestamp_ntz") for c in sorted(set(cuts))]
        landing = F.size(F.filter(F.array(*bounds), lambda cut: cut < F.col("landed_ts")))
        return sum(self.merge(updates.where(landing == i)) for i in range(len(bounds) + 1))

    def read(self) -> DataFrame:
        df = self.state.read()
        if df is None:
            schema = "order_id string, order_status string, status_ts timestamp_ntz, first_status_ts timestamp_ntz, event_count bigint, seller_id string"
            return self.spark.createDataFrame([], schema)
        return status_columns(df)


def status_lead_times(updates: DataFrame) -> DataFrame:
    """Hours from creation to approval, approval to shipping, shipping to delivery."""
    s = normalize_status("order_status")

    def first(step: str) -> Column:
        return F.min(F.when(s == step, F.col("status_ts")))

    agg = updates.groupBy("order_id").agg(
        first("created").alias("_c"), first("approved").alias("_a"), first("shipped").alias("_s"), first("delivered").alias("_d")
    )
    return agg.select(
        "order_id",
        elapsed_hours("_c", "_a").alias("hours_to_approve"),
        elapsed_hours("_a", "_s").alias("hours_to_ship"),
        elapsed_hours("_s", "_d").alias("hours_to_deliver"),
    )


def landing_lag_profile(updates: DataFrame) -> DataFrame:
    """Rows, rows landing over a day late, and the largest lag per landing date."""
    lag = elapsed_micros("status_ts", "landed_ts")
    return updates.groupBy(F.to_date("landed_ts").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        count_true(lag > F.lit(MICROS_PER_DAY)).alias("late_rows"),
        (F.max(lag).cast("double") / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
    )


def export_feed_reconciliation(first_headers: DataFrame, current: DataFrame) -> DataFrame:
    """Orders whose exported status differs from the feed's, or that only one side has."""
    e = first_headers.select("order_id", normalize_status("order_status").alias("export_status"))
    f = current.select("order_id", normalize_status("order_status").alias("feed_status"))
    j = e.join(f, "order_id", "full_outer")
    return j.where(~F.col("export_status").eqNullSafe(F.col("feed_status"))).select(
        "order_id", "export_status", "feed_status"
    )


# ---------------------------------------------------------------------------
# Entry points over a folder of raw exports
# ---------------------------------------------------------------------------


def _updates(spark, export_dir: str) -> DataFrame:
    from lakemart.sources.tables import Exports

    return Exports(spark, export_dir).raw("order_updates", ordered=False)


def feed_event_dedup_from(spark, export_dir: str) -> DataFrame:
    """The status feed reduced to one row per event (:func:`dedup_events`)."""
    return dedup_events(_updates(spark, export_dir))


def status_lead_times_from(spark, export_dir: str) -> DataFrame:
    """:func:`status_lead_times` over the raw exports in ``export_dir``."""
    return status_lead_times(_updates(spark, export_dir))


def landing_lag_profile_from(spark, export_dir: str) -> DataFrame:
    """:func:`landing_lag_profile` over the raw exports in ``export_dir``."""
    return landing_lag_profile(_updates(spark, export_dir))


def order_feed_upsert_from(spark, export_dir: str) -> DataFrame:
    """Merge the feed export into a fresh persistent store, landing by landing in order of arrival."""
    from lakemart.session import scratch_dir

    store = FeedStore(spark, scratch_dir(spark, "order-feed"))
    store.merge_in_order(_updates(spark, export_dir))
    return store.read()


def export_feed_reconciliation_from(spark, export_dir: str) -> DataFrame:
    """:func:`export_feed_reconciliation` over the raw exports in ``export_dir``."""
    from lakemart.plans.inputs import Inputs

    i = Inputs(spark, export_dir)
    return export_feed_reconciliation(i.first_headers(), order_feed_current(_updates(spark, export_dir)))
