"""Global positions and equal-sized groups without a single-partition window.

``row_number()`` or ``ntile()`` over an unpartitioned window moves every row
into one task. Here rows are range-partitioned and sorted by the ordering,
the sorted result is checkpointed to reliable storage (so the range
boundaries cannot change between the passes that read it), and each row's
global position is its partition's offset plus its position inside the
partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.session import work_root

PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "_pos") -> DataFrame:
    """``df`` with a 1-based position in ``order``; ``order`` must be a total order."""
    return global_positions_and_total(df, order, name)[0]


def global_positions_and_total(df: DataFrame, order: Sequence[Column], name: str = "_pos") -> tuple[DataFrame, int]:
    """Like :func:`global_positions`, also returning the row count (from the per-partition counts)."""
    spark = df.sparkSession
    work_root(spark)  # make sure a checkpoint folder exists
    # no explicit count: adaptive execution may merge neighbouring ranges,
    # which keeps them in order and renumbers them consecutively
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pinned = ranged.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["count"]) for r in pinned.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), PARTITION_SHIFT) + F.lit(1)
    out = pinned.join(F.broadcast(off_df), "_pid").withColumn(name, (F.col("_off") + local).cast("long"))
    return out.drop("_pid", "_mid", "_off"), running


def ntile_from_position(pos: Column, total: int, buckets: int) -> Column:
    """Bucket 1..n of a 1-based position; bucket sizes differ by at most one, larger first."""
    q, r = divmod(total, buckets)
    big = r * (q + 1)
    first = F.floor((pos - 1) / F.lit(q + 1)) + 1
    rest = F.lit(r) + F.floor((pos - F.lit(big) - 1) / F.lit(max(q, 1))) + 1
    return F.when(pos <= F.lit(big), first).otherwise(rest).cast("int")


def ntile_by(df: DataFrame, order: Sequence[Column], buckets: int, name: str) -> DataFrame:
    """Add ``name``: the equal-sized group (1..buckets) of each row in ``order``."""
    pos, total = global_positions_and_total(df, order, "_pos")
    return pos.withColumn(name, ntile_from_position(F.col("_pos"), total, buckets)).drop("_pos")
