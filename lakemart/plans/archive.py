"""The history of a raw table without storing unchanged rows again.

Every snapshot adds one directory, ``snapshot=<stamp>/``, which holds only what
changed: rows that begin, and notes that rows held before have ended. A version
is a longest run of snapshots that hold the same row equally often. Nothing
written is ever changed, and a directory counts only once it is complete, so a
stopped addition is simply made again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources import lake as L


def _row_id(columns: list[str]) -> Column:
    """A digest of a row's values by column name. NULLs are left out, so a column added later changes no row."""
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in sorted(columns)])), 256)


class SnapshotArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def stamps(self) -> list[str]:
        """Stamps of the archived snapshots, oldest first."""
        names = [d for d in L.list_dirs(self.spark, self.root) if d.startswith(L.SNAPSHOT_PREFIX)]
        return [d[len(L.SNAPSHOT_PREFIX) :] for d in names if L.is_complete(self.spark, f"{self.root}/{d}")]

    def _changes(self) -> tuple[DataFrame, DataFrame]:
        """Versions as they began, and the ends of those that are over."""
        paths = [L.snapshot_path(self.root, s) for s in self.stamps()]
        changes = self.spark.read.option("mergeSchema", True).parquet(*paths)
        ends = changes.where("last_snapshot IS NOT NULL").select("row_id", "first_snapshot", "last_snapshot")
        return changes.where("last_snapshot IS NULL").drop("last_snapshot"), ends

    def add(self, rows: DataFrame, stamp: str) -> bool:
        """Archive a snapshot newer than all others; false if ``stamp`` is archived already."""
        stamps = self.stamps()
        if stamp in stamps:
            return False
        if stamps and stamp < stamps[-1]:
            raise ValueError(f"snapshot {stamp} is older than {stamps[-1]}, which is archived already")
        counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        new = counted.select(_row_id(rows.columns).alias("row_id"), F.col("_copies").alias("copies"), F.struct(*rows.columns).alias("row"))
        if stamps:
            begun, ends = self._changes()
            held = begun.select("row_id", "first_snapshot", "copies").join(ends, ["row_id", "first_snapshot"], "left_anti")
        else:
            held = self.spark.createDataFrame([], "row_id string, first_snapshot string, copies bigint")
        both = new.join(held.select("row_id", F.col("first_snapshot").alias("since"), F.col("copies").alias("before")), "row_id", "full")
        none = F.lit(None)
        begins = F.struct(F.lit(stamp).alias("first_snapshot"), none.cast("string").alias("last_snapshot"), "copies", "row")
        ended = F.struct(
            F.col("since").alias("first_snapshot"),
            F.lit(stamps[-1] if stamps else None).cast("string").alias("last_snapshot"),
            none.cast("bigint").alias("copies"),
            none.cast(new.schema["row"].dataType).alias("row"),
        )
        change = F.array(F.when(F.col("copies").isNotNull(), begins), F.when(F.col("before").isNotNull(), ended))
        changed = both.where(~F.col("copies").eqNullSafe(F.col("before")))
        L.write_snapshot(changed.select("row_id", F.explode(F.array_compact(change)).alias("c")).select("row_id", "c.*"), self.root, stamp)
        return True

    def versions(self) -> DataFrame:
        """The table's columns with ``copies``, ``first_snapshot`` and ``last_snapshot``, one row per version."""
        stamps = self.stamps()
        if not stamps:
            raise FileNotFoundError(f"no archived snapshot under {self.root}")
        begun, ends = self._changes()
        last = F.coalesce("last_snapshot", F.lit(stamps[-1])).alias("last_snapshot")
        return begun.join(ends, ["row_id", "first_snapshot"], "left").select("row.*", "copies", "first_snapshot", last)

    def rows_at(self, stamp: str) -> DataFrame:
        """The rows of one archived snapshot, each as often as it held it."""
        if stamp not in self.stamps():
            raise ValueError(f"no archived snapshot {stamp} under {self.root}")
        held = self.versions().where((F.col("first_snapshot") <= stamp) & (F.col("last_snapshot") >= stamp))
        repeated = held.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
        return repeated.drop("_copy", "copies", "first_snapshot", "last_snapshot")
