"""The lake's storage conventions on plain Parquet.

* Raw (Bronze) tables keep every run as its own snapshot directory,
  ``<table>/snapshot=<yyyyMMdd_HHmmss>/``; readers take the newest complete one.
* Cleaned (Silver) and published (Gold) tables are overwritten whole.
* Keyed extracts (one year of holidays) replace only their own partition.
* Tables replaced whole by a job that also reads them are versioned: every
  change writes a new ``v=<n>`` directory and readers take the highest, so a
  table is never overwritten while it is being read.
* Incrementally maintained tables are keyed delta tables: each change appends
  only the rows of the keys it touched, readers take the newest row per key,
  and compaction folds deltas into a base.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "snapshot="
VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"


# ---------------------------------------------------------------------------
# File-system access through Hadoop, so paths work on any cluster file system
# ---------------------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> list[str]:
    """Full paths of the files directly in ``path`` whose name matches ``pattern``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    rx = re.compile(pattern) if pattern else None
    out = []
    for s in fs.listStatus(p):
        if s.isFile() and (rx is None or rx.fullmatch(s.getPath().getName())):
            out.append(s.getPath().toString())
    return sorted(out)


def file_stamps(spark: SparkSession, paths: list[str]) -> list[str]:
    """Path, size and time of change of each file, to tell whether files are still the same."""
    stamps = []
    for path in paths:
        fs, p = _fs(spark, path)
        status = fs.getFileStatus(p)
        stamps.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return stamps


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file, in one step; false if it was there already."""
    fs, p = _fs(spark, path)
    return bool(fs.createNewFile(p))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A directory written by a finished Spark job carries a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


# ---------------------------------------------------------------------------
# Raw snapshots
# ---------------------------------------------------------------------------


def snapshot_path(table_dir: str, run_ts: str) -> str:
    return f"{table_dir.rstrip('/')}/{SNAPSHOT_PREFIX}{run_ts}"


def write_snapshot(df: DataFrame, table_dir: str, run_ts: str) -> str:
    """Write ``df`` as the snapshot of run ``run_ts``; earlier snapshots stay.

    Each run writes its own directory, so an empty frame still leaves a
    complete (empty) snapshot rather than silently serving an older one. A
    finished snapshot is never replaced: a second run with its stamp fails.
    """
    path = snapshot_path(table_dir, run_ts)
    if is_complete(df.sparkSession, path):
        raise FileExistsError(f"{path} is already a complete snapshot")
    df.write.mode("overwrite").parquet(path)
    return path


def latest_snapshot_path(spark: SparkSession, table_dir: str) -> str:
    """The newest complete snapshot of a table; fails when there is none."""
    names = [d for d in list_dirs(spark, table_dir) if d.startswith(SNAPSHOT_PREFIX)]
    for name in sorted(names, reverse=True):
        path = f"{table_dir.rstrip('/')}/{name}"
        if is_complete(spark, path):
            return path
    raise FileNotFoundError(f"no complete snapshot under {table_dir}")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of the newest complete snapshot only (partition pruning by path)."""
    return spark.read.parquet(latest_snapshot_path(spark, table_dir))


def read_latest_ordered(spark: SparkSession, table_dir: str) -> DataFrame:
    """Like :func:`read_latest`, with each row's file order in ``_row_ord``."""
    from lakemart.sources.tables import with_parquet_order

    return with_parquet_order(read_latest(spark, table_dir), one_folder=True)


# ---------------------------------------------------------------------------
# Keyed extracts
# ---------------------------------------------------------------------------


def write_keyed(df: DataFrame, table_dir: str, key: str) -> None:
    """Replace only the ``key`` partitions present in ``df``; others are untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(table_dir)
    )


def latest_key(spark: SparkSession, table_dir: str, key: str) -> str:
    """The greatest ``key=value`` partition of a keyed table."""
    values = [d.split("=", 1)[1] for d in list_dirs(spark, table_dir) if d.startswith(f"{key}=")]
    if not values:
        raise FileNotFoundError(f"no {key} partition under {table_dir}")
    return max(values)


# ---------------------------------------------------------------------------
# Whole-table overwrite
# ---------------------------------------------------------------------------


def table_path(lake: str, layer: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{layer}/{name}"


def write_table(df: DataFrame, lake: str, layer: str, name: str) -> int:
    """Overwrite a layer table and return the number of rows written.

    The count is observed during the write itself, not by a second scan.
    """
    from pyspark.sql import Observation

    obs = Observation(f"rows_{layer}_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(table_path(lake, layer, name))
    return int(obs.get["rows"])


def read_table(spark: SparkSession, lake: str, layer: str, name: str, optional: bool = False) -> DataFrame | None:
    """A layer table by name; ``None`` for a missing optional table, else an error."""
    path = table_path(lake, layer, name)
    if not exists(spark, path):
        if optional:
            return None
        raise FileNotFoundError(f"missing table {layer}/{name} at {path}")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Versioned tables
# ---------------------------------------------------------------------------


class VersionedTable:
    """A table replaced by writing numbered versions; readers see the newest complete one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.root):
            if d.startswith(VERSION_PREFIX) and is_complete(self.spark, f"{self.root}/{d}"):
                out.append(int(d[len(VERSION_PREFIX):]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:08d}"

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        v = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(self.path(v))
        return v


# ---------------------------------------------------------------------------
# Keyed delta tables
# ---------------------------------------------------------------------------

DELTA_PREFIX = "delta="
BASE_PREFIX = "base="
SEQ_COL = "_delta_seq"
DELETED_COL = "_deleted"


def matching(rows: DataFrame, keys: DataFrame, columns: list[str], how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``columns`` occur in ``keys``, NULL matching NULL; ``left_anti`` gives the others."""
    wanted = keys.select(*[F.col(c).alias(f"_key_{c}") for c in columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in columns])
    return rows.join(wanted, same, how)


class KeyedDeltaTable:
    """A table keyed by ``key`` maintained by appending changed rows.

    Each change writes only the rows of the keys it touches as
    ``delta=<n>/`` (a row with ``_deleted`` true removes its key). Readers take
    the newest row per key across the latest compacted ``base=<m>/`` and the
    deltas after it, so a batch costs what it changed, not the table size.
    :meth:`compact` folds deltas into a new base. Directories without a
    ``_SUCCESS`` marker are ignored, so a stopped write is simply redone, and
    writing the same rows again leaves what readers see unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.compact_every = compact_every

    def _numbers(self, prefix: str) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.root):
            if d.startswith(prefix) and is_complete(self.spark, f"{self.root}/{d}"):
                out.append(int(d[len(prefix):]))
        return sorted(out)

    def last_seq(self) -> int:
        """Sequence number of the newest complete delta or base (0 when empty)."""
        nums = self._numbers(DELTA_PREFIX) + self._numbers(BASE_PREFIX)
        return max(nums) if nums else 0

    def _path(self, prefix: str, n: int) -> str:
        return f"{self.root}/{prefix}{n:08d}"

    def write_delta(self, rows: DataFrame, deleted_keys: DataFrame | None = None, seq: int | None = None) -> int:
        """Append changed rows (and deletions); returns the delta's sequence number."""
        n = seq if seq is not None else self.last_seq() + 1
        out = rows.withColumn(DELETED_COL, F.lit(False))
        if deleted_keys is not None:
            tomb = deleted_keys.select(*self.key)
            for f in rows.schema.fields:
                if f.name not in self.key:
                    tomb = tomb.withColumn(f.name, F.lit(None).cast(f.dataType))
            out = out.unionByName(tomb.select(*rows.columns).withColumn(DELETED_COL, F.lit(True)))
        out.withColumn(SEQ_COL, F.lit(n).cast("long")).write.mode("overwrite").parquet(self._path(DELTA_PREFIX, n))
        if len([d for d in self._numbers(DELTA_PREFIX) if d > (self._latest_base() or 0)]) >= self.compact_every:
            self.compact()
        return n

    def _latest_base(self) -> int | None:
        b = self._numbers(BASE_PREFIX)
        return b[-1] if b else None

    def changes(self, n: int) -> DataFrame:
        """The rows that delta ``n`` wrote, without its deletions."""
        df = self.spark.read.parquet(self._path(DELTA_PREFIX, n))
        return df.where(~F.col(DELETED_COL)).drop(DELETED_COL, SEQ_COL)

    def read(self, keys: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
        """The newest row of every live key.

        With ``keys`` only their rows are looked up, so the rest of the table is
        scanned but neither shuffled nor sorted. ``before`` leaves out that
        delta and later ones, for a writer about to replace it.
        """
        from lakemart.operators.clean import dedup_by_key

        base = self._latest_base()
        deltas = [n for n in self._numbers(DELTA_PREFIX) if (base is None or n > base) and (before is None or n < before)]
        paths = [self._path(BASE_PREFIX, base)] if base is not None else []
        paths += [self._path(DELTA_PREFIX, n) for n in deltas]
        if not paths:
            return None
        df = self.spark.read.parquet(*paths)
        if keys is not None:
            df = matching(df, keys, self.key)
        if base is not None and not deltas:
            latest = df
        else:
            latest = dedup_by_key(df, self.key, order=-F.col(SEQ_COL))
        return latest.where(~F.col(DELETED_COL)).drop(DELETED_COL, SEQ_COL)

    def compact(self) -> None:
        """Write the current rows as a new base covering every delta so far."""
        n = self.last_seq()
        current = self.read()
        if current is None:
            return
        current.withColumn(DELETED_COL, F.lit(False)).withColumn(SEQ_COL, F.lit(n).cast("long")).write.mode(
            "overwrite"
        ).parquet(self._path(BASE_PREFIX, n))
