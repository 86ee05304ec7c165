"""SparkSession settings suited to this library, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "lakemart",
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = True,
) -> SparkSession:
    """A session with adaptive execution on and times taken as written.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; the
    shuffle partition count then comes from the cluster's defaults unless
    given. Adaptive execution coalesces small partitions and splits skewed
    join partitions at run time. Streaming state goes to RocksDB (on local
    disk, checkpointed with the query) unless ``rocksdb_state`` is false.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        b = b.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    spark = b.getOrCreate()
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint dir.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set, a local master gets a fresh local folder; on a cluster,
    where executors don't see each other's disks, that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="lakemart-work-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared work folder, for plans that read it several times."""
    work_root(df.sparkSession)
    return df.checkpoint()


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from a few driver threads; results by key.

    Spark schedules jobs from several threads side by side, so many small
    per-table jobs fill the cluster instead of running one after another.
    The first failure is raised after all submitted tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    workers = max(1, min(max_workers, len(tasks)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {k: f.result() for k, f in futures.items()}
