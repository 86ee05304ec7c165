"""A log of every run, stage by stage, that outlives the runs.

Layout under ``root``: ``run_no=<n>/`` holds one row per stage, written as the
stage ends, so no run touches the entries of another. Empty files in
``_started`` and ``_ended`` say which runs began and which got to their end.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans import jobs
from lakemart.sources import lake as L

ENTRY = "stage_no int, stage string, outcome string, row_count bigint, reason string, seconds double, logged_at timestamp"


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _runs(self, state: str) -> set[int]:
        return {int(f.rsplit("/", 1)[-1]) for f in L.list_files(self.spark, f"{self.root}/_{state}", r"\d+")}

    def _start(self) -> int:
        run_no = max(self._runs("started"), default=0) + 1
        while not L.create_marker(self.spark, f"{self.root}/_started/{run_no:08d}"):
            run_no += 1
        return run_no

    def _write(self, run_no: int, *entry) -> None:
        row = self.spark.createDataFrame([(*entry, None)], ENTRY).withColumn("logged_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/run_no={run_no}")

    def run(self, stages: dict[str, Callable[[], int | None]]) -> int:
        """Run the stages in order and log each as ``done``, ``failed`` or ``skipped``; returns the run's number.

        A stage returns the number of rows to log, or None. After a failure the
        later stages are skipped, and its error is raised once all is logged.
        """
        run_no, failure = self._start(), None
        for stage_no, (stage, work) in enumerate(stages.items(), 1):
            began, rows, outcome, reason = time.monotonic(), None, "skipped", None
            if failure is None:
                try:
                    rows, outcome = work(), "done"
                except Exception as error:
                    failure, outcome, reason = error, "failed", f"{type(error).__name__}: {error}"
            self._write(run_no, stage_no, stage, outcome, rows, reason, time.monotonic() - began)
        L.create_marker(self.spark, f"{self.root}/_ended/{run_no:08d}")
        if failure is not None:
            raise failure
        return run_no

    def read(self) -> DataFrame:
        """Every entry of every run, with the run's number in ``run_no``."""
        if not self._runs("started"):
            return self.spark.createDataFrame([], f"{ENTRY}, run_no int")
        return self.spark.read.schema(f"{ENTRY}, run_no int").parquet(self.root)

    def unfinished(self) -> list[int]:
        """Runs that began but never got to their end: still running, or killed."""
        return sorted(self._runs("started") - self._runs("ended"))


def run_logged_pipeline(
    spark: SparkSession,
    log: RunLog,
    source_dir: str,
    lake: str,
    run_ts: str,
    holiday_url: str | None = None,
    holiday_years: Collection[int] = (),
    database: str | None = None,
    single_line: Collection[str] = (),
) -> int:
    """Land, clean, gate, publish and register views, each logged; returns the run's number.

    Unlike :func:`lakemart.plans.jobs.run_pipeline`, a failed gate ends the run
    with its error. Rows are those of the CSV files, of the cleaned tables made
    from them and of the star schema; holidays are not counted.
    """
    from lakemart.plans.silver import refresh_silver
    from lakemart.plans.views import register_views

    landed: dict[str, int] = {}

    def land() -> int:
        landed.update(jobs.land_sources(spark, source_dir, lake, run_ts, holiday_url, holiday_years, single_line))
        return sum(landed.values())

    def clean() -> int:
        return sum(n for table, n in refresh_silver(spark, lake).items() if table in landed)

    def gate() -> None:
        jobs.run_quality_gate(spark, lake)

    def publish() -> int:
        return sum(jobs.refresh_gold(spark, lake).values())

    def register() -> None:
        register_views(spark, lake, database=database)

    return log.run({"land": land, "clean": clean, "gate": gate, "publish": publish, "register": register})
