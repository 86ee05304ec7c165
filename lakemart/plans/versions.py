"""The star schema published as versions that readers see whole or not at all.

Layout under ``root``: ``v=<n>/<table>/`` holds the tables of version ``n`` and
``current/<m>-v<n>`` is an empty file that says the ``m``-th switch made
version ``n`` current. Creating that file is one step, so readers move to all
four tables at once. Versions are never changed, so going back needs no rebuild.
One publisher works at a time; readers need no lock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.jobs import plan_gold
from lakemart.session import run_concurrently
from lakemart.sources import lake as L


class StarVersions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/{L.VERSION_PREFIX}{version:08d}"

    def path(self, version: int, table: str) -> str:
        return f"{self._version_path(version)}/{table}"

    def versions(self) -> list[int]:
        """The complete versions, oldest first."""
        names = [d for d in L.list_dirs(self.spark, self.root) if d.startswith(L.VERSION_PREFIX)]
        return [int(d[len(L.VERSION_PREFIX) :]) for d in names if L.is_complete(self.spark, f"{self.root}/{d}")]

    def _switches(self) -> list[tuple[int, int]]:
        files = L.list_files(self.spark, f"{self.root}/current", r"\d+-v\d+")
        return sorted(tuple(map(int, f.rsplit("/", 1)[-1].split("-v"))) for f in files)

    def current(self) -> int | None:
        """The version that readers see; None before the first publish."""
        switches = self._switches()
        return switches[-1][1] if switches else None

    def switch_to(self, version: int) -> None:
        """Make a complete version the one that readers see."""
        if version not in self.versions():
            raise ValueError(f"no version {version} under {self.root}")
        switches = self._switches()
        last = switches[-1][0] if switches else 0
        L.create_marker(self.spark, f"{self.root}/current/{last + 1:08d}-v{version:08d}")

    def publish(self, tables: dict[str, DataFrame | None]) -> int:
        """Build the star schema over cleaned tables as a new version and make it current.

        If a table is missing or a write fails, the error is raised, no version
        is added and readers keep what they see.
        """
        plans = plan_gold(tables)
        version = max(self.versions(), default=0) + 1
        run_concurrently({t: (lambda t=t: plans[t].write.mode("overwrite").parquet(self.path(version, t))) for t in plans})
        L.create_marker(self.spark, f"{self._version_path(version)}/{L.SUCCESS_MARKER}")
        self.switch_to(version)
        return version

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """All tables of one version, by default the current one."""
        version = self.current() if version is None else version
        if version not in self.versions():
            raise FileNotFoundError(f"no version {version} under {self.root}")
        return {t: self.spark.read.parquet(self.path(version, t)) for t in L.list_dirs(self.spark, self._version_path(version))}

    def report(self) -> DataFrame:
        """``version, table_name, row_count, is_current`` of every table of every version."""
        current, rows = self.current(), []
        for v in self.versions():
            rows += [(v, t, df.count(), v == current) for t, df in self.read(v).items()]
        return self.spark.createDataFrame(rows, "version int, table_name string, row_count bigint, is_current boolean")
