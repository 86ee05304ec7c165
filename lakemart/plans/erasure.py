"""Erasing people from every raw snapshot, the cleaned and the published tables.

A request first stores whom it concerns: the people, their customer ids and
their orders, collected over all snapshots. A later run of the same request
uses that list, since erased rows no longer tell. Each table is then written
without those rows to a staged copy, and only a complete copy replaces the
table. So a run may stop at any point and be started again without losing any
other row, and a repeated run changes nothing. Row order is kept, as later
steps take the first row of a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import trim_unicode
from lakemart.plans.bronze import bronze_dir
from lakemart.session import run_concurrently
from lakemart.sources import lake as L
from lakemart.sources.tables import ROW_ORD, with_parquet_order

# Raw tables that hold people's data, and the stored list and column that find it.
ERASED_BY = {
    "shoppers": ("people", "customer_unique_id"),
    "order_headers": ("customers", "customer_id"),
    "order_lines": ("orders", "order_id"),
    "order_payments": ("orders", "order_id"),
    "order_reviews": ("orders", "order_id"),
}
PUBLISHED_BY = {"dim_customer": ("customers", "customer_id"), "fact_orders": ("orders", "order_id")}
REPORT = "layer string, table_name string, snapshot string, kept_rows bigint, erased_rows bigint"


@dataclass(frozen=True)
class Target:
    """One stored table: where it lies and which of its rows go."""

    layer: str
    table: str
    snapshot: str | None
    path: str
    found_by: tuple[str, str]

    @property
    def name(self) -> str:
        return "-".join(filter(None, (self.layer, self.table, self.snapshot)))


def _snapshots(spark: SparkSession, lake: str, table: str) -> dict[str, str]:
    """The snapshots of a raw table: paths by stamp."""
    folder = bronze_dir(lake, table)
    return {d[len(L.SNAPSHOT_PREFIX) :]: f"{folder}/{d}" for d in L.list_dirs(spark, folder) if d.startswith(L.SNAPSHOT_PREFIX)}


class Erasure:
    """The erasure ``request`` in ``lake``. Other jobs must not write to the lake while it runs.

    ``versions`` names folders of published star-schema versions outside ``gold``.
    """

    def __init__(self, spark: SparkSession, lake: str, request: str, versions: tuple[str, ...] = ()):
        self.spark = spark
        self.lake = lake.rstrip("/")
        self.root = f"{self.lake}/erasures/{request}"
        self.versions = versions

    def _ids(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def _store_ids(self, people: DataFrame) -> None:
        def stored(name: str, ids: DataFrame) -> DataFrame:
            if not L.is_complete(self.spark, f"{self.root}/{name}"):
                ids.toDF("id").where("id IS NOT NULL").distinct().write.mode("overwrite").parquet(f"{self.root}/{name}")
            return self._ids(name)

        def owned(table: str, owner: str, own: str, owners: DataFrame) -> DataFrame:
            paths = [p for p in _snapshots(self.spark, self.lake, table).values() if L.is_complete(self.spark, p)]
            rows = self.spark.read.schema(f"{owner} string, {own} string").parquet(*paths)
            return rows.join(owners, F.col(owner) == F.col("id"), "left_semi").select(own)

        known = stored("people", people)
        if people.toDF("id").where("id IS NOT NULL").join(known, "id", "left_anti").take(1):
            raise ValueError(f"{self.root} is a request about other people")
        customers = stored("customers", owned("shoppers", "customer_unique_id", "customer_id", known))
        stored("orders", owned("order_headers", "customer_id", "order_id", customers))

    def _targets(self) -> list[Target]:
        found = []
        for table, by in ERASED_BY.items():
            found += [Target("bronze", table, stamp, path, by) for stamp, path in _snapshots(self.spark, self.lake, table).items()]
            found.append(Target("silver", table, None, L.table_path(self.lake, "silver", table), by))
        for table, by in PUBLISHED_BY.items():
            found.append(Target("gold", table, None, L.table_path(self.lake, "gold", table), by))
            for root in self.versions:
                names = [d for d in L.list_dirs(self.spark, root) if d.startswith(L.VERSION_PREFIX)]
                found += [Target("versions", table, d[len(L.VERSION_PREFIX) :], f"{root}/{d}/{table}", by) for d in names]
        # a table whose replacement was stopped is incomplete, but has been counted
        return [t for t in found if L.is_complete(self.spark, t.path) or L.is_complete(self.spark, f"{self.root}/counted/{t.name}")]

    def _erase(self, target: Target) -> None:
        staged, counted, done = (f"{self.root}/{kind}/{target.name}" for kind in ("staged", "counted", "done"))
        if not L.exists(self.spark, done):
            if not L.is_complete(self.spark, counted):
                self._stage(target, staged, counted)
            if self.spark.read.parquet(counted).first()["erased_rows"]:
                self.spark.read.parquet(staged).write.mode("overwrite").parquet(target.path)
            L.create_marker(self.spark, done)
        # the copy must not outlive the request: later requests don't look there
        copy = self.spark.read.parquet(staged)
        if copy.take(1):
            self.spark.createDataFrame([], copy.schema).write.mode("overwrite").parquet(staged)

    def _stage(self, target: Target, staged: str, counted: str) -> None:
        name, column = target.found_by
        ids = self._ids(name)
        if target.layer != "bronze":
            ids = ids.select(trim_unicode("id").alias("id")).distinct()
        # published tables carry their raw file order as a column; where there is none, the files have it
        plain = self.spark.read.parquet(target.path)
        rows = plain if ROW_ORD in plain.columns else with_parquet_order(plain)
        kept = rows.join(ids, F.col(column) == F.col("id"), "left_anti")
        kept.repartitionByRange(ROW_ORD).sortWithinPartitions(ROW_ORD).select(*plain.columns).write.mode("overwrite").parquet(staged)
        n = self.spark.read.parquet(staged).count()
        row = (target.layer, target.table, target.snapshot, n, plain.count() - n)
        self.spark.createDataFrame([row], REPORT).write.mode("overwrite").parquet(counted)

    def run(self, people: DataFrame) -> DataFrame:
        """Erase ``people`` (one column of ``customer_unique_id``); kept and erased rows per stored table."""
        self._store_ids(people)
        targets = self._targets()
        run_concurrently({t.name: (lambda t=t: self._erase(t)) for t in targets})
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.root}/counted/{t.name}") for t in targets])
