"""Cleaned tables, the fact and the dimensions built from a folder of exports.

Each accessor returns a new lazy DataFrame; nothing is computed until an
action runs, so a report only scans and shuffles the tables it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import star
from lakemart.plans.silver import cleaned
from lakemart.sources.tables import Exports


class Inputs:
    def __init__(self, spark: SparkSession, export_dir: str):
        self.spark = spark
        self.exports = Exports(spark, export_dir)

    def raw(self, table: str, ordered: bool = True) -> DataFrame:
        return self.exports.raw(table, ordered=ordered)

    def clean(self, table: str, dedup: bool = True) -> DataFrame:
        return cleaned(self.exports, table, dedup=dedup)

    def headers(self) -> DataFrame:
        """Cleaned order headers, skipping the repeat check (first row per key is used)."""
        return self.clean("order_headers", dedup=False)

    def first_headers(self) -> DataFrame:
        """The first cleaned header row per order."""
        return star.first_per_order(self.headers())

    def fact(self) -> DataFrame:
        return star.fact_from_exports(self.exports)

    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.clean("shoppers", dedup=False))

    def dim_product(self) -> DataFrame:
        return star.dim_product(self.clean("products", dedup=False), self.clean("category_names"))

    def dim_date(self) -> DataFrame:
        return star.dim_date(self.headers())

    def first_merchants(self) -> DataFrame:
        from lakemart.operators.clean import dedup_by_key

        return dedup_by_key(self.clean("merchants", dedup=False), ["seller_id"])

    def first_products(self) -> DataFrame:
        from lakemart.operators.clean import dedup_by_key

        return dedup_by_key(self.clean("products", dedup=False), ["product_id"])


class Published(Inputs):
    """The same tables served from a lake's published layers instead of raw exports.

    Cleaned tables come from Silver (with their stored file order), the fact
    and dimensions from Gold, so reports run over what the pipeline
    published without cleaning or modelling anything again.
    """

    def __init__(self, spark: SparkSession, lake: str):
        self.spark = spark
        self.lake = lake

    def _silver(self, table: str) -> DataFrame:
        from lakemart.sources import lake as L
        from lakemart.sources.tables import ROW_ORD, with_parquet_order

        df = L.read_table(self.spark, self.lake, "silver", table)
        return df if ROW_ORD in df.columns else with_parquet_order(df)

    def raw(self, table: str, ordered: bool = True) -> DataFrame:
        from lakemart.plans.silver import read_bronze

        return read_bronze(self.spark, self.lake, table)

    def clean(self, table: str, dedup: bool = True) -> DataFrame:
        return self._silver(table)

    def headers(self) -> DataFrame:
        return self._silver("order_headers")

    def _gold(self, table: str) -> DataFrame:
        from lakemart.sources import lake as L

        return L.read_table(self.spark, self.lake, "gold", table)

    def fact(self) -> DataFrame:
        return self._gold("fact_orders")

    def dim_customer(self) -> DataFrame:
        return self._gold("dim_customer")

    def dim_product(self) -> DataFrame:
        return self._gold("dim_product")

    def dim_date(self) -> DataFrame:
        return self._gold("dim_date")
