"""Reading raw exports with their file order preserved.

Several results depend on file order ("the first row of an order"), which a
shuffle destroys. Every raw row therefore gets ``_row_ord``, a struct of the
source file and the row's position in it, taken at the scan from Spark's
hidden ``_metadata`` columns. It sorts in file order and survives shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_ORD = "_row_ord"

# The marketplace tables this library works on, by export name.
EXPORT_TABLES = (
    "order_headers",
    "order_lines",
    "order_payments",
    "order_reviews",
    "shoppers",
    "products",
    "merchants",
    "geo_points",
    "category_names",
    "holidays",
    "order_updates",
)


def with_parquet_order(df: DataFrame, one_folder: bool = False) -> DataFrame:
    """Add ``_row_ord`` = (file path, row index) to a Parquet scan.

    With ``one_folder``, for files that all lie in the same folder, the file's
    name stands for its path: it sorts alike, and every row that is sorted or
    shuffled carries it.
    """
    return df.withColumn(
        ROW_ORD,
        F.struct(
            F.col("_metadata.file_name" if one_folder else "_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("pos"),
        ),
    )


def read_parquet_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet and tag each row with its file order."""
    return with_parquet_order(spark.read.parquet(path))


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(ROW_ORD)


class Exports:
    """A folder holding one ``<table>.parquet`` per exported table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str, ordered: bool = True) -> DataFrame:
        """The table as exported; with ``_row_ord`` unless ``ordered=False``."""
        if ordered:
            return read_parquet_ordered(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))
