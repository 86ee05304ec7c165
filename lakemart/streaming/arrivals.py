"""CSV files landed from a folder as they arrive, each exactly once.

Spark's file source notes in the checkpoint which files a batch read, and its
file sink notes which files a batch wrote. A stopped batch is repeated with the
same files, and readers see only what the sink has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemart.sources.csv import null_tokens_to_null

NEVER_TOO_OLD = "36500d"  # a file counts as new whatever its time of change


def land_csv_arrivals(
    spark: SparkSession, folder: str, columns: list[str], table_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Append every CSV file of ``folder`` that no earlier run landed, then stop.

    Rows are stored as text under ``columns`` with their file's name in
    ``_source_file``. The files are headed; one whose header differs from
    ``columns`` fails the run. Writers must move files into the folder whole
    and never change them. Read the table with ``spark.read.parquet``.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", NEVER_TOO_OLD)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.csv(folder)
    rows = rows.select(*[null_tokens_to_null(F.col(c)).alias(c) for c in columns], F.col("_metadata.file_name").alias("_source_file"))
    query = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table_dir)
    query.awaitTermination()


def arrival_totals(landed: DataFrame, amount: str) -> DataFrame:
    """``source_file, row_count, payment_total`` of the landed files; ``amount`` is summed, 0 if it is always NULL."""
    total = F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")
    return landed.groupBy(F.col("_source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("row_count"), total.alias("payment_total"))
