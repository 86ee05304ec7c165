"""Bronze: land raw CSV exports and web-service extracts with lineage.

Every CSV in a source folder becomes a snapshot of the table named by its
file stem, under one run stamp shared by all files; earlier snapshots stay.
Holiday extracts are keyed by year and replace only the fetched year.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.session import run_concurrently, stored
from lakemart.sources import lake as L
from lakemart.sources.csv import read_csv_text
from lakemart.sources.rest import read_json_api
from lakemart.sources.tables import ROW_ORD

HOLIDAY_RECORD_SCHEMA = "date string, name string, type string"


def run_stamp(now: _dt.datetime | None = None) -> str:
    """A UTC run stamp such as ``20180901_000000``."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def with_lineage(df: DataFrame, run_ts: str, source_file: str | None = None, url: Column | str | None = None) -> DataFrame:
    """Add ``_source_file`` (or ``_api_url``) and ``_ingestion_ts`` to every row."""
    out = df
    if source_file is not None:
        out = out.withColumn("_source_file", F.lit(source_file))
    if url is not None:
        out = out.withColumn("_api_url", url if not isinstance(url, str) else F.lit(url))
    return out.withColumn("_ingestion_ts", F.lit(run_ts))


def bronze_dir(lake: str, table: str) -> str:
    return f"{lake.rstrip('/')}/bronze/{table}"


def land_table(df: DataFrame, lake: str, table: str, run_ts: str, source_file: str) -> int:
    """Write one raw table as the snapshot of ``run_ts``; returns its row count."""
    from pyspark.sql import Observation

    obs = Observation(f"landed_{table}_{run_ts}")
    landed = with_lineage(df.drop(ROW_ORD), run_ts, source_file=source_file)
    L.write_snapshot(landed.observe(obs, F.count(F.lit(1)).alias("rows")), bronze_dir(lake, table), run_ts)
    return int(obs.get["rows"])


def _claim_stamp(spark: SparkSession, lake: str, run_ts: str, files: list[str]) -> None:
    """Note which files the run ``run_ts`` lands; fail if a run with that stamp landed others."""
    stamps = "\n".join(L.file_stamps(spark, files))
    runs, name = f"{lake.rstrip('/')}/runs/{run_ts}", hashlib.sha256(stamps.encode()).hexdigest()[:32]
    L.create_marker(spark, f"{runs}/{name}")
    if len(L.list_files(spark, runs, "[0-9a-f]{32}")) > 1:
        raise FileExistsError(f"run {run_ts} has already landed other files")


def ingest_directory(
    spark: SparkSession, source_dir: str, lake: str, run_ts: str, single_line: Collection[str] = ()
) -> dict[str, int]:
    """Land every ``*.csv`` of ``source_dir`` as text; fails when there is none.

    A run that was stopped may be started again with its own stamp: tables it
    has landed are kept, the others follow. Tables in ``single_line`` are known
    to have no line breaks inside fields, so their files are read by many tasks.
    """
    files = L.list_files(spark, source_dir, r".*\.csv")
    if not files:
        raise FileNotFoundError(f"no CSV file in {source_dir}")
    _claim_stamp(spark, lake, run_ts, files)

    def land(path: str, name: str, table: str) -> int:
        landed = L.snapshot_path(bronze_dir(lake, table), run_ts)
        if L.is_complete(spark, landed):
            return spark.read.parquet(landed).count()
        return land_table(read_csv_text(spark, path, multi_line=table not in single_line), lake, table, run_ts, name)

    names = {path: path.rsplit("/", 1)[-1] for path in files}
    return run_concurrently({n[: -len(".csv")]: (lambda p=p, n=n: land(p, n, n[: -len(".csv")])) for p, n in names.items()})


def ingest_holidays(spark: SparkSession, url_template: str, years: list[int], lake: str, run_ts: str, timeout: float = 30) -> None:
    """Fetch each year's holidays and replace that year's extract only.

    Everything is fetched and checked before anything is replaced. An empty
    list empties its year; a record without a date fails the job.
    """
    recs = read_json_api(spark, url_template, [str(y) for y in years], HOLIDAY_RECORD_SCHEMA, timeout=timeout)
    dated = F.when(F.col("date").isNotNull(), F.col("date")).otherwise(F.raise_error(F.concat(F.lit("holiday without a date from "), "url")))
    recs = stored(recs.withColumn("date", dated))
    out = with_lineage(
        recs.withColumnRenamed("url", "_api_url").withColumn("year", F.col("param").cast("int")).drop("param"),
        run_ts,
    )
    for year in years:
        extract = out.where(F.col("year") == year).drop("year")
        extract.write.mode("overwrite").parquet(f"{bronze_dir(lake, 'holidays')}/year={year}")


def holiday_year_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Rows per stored holiday year (partition pruning reads only what is asked)."""
    return spark.read.parquet(bronze_dir(lake, "holidays")).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count")
    )

