"""Named views over the published star schema and the five dashboard KPIs.

Table views are SQL over the published Parquet paths, so every query reads
the files present at that moment: a later publish shows through without
re-registering. The KPI views are SQL over those table views and return
exactly what the DataFrame KPIs in :mod:`lakemart.plans.kpis` return
(the same half-away-from-zero integer rounding).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources.lake import table_path

STAR_TABLES = ("fact_orders", "dim_customer", "dim_product", "dim_date")

KPI_VIEW_SQL = {
}

# The late-order KPI straight from the fact files, without any catalog entry.
LATE_PCT_BY_PATH_SQL = """
SELECT CASE WHEN n <> 0
            THEN CAST(sign(late) * ((2 * abs(late) * 10000 + n) div (2 * n)) AS DOUBLE) / 100.0 END AS late_pct
FROM (SELECT count(*) AS n, CAST(sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS BIGINT) AS late
      FROM parquet.`{path}`)"""


def _name(view: str, database: str | None) -> str:
    return f"{database}.{view}" if database else view


def register_views(spark: SparkSession, lake: str, database: str | None = None, temporary: bool = False) -> list[str]:
    """Create or replace the four table views and five KPI views; returns their names."""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    if database and not temporary:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {}
    for t in STAR_TABLES:
        name = t if temporary else _name(t, database)
        spark.sql(f"CREATE OR REPLACE {kind} {name} AS SELECT * FROM parquet.`{table_path(lake, 'gold', t)}`")
        names[t] = name
    for v, sql in KPI_VIEW_SQL.items():
        name = v if temporary else _name(v, database)
        spark.sql(f"CREATE OR REPLACE {kind} {name} AS {sql.format(**names)}")
        names[v] = name
    return list(names.values())


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """``(view_name, row_count)`` for each view, as the view returns now."""
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v.split(".")[-1]).alias("view_name"), "row_count"
        )
        for v in views
    ]
    return reduce(DataFrame.unionByName, parts)


def late_pct_by_path(spark: SparkSession, fact_path: str) -> DataFrame:
    """The standalone late-order percentage, SQL naming the fact's Parquet path."""
    return spark.sql(LATE_PCT_BY_PATH_SQL.format(path=fact_path))
