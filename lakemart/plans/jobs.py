"""Layer jobs: the quality gate, the Gold refresh and the gated end-to-end run.

Jobs are the only places that trigger actions. Each table write is one
Spark job whose row count is observed while writing; the gate collects only
its small report.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.quality import TableChecks, enforce, order_report, report_frame, table_check_rows
from lakemart.plans import star
from lakemart.sources import lake as L
from lakemart.sources.tables import ROW_ORD, with_parquet_order

# What the gate checks on the cleaned tables before anything is published.
GATE_CHECKS = (
    TableChecks("order_headers", unique_key="order_id"),
    TableChecks("shoppers", unique_key="customer_id"),
    TableChecks("order_lines"),
    TableChecks("order_payments", non_negative=("payment_value",)),
    TableChecks("products", unique_key="product_id"),
)

GOLD_INPUTS = ("order_headers", "order_lines", "order_payments", "order_reviews", "shoppers", "products")
OPTIONAL_GOLD_INPUTS = ("category_names",)


def quality_report(spark: SparkSession, lake: str, checks=GATE_CHECKS) -> list[tuple]:
    """Every check's report row, in gate order (exists, min_rows, unique, non_negative)."""
    from lakemart.session import run_concurrently

    frames = {spec.table: L.read_table(spark, lake, "silver", spec.table, optional=True) for spec in checks}
    results = run_concurrently({spec.table: (lambda s=spec: table_check_rows(frames[s.table], s)) for spec in checks})
    rows = [r for spec in checks for r in results[spec.table]]
    return order_report(rows)


def run_quality_gate(spark: SparkSession, lake: str) -> DataFrame:
    """Report every check, then raise :class:`QualityGateError` if any failed."""
    rows = quality_report(spark, lake)
    enforce(rows)
    return report_frame(spark, rows)


def _silver(spark: SparkSession, lake: str, name: str, optional: bool = False) -> DataFrame | None:
    df = L.read_table(spark, lake, "silver", name, optional=optional)
    if df is not None and ROW_ORD not in df.columns:
        df = with_parquet_order(df)
    return df


def plan_gold(tables: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    """The four star-schema tables over cleaned tables by name; fails when a needed one is missing."""
    missing = [n for n in GOLD_INPUTS if tables.get(n) is None]
    if missing:
        raise FileNotFoundError(f"missing cleaned tables: {', '.join(missing)}")
    return {
        "dim_customer": star.dim_customer(tables["shoppers"]),
        "dim_product": star.dim_product(tables["products"], tables.get("category_names")),
        "dim_date": star.dim_date(tables["order_headers"]),
        "fact_orders": star.fact_orders(*(tables[n] for n in ("order_headers", "order_lines", "order_payments", "order_reviews"))),
    }


def silver_tables(spark: SparkSession, lake: str) -> dict[str, DataFrame | None]:
    """The cleaned tables that the star schema needs; a missing optional one is None."""
    tables = {n: _silver(spark, lake, n) for n in GOLD_INPUTS}
    return tables | {n: _silver(spark, lake, n, optional=True) for n in OPTIONAL_GOLD_INPUTS}


def refresh_gold(spark: SparkSession, lake: str) -> dict[str, int]:
    """Rebuild and overwrite the star schema; all inputs resolve before the first write."""
    from lakemart.session import run_concurrently

    plans = plan_gold(silver_tables(spark, lake))
    counts = run_concurrently({name: (lambda n=name: L.write_table(plans[n], lake, "gold", n)) for name in plans})
    return {name: counts[name] for name in plans}


def land_sources(
    spark: SparkSession,
    source_dir: str,
    lake: str,
    run_ts: str,
    holiday_url: str | None = None,
    holiday_years: Collection[int] = (),
    single_line: Collection[str] = (),
) -> dict[str, int]:
    """Land the CSV folder and, side by side, the years of holidays; returns the rows of each CSV file's table."""
    from lakemart.plans.bronze import ingest_directory, ingest_holidays
    from lakemart.session import run_concurrently

    landings = {"csv": lambda: ingest_directory(spark, source_dir, lake, run_ts, single_line)}
    if holiday_url:
        landings["holidays"] = lambda: ingest_holidays(spark, holiday_url, list(holiday_years), lake, run_ts)
    return run_concurrently(landings)["csv"]


def run_pipeline(
    spark: SparkSession,
    source_dir: str,
    lake: str,
    run_ts: str,
    holiday_url: str | None = None,
    holiday_years: list[int] = (),
    database: str | None = None,
    single_line: Collection[str] = (),
) -> list[tuple]:
    """Land, clean, gate, publish and register views, in that order.

    Returns the gate report followed by one ``published`` row per Gold table.
    When the gate fails nothing is published and the star schema and views
    keep their previous content. A run stopped part way and started again with
    its own stamp ends in the same state: landed files are kept and every later
    step overwrites what it owns. ``single_line`` is that of the folder ingest.
    """
    from lakemart.plans.silver import refresh_silver
    from lakemart.plans.views import register_views

    land_sources(spark, source_dir, lake, run_ts, holiday_url, holiday_years, single_line)
    refresh_silver(spark, lake)
    report = quality_report(spark, lake)
    if any(not r[4] for r in report):
        return report
    published = refresh_gold(spark, lake)
    register_views(spark, lake, database=database)
    return report + [("published", t, None, n, True) for t, n in published.items()]
