"""Cleaning that sets bad rows aside instead of blanking values or failing.

Every distinct raw row goes either to the cleaned table, exactly as the plain
refresh would write it, or with its original values and the reasons to the
quarantine table of the same name. Both are overwritten by each run, so a
rerun repeats nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemart.functions.casts import readable_as
from lakemart.functions.temporal import parse_timestamp
from lakemart.functions.text import trim_unicode
from lakemart.operators.clean import dedup_rows, normalize_columns
from lakemart.plans.silver import COLUMN_TYPES, clean_export, read_bronze, timestamp_columns
from lakemart.session import run_concurrently, stored
from lakemart.sources import lake as L

REASONS = "_reasons"

# The tables of an order and what tells their rows apart within it.
ROW_IDS = {"order_headers": None, "order_lines": "order_item_id", "order_payments": "payment_sequential", "order_reviews": "review_id"}


def judge_rows(table: str, raw: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Each distinct row of a raw table with its sorted ``_reasons``, an empty list for a good row.

    ``bad_timestamp``: text that cleaning would turn into NULL; ``bad_number``:
    text that its declared type can't hold; ``negative_payment``; and
    ``unknown_order``: an order id that isn't among ``known_orders``, which has
    one cleaned ``order_id`` per row. A NULL value is no reason.
    """
    rows = dedup_rows(normalize_columns(raw))
    text = {f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)}
    types = {c: t for c, t in COLUMN_TYPES.get(table, {}).items() if c in text}

    def unreadable(columns: dict) -> F.Column:
        return reduce(lambda a, b: a | b, [F.col(c).isNotNull() & v.isNull() for c, v in columns.items()], F.lit(False))

    found = {
        "bad_timestamp": unreadable({c: parse_timestamp(c) for c in timestamp_columns(table) if c in text}),
        "bad_number": unreadable({c: readable_as(F.col(c), t) for c, t in types.items()}),
    }
    if "payment_value" in rows.columns:
        value = F.col("payment_value")
        value = readable_as(value, types["payment_value"]) if "payment_value" in types else value
        found["negative_payment"] = F.coalesce(value < 0, F.lit(False))
    if table != "order_headers":
        known = known_orders.select(F.col("order_id").alias("_known"))
        rows = rows.join(known, trim_unicode("order_id") == F.col("_known"), "left")
        found["unknown_order"] = F.col("order_id").isNotNull() & F.col("_known").isNull()
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(bad, name) for name, bad in found.items()])))
    return rows.withColumn(REASONS, reasons).drop("_known")


def refresh_with_quarantine(spark: SparkSession, lake: str, tables: dict[str, str | None] = ROW_IDS) -> DataFrame:
    """Clean the newest raw order tables and set their bad rows aside; returns the quarantine report."""
    raw = {t: read_bronze(spark, lake, t) for t in tables}
    headers = normalize_columns(raw["order_headers"] if "order_headers" in raw else read_bronze(spark, lake, "order_headers"))
    known = headers.select(trim_unicode("order_id").alias("order_id")).distinct()

    def split(table: str) -> None:
        # judged once, then written to both sides
        judged = stored(judge_rows(table, raw[table], known))
        good = judged.where(F.size(REASONS) == 0).drop(REASONS)
        typed_later = any(isinstance(good.schema[c].dataType, StringType) for c in COLUMN_TYPES.get(table, {}) if c in good.columns)
        L.write_table(clean_export(table, good, dedup=typed_later), lake, "silver", table)
        L.write_table(judged.where(F.size(REASONS) > 0), lake, "quarantine", table)

    run_concurrently({t: (lambda t=t: split(t)) for t in tables})
    return quarantine_report(spark, lake, tables)


def quarantine_report(spark: SparkSession, lake: str, tables: dict[str, str | None] = ROW_IDS) -> DataFrame:
    """``table_name, order_id, row_id, reasons`` of every row set aside."""
    parts = []
    for table, row_id in tables.items():
        rows = L.read_table(spark, lake, "quarantine", table)
        own = F.col(row_id) if row_id else F.lit(None)
        parts.append(
            rows.select(
                F.lit(table).alias("table_name"),
                trim_unicode("order_id").alias("order_id"),
                own.cast("string").alias("row_id"),
                F.array_join(REASONS, ", ").alias("reasons"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
