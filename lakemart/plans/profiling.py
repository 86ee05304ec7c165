"""Profiling of raw exports: repeats, key conflicts, dangling references, parsing.

These reports explain what cleaning will do before it runs, and they read
every table whole. Counting repeats and keys is one grouped aggregation per
table, partially aggregated before its shuffle, so a row or key repeated a
very large number of times costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from lakemart.operators.clean import normalize_columns
from lakemart.plans.silver import TIMESTAMP_COLUMNS, clean_export
from lakemart.functions.temporal import parse_timestamp
from lakemart.functions.text import trim_unicode
from lakemart.sources.tables import EXPORT_TABLES, ROW_ORD, Exports

# Natural key of each table whose key repeats are reported.
NATURAL_KEYS = (
    ("order_headers", "order_id"),
    ("shoppers", "customer_id"),
    ("products", "product_id"),
    ("merchants", "seller_id"),
    ("order_reviews", "review_id"),
    ("order_updates", "event_id"),
)

# References between tables: (table, column, referenced table, referenced column).
REFERENCES = (
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_updates", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
    ("order_headers", "customer_id", "shoppers", "customer_id"),
    ("shoppers", "customer_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
    ("merchants", "seller_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "category_names", "product_category_name"),
)


def row_and_distinct_counts(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``distinct_rows`` (NULL equal to NULL)."""
    cols = [c for c in df.columns if c != ROW_ORD]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per table, on raw values."""
    parts = [
        row_and_distinct_counts(df).select(
            F.lit(name).alias("table_name"),
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def key_surplus(df: DataFrame, key: str) -> DataFrame:
    """One row, ``surplus``: rows minus distinct key values (NULL is one value)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus")
    )


def key_duplicate_report(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame], keys=NATURAL_KEYS) -> DataFrame:
    """Key surplus before and after cleaning; what remains after cleaning is a real conflict."""
    parts = []
    for table, key in keys:
        for stage, frames in (("raw", raw), ("clean", cleaned)):
            parts.append(
                key_surplus(frames[table], key).select(
                    F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), F.lit(stage).alias("_stage"), "surplus"
                )
            )
    tagged = reduce(DataFrame.unionByName, parts)
    return tagged.groupBy("table_name", "key_column").agg(
        F.max(F.when(F.col("_stage") == "raw", F.col("surplus"))).alias("surplus_raw"),
        F.max(F.when(F.col("_stage") == "clean", F.col("surplus"))).alias("surplus_clean"),
    )


def dangling(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows and distinct values of ``child.col`` with no match in ``parent``; NULLs skipped.

    The child is reduced to one row per value (with its row count) before the
    anti-join, so a value shared by a large part of the table joins once.
    """
    values = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    targets = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    missing = values.join(targets, "_v", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.count(F.lit(1)).alias("dangling_values"),
    )


def orphan_reference_report(tables: dict[str, DataFrame], refs=REFERENCES) -> DataFrame:
    parts = [
        dangling(tables[t], c, tables[pt], pc).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(pt).alias("ref_table"),
            "dangling_rows", "dangling_values",
        )
        for t, c, pt, pc in refs
    ]
    return reduce(DataFrame.unionByName, parts)


def order_timestamp_parse(headers: DataFrame) -> DataFrame:
    """Every raw order row with its five text timestamps parsed (bad values NULL)."""
    cols = TIMESTAMP_COLUMNS["order_headers"]
    return headers.select("order_id", *[parse_timestamp(c).alias(c) for c in cols])


def column_name_report(raw: DataFrame) -> DataFrame:
    """Position, raw header and normalised name of every column (schema only)."""
    spark = raw.sparkSession
    names = [c for c in raw.columns if c != ROW_ORD]
    normalized = normalize_columns(raw.select(*names)).columns
    rows = [(i + 1, r, n) for i, (r, n) in enumerate(zip(names, normalized))]
    return spark.createDataFrame(rows, "position int, raw_name string, column_name string")


# ---------------------------------------------------------------------------
# Entry points over a folder of raw exports
# ---------------------------------------------------------------------------


def duplicate_row_report_from(spark, export_dir: str) -> DataFrame:
    """:func:`duplicate_row_report` over the raw exports in ``export_dir``."""
    ex = Exports(spark, export_dir)
    return duplicate_row_report({t: ex.raw(t, ordered=False) for t in EXPORT_TABLES})


def key_duplicate_report_from(spark, export_dir: str) -> DataFrame:
    """:func:`key_duplicate_report` over the raw exports in ``export_dir``."""
    ex = Exports(spark, export_dir)
    names = {t for t, _ in NATURAL_KEYS}
    raw = {t: ex.raw(t, ordered=False) for t in names}
    cleaned = {t: clean_export(t, ex.raw(t, ordered=False)) for t in names}
    return key_duplicate_report(raw, cleaned)


def orphan_reference_report_from(spark, export_dir: str) -> DataFrame:
    """Cleaned tables, except the status feed, which is taken as stored."""
    ex = Exports(spark, export_dir)
    tables = {t: clean_export(t, ex.raw(t, ordered=False)) for t in EXPORT_TABLES if t not in ("order_updates", "holidays")}
    tables["order_updates"] = ex.raw("order_updates", ordered=False)
    return orphan_reference_report(tables)


def order_timestamp_parse_from(spark, export_dir: str) -> DataFrame:
    """:func:`order_timestamp_parse` over the raw exports in ``export_dir``."""
    return order_timestamp_parse(Exports(spark, export_dir).raw("order_headers", ordered=False))


def clean_order_reviews_from(spark, export_dir: str) -> DataFrame:
    """The reviews export cleaned the way the Silver layer cleans it."""
    return clean_export("order_reviews", Exports(spark, export_dir).raw("order_reviews", ordered=False))


def _exact_key(column: Column, kind: DataType) -> Column:
    """A short binary value that is equal for equal values only; texts of 32 bytes or more become their digest."""
    if isinstance(kind, (FloatType, DoubleType)):
        column = F.when(column == 0, F.lit(0.0).cast(kind)).otherwise(column)  # 0.0 and -0.0 are one number
    text = column.cast("string")
    return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text.cast("binary"), 256)))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, blank texts, different values and rows with the commonest value.

    Each table is scanned once. Its values are counted per task before the one
    shuffle, so a value that fills most of a column costs one row per task, and
    long texts travel as digests.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [(t, c, 0, False) for t, df in tables.items() for c in df.columns if c != ROW_ORD]
    # a column without rows is still listed
    counts = [spark.createDataFrame(names, "table_name string, column_name string, n bigint, blank boolean").withColumn("value", F.lit(None).cast("binary"))]
    for table, df in tables.items():
        cells = []
        for field in df.drop(ROW_ORD).schema.fields:
            column = F.col(f"`{field.name}`")
            blank = F.coalesce(trim_unicode(column) == "", F.lit(False)) if isinstance(field.dataType, StringType) else F.lit(False)
            cells.append(F.struct(F.lit(field.name).alias("column_name"), _exact_key(column, field.dataType).alias("value"), blank.alias("blank")))
        values = df.select(F.lit(table).alias("table_name"), F.inline(F.array(*cells)))
        counts.append(values.groupBy("table_name", "column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n")))
    filled = F.col("value").isNotNull()
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.max(F.when(filled, F.col("n"))), F.lit(0).cast("bigint")).alias("top_count"),
    )


def column_profile_from(spark, export_dir: str) -> DataFrame:
    """:func:`column_profile` of every export and the feed, as stored."""
    exports = Exports(spark, export_dir)
    return column_profile({t: exports.raw(t, ordered=False) for t in EXPORT_TABLES})
