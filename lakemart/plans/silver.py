"""Silver layer: table specs, cleaning of raw tables, and the refresh job.

Cleaning order per table: normalise column names, give declared columns
their types, drop rows repeated in every column, parse the listed
timestamp columns, then trim every text value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemart.functions.casts import exact_cast
from lakemart.functions.text import trim_unicode
from lakemart.operators.clean import coerce_timestamps, data_columns, dedup_rows, normalize_columns, trim_strings
from lakemart.sources import lake as L
from lakemart.sources.tables import ROW_ORD, Exports

# Text columns parsed into timestamps during cleaning, per table.
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
    "holidays": ("date",),
}

# Non-text columns of the marketplace tables. Raw tables landed from CSV are
# all text; these columns get their types before repeats are compared.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "order_lines": {"order_item_id": "bigint", "price": "decimal(18,2)", "freight_value": "decimal(18,2)"},
    "order_payments": {
        "payment_sequential": "bigint",
        "payment_installments": "bigint",
        "payment_value": "decimal(18,2)",
    },
    "order_reviews": {"review_score": "bigint"},
    "products": {
        "product_name_lenght": "bigint",
        "product_description_lenght": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": "bigint",
        "product_length_cm": "bigint",
        "product_height_cm": "bigint",
        "product_width_cm": "bigint",
    },
    "geo_points": {"geolocation_lat": "double", "geolocation_lng": "double"},
    "order_updates": {"status_ts": "timestamp_ntz", "landed_ts": "timestamp_ntz"},
}


def timestamp_columns(table: str) -> tuple[str, ...]:
    return TIMESTAMP_COLUMNS.get(table, ())


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast declared columns that arrive as text, without loss; typed columns pass unchanged."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[exact_cast(c, types[c]).alias(c) if c in types and c in text else F.col(c) for c in df.columns])


def clean_export(table: str, df: DataFrame, dedup: bool = True) -> DataFrame:
    """Clean one raw table the way the Silver layer does.

    ``dedup=False`` skips the repeat check; callers use it only when they
    keep the first row per key, which a repeat check never removes.
    """
    out = apply_types(normalize_columns(df), COLUMN_TYPES.get(table, {}))
    if dedup:
        out = dedup_rows(out)
    out = coerce_timestamps(out, timestamp_columns(table))
    return trim_strings(out)


def clean_order_rows(table: str, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Some ``columns`` of the cleaned rows of a table that belongs to orders, in one shuffle by order.

    Repeats are found within each order by a hash of the whole row, so columns
    that nobody asked for, such as review texts, are read but never shuffled.
    Sums and first values per ``order_id`` need no further shuffle.
    """
    rows = apply_types(normalize_columns(df), COLUMN_TYPES.get(table, {}))
    whole = data_columns(rows)
    # the hash skips NULLs, so where they stand is hashed too
    row = F.xxhash64(*whole, *[F.col(c).isNull() for c in whole]).alias("_row")
    narrow = rows.select(trim_unicode("order_id").alias("order_id"), *columns, row, ROW_ORD).repartition("order_id")
    once = narrow.groupBy("order_id", *columns, "_row").agg(F.min(ROW_ORD).alias(ROW_ORD)).drop("_row")
    parsed = coerce_timestamps(once, timestamp_columns(table))
    text = [f.name for f in parsed.schema.fields if isinstance(f.dataType, StringType) and f.name != "order_id"]
    return parsed.withColumns({c: trim_unicode(c) for c in text})


def cleaned(exports: Exports, table: str, dedup: bool = True) -> DataFrame:
    """Read an export and clean it; rows keep their ``_row_ord``."""
    return clean_export(table, exports.raw(table), dedup=dedup)


def read_bronze(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """The newest raw data of a table, with file order.

    Snapshot tables give their newest complete snapshot. Keyed extracts
    (holidays by year) give every key, each key holding its latest extract.
    """
    from lakemart.plans.bronze import bronze_dir
    from lakemart.sources.tables import read_parquet_ordered

    path = bronze_dir(lake, table)
    dirs = L.list_dirs(spark, path)
    if any(d.startswith(L.SNAPSHOT_PREFIX) for d in dirs):
        return L.read_latest_ordered(spark, path)
    if any("=" in d for d in dirs):
        return read_parquet_ordered(spark, path)
    raise FileNotFoundError(f"no raw data for {table} under {path}")


def refresh_silver(spark: SparkSession, lake: str, tables: list[str] | None = None) -> dict[str, int]:
    """Clean the newest raw data of every table and overwrite the Silver layer.

    Fails when the raw layer holds no table. Returns rows written per table.
    """
    from lakemart.session import run_concurrently

    names = tables if tables is not None else L.list_dirs(spark, f"{lake.rstrip('/')}/bronze")
    if not names:
        raise FileNotFoundError(f"raw layer under {lake} is empty")
    plans = {t: clean_export(t, read_bronze(spark, lake, t)) for t in names}
    return run_concurrently({t: (lambda t=t: L.write_table(plans[t], lake, "silver", t)) for t in names})
