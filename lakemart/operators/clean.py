"""Generic cleaning operators: the Silver layer's DataFrame -> DataFrame steps.

The order matters and is kept: names are normalised, whole-row repeats are
dropped, listed timestamp columns are parsed, and only then is text trimmed.
So ``"a"`` and ``"a "`` both survive the repeat check and become equal keys
afterwards, which the key-uniqueness check then reports.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemart.functions.temporal import parse_timestamp
from lakemart.functions.text import normalize_name, trim_unicode
from lakemart.sources.tables import ROW_ORD


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, spaces and hyphens to underscores.

    Raises ``ValueError`` when two columns would end up with the same name.
    """
    names = [c if c == ROW_ORD else normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ROW_ORD]


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (NULL equals NULL).

    With a ``_row_ord`` column the earliest copy's position is kept. Grouping
    collapses copies map-side before the shuffle, so even a row repeated
    millions of times costs one partial row per task.
    """
    cols = data_columns(df)
    if ROW_ORD not in df.columns:
        return df.dropDuplicates()
    return df.groupBy(*cols).agg(F.min(ROW_ORD).alias(ROW_ORD)).select(*df.columns)


def coerce_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the listed text columns into ``timestamp_ntz``; absent ones are skipped."""
    present = set(df.columns)
    wanted = {c for c in columns if c in present}
    if not wanted:
        return df
    return df.select(*[parse_timestamp(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode whitespace around every string value; blank gives ''."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[trim_unicode(c).alias(c) if c in string_cols else F.col(c) for c in df.columns])


def clean_table(df: DataFrame, timestamp_columns: Iterable[str] = (), dedup: bool = True) -> DataFrame:
    """Normalise names, drop whole-row repeats, parse timestamps, trim text.

    ``dedup=False`` skips the repeat check. Use it only when the caller keeps
    the first row per key anyway: the earliest copy of any row is never the
    one removed, so first-row-per-key results are the same and a full shuffle
    is saved.
    """
    out = normalize_columns(df)
    if dedup:
        out = dedup_rows(out)
    out = coerce_timestamps(out, timestamp_columns)
    return trim_strings(out)


def project(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Keep the listed columns in order; tolerant mode skips absent ones."""
    missing = [c for c in columns if c not in df.columns]
    if strict and missing:
        raise ValueError(f"missing columns: {missing}")
    keep = [c for c in columns if c in df.columns]
    if ROW_ORD in df.columns and ROW_ORD not in keep:
        keep.append(ROW_ORD)
    return df.select(*keep)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Column | str = ROW_ORD) -> DataFrame:
    """Keep the first whole row per key in ``order``; NULL is a key value.

    ``row_number() == 1`` is planned with a group limit on both sides of the
    shuffle, so a hot key sends at most one row per task across the network.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(order_col.asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNotNull())
