"""Aggregate column helpers that keep pandas-style semantics on Spark.

All of them are built-in aggregates, so they are partially aggregated on the
map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sorted_distinct_list(col: Column | str, sep: str = ", ") -> Column:
    """Distinct non-NULL values sorted by code point and joined; '' if none."""
    return F.array_join(F.array_sort(F.collect_set(_c(col))), sep)


def first_non_null(col: Column | str, order: Column | str = "_row_ord") -> Column:
    """The first non-NULL value of ``col`` by ``order`` (file order by default).

    Rows whose value is NULL get a NULL ordering key, which ``min_by`` skips,
    so each column picks its own first non-NULL row.
    """
    c = _c(col)
    return F.min_by(c, F.when(c.isNotNull(), _c(order)))


def sum_or_zero(col: Column | str) -> Column:
    """Sum with NULLs skipped; 0 (not NULL) when every value is NULL."""
    return F.coalesce(F.sum(_c(col)), F.lit(0))


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
