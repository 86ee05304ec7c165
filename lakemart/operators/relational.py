"""Joins, sorts and top-k with explicit NULL rules.

Two NULL conventions meet here: lookups built from cleaned exports match
NULL to NULL (``eqNullSafe``), while dashboard joins use plain SQL equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup: DataFrame | None, key: str) -> DataFrame:
    """Left-join a lookup on ``key``, NULL matching NULL; fan-out is kept.

    Adaptive execution measures the lookup when its stage finishes and
    broadcasts it only if it is under the broadcast threshold. Without a
    lookup ``df`` is returned unchanged.
    """
    if lookup is None or key not in lookup.columns:
        return df
    extra = [c for c in lookup.columns if c != key]
    right = lookup.select(F.col(key).alias("_lk"), *extra)
    joined = df.join(right, df[key].eqNullSafe(right["_lk"]), "left")
    return joined.drop("_lk")


def attach_rollups(parent: DataFrame, key: str, rollups: Sequence[DataFrame]) -> DataFrame:
    """Left-join per-key aggregates to a parent; parents without children survive.

    Each rollup must already be one row per key, so there is no fan-out and
    the joins reuse the key partitioning the aggregates produced.
    """
    out = parent
    for r in rollups:
        out = out.join(r, key, "left")
    return out


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """SQL left join of a fact to a dimension; unmatched facts keep NULLs.

    Spark chooses broadcast or sort-merge from runtime sizes (adaptive
    execution), since dimensions grow with the data.
    """
    return fact.join(dim, key, "left")


def sort_nulls_last(df: DataFrame, col: str | Column, descending: bool = False, *tiebreak: Column) -> DataFrame:
    """Sort on one key with NULLs last in either direction, then tie-breakers."""
    c = F.col(col) if isinstance(col, str) else col
    primary = c.desc_nulls_last() if descending else c.asc_nulls_last()
    return df.orderBy(primary, *tiebreak)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-task top-k then a merge."""
    return df.orderBy(*order).limit(k)
