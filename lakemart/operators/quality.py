"""Data-quality checks that report instead of raising, and the gate that raises.

Every check yields rows of one report shape:
``(check, table_name, column_name, violations, passed)``. Checks on the same
table are fused into a single aggregation, so the gate reads each table once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "check string, table_name string, column_name string, violations bigint, passed boolean"


class QualityGateError(RuntimeError):
    """Raised by :func:`enforce` when at least one check failed; ``report`` has every check's row."""

    def __init__(self, report: list[tuple]):
        self.report = report
        self.failed = failed = [r for r in report if not r[4]]
        super().__init__("quality gate failed: " + "; ".join(f"{r[0]} {r[1]}.{r[2] or '*'}={r[3]}" for r in failed))


@dataclass(frozen=True)
class TableChecks:
    """What to check on one table: presence, at least ``min_rows`` rows, unique keys, signs."""

    table: str
    unique_key: str | None = None
    non_negative: tuple[str, ...] = ()
    min_rows: int = 1


def check_columns(df: DataFrame, table: str, columns: Sequence[str]) -> list[tuple]:
    """One ``column_exists`` row per required column (schema only, no scan)."""
    return [("column_exists", table, c, 0 if c in df.columns else 1, c in df.columns) for c in columns]


def table_check_rows(df: DataFrame | None, spec: TableChecks) -> list[tuple]:
    """Existence, size, uniqueness and sign checks of one table in one aggregation.

    Uniqueness counts surplus rows: rows minus distinct key values, with NULL
    counted as one value (so one NULL key passes and two are one surplus).
    """
    t = spec.table
    if df is None:
        rows = [("exists", t, None, 1, False), ("min_rows", t, None, 1, False)]
        if spec.unique_key:
            rows.append(("unique", t, spec.unique_key, None, False))
        rows += [("non_negative", t, c, None, False) for c in spec.non_negative]
        return rows
    present = set(df.columns)
    key = spec.unique_key if spec.unique_key in present else None
    signs = [c for c in spec.non_negative if c in present]
    negs = [F.count_if(F.col(c) < 0).alias(f"_neg_{i}") for i, c in enumerate(signs)]
    if key:
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c) < 0).alias(f"_neg_{i}") for i, c in enumerate(signs)]
        )
        stats = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
            F.count(F.lit(1)).alias("_keys"),
            *[F.coalesce(F.sum(f"_neg_{i}"), F.lit(0)).alias(f"_neg_{i}") for i in range(len(signs))],
        ).first()
    else:
        stats = df.agg(F.count(F.lit(1)).alias("_rows"), *negs).first()
    n = int(stats["_rows"])
    rows = [("exists", t, None, 0, True), ("min_rows", t, None, 0 if n >= spec.min_rows else 1, n >= spec.min_rows)]
    if spec.unique_key:
        if key:
            surplus = n - int(stats["_keys"])
            rows.append(("unique", t, key, surplus, surplus == 0))
        else:
            # a checked column that is missing fails its check instead of stopping the report
            rows.append(("unique", t, spec.unique_key, None, False))
    for c in spec.non_negative:
        if c in present:
            v = int(stats[f"_neg_{signs.index(c)}"] or 0)
            rows.append(("non_negative", t, c, v, v == 0))
        else:
            rows.append(("non_negative", t, c, None, False))
    return rows


def order_report(rows: Iterable[tuple], order: Sequence[str] = ("exists", "min_rows", "unique", "non_negative")) -> list[tuple]:
    """Sort report rows by check kind in gate order, keeping table order within a kind."""
    rank = {k: i for i, k in enumerate(order)}
    indexed = list(enumerate(rows))
    indexed.sort(key=lambda p: (rank.get(p[1][0], len(rank)), p[0]))
    return [r for _, r in indexed]


def report_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def enforce(rows: list[tuple]) -> list[tuple]:
    """Return the report if every check passed; otherwise raise :class:`QualityGateError`."""
    if not all(r[4] for r in rows):
        raise QualityGateError(rows)
    return rows
