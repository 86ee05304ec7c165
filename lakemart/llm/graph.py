"""Connected components of links that may not fit one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: for every linked id the smallest id it can reach.

    ``links`` has two bigint columns; direction, repeats, self links and NULLs
    do not matter. Alternates large-star and small-star steps until nothing
    changes, which takes a number of steps that grows with the logarithm of
    the largest component. Minima are pre-aggregated, so a node with very many
    links does not gather them in one task.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    before = None
    while True:
        edges = saved(edges, "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("next"))
        )
        nearest = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("low"))
        large = both.join(nearest, "node").where("next > node").select(F.col("next").alias("high"), "low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        rest = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = rest.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
    roots = edges.select(F.col("low").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)


def block_groups(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches over the links of a block."""
    rows, columns = rows.copy(), columns.copy()
    far = np.iinfo(np.int64).max
    while True:
        by_row = np.minimum(rows, np.where(linked, columns, far).min(1))
        by_column = np.minimum(columns, np.where(linked, by_row[:, None], far).min(0))
        if (by_row == rows).all() and (by_column == columns).all():
            return rows, columns
        rows, columns = by_row, by_column
