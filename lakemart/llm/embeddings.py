"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, one for each half of the vector, form a product grid, and each
vector is kept in its nearest cell. A search visits cells in order of the sum
of both halves' distances; how many is set on a sample, so that neighbours at
the threshold are reached with the target recall. What is found is verified by
its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.graph import block_groups, connected_components
from lakemart.llm.storage import saved

SAMPLE = 10_000  # vectors that the codebooks and the number of visited cells are fitted on, or more for large codebooks
PER_CELL = 50  # vectors a cell holds on average
PER_CODE = 20  # sampled vectors for each entry of a codebook, at least
BLOCK = 1_000  # vectors of a cell compared at a time
TARGET_RECALL = 0.98


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves and the number of cells a search visits."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int

    def nearest_cells(self, unit: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each unit vector, nearest first."""
        cut = self.halves[0].shape[1]
        orders, distances = [], []
        for codes, part in zip(self.halves, (unit[:, :cut], unit[:, cut:])):
            d = (codes**2).sum(1) - 2 * part @ codes.T + (part**2).sum(1)[:, None]
            orders.append(np.argsort(d, axis=1, kind="stable"))
            distances.append(np.take_along_axis(d, orders[-1], 1))
        k = len(self.halves[1])
        # a cell comes after all that are no farther in both halves, so only these can be among the nearest
        i, j = np.nonzero(np.outer(np.arange(1, len(self.halves[0]) + 1), np.arange(1, k + 1)) <= visits)
        first = np.argsort(distances[0][:, i] + distances[1][:, j], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(orders[0][:, i] * k + orders[1][:, j], first, 1)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    codes = points[rng.choice(len(points), size, replace=False)]
    for _ in range(steps):
        nearest = np.argmin((codes**2).sum(1) - 2 * points @ codes.T, axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def _codes(total: int) -> int:
    """Entries of each codebook: the cells, their square, grow with the table."""
    return max(1, int(np.sqrt(total / PER_CELL)))


def fit_index(sample: np.ndarray, total: int, cosine: float, recall: float = TARGET_RECALL) -> MultiIndex:
    """Fit on unit vectors of a sample for an index of ``total`` vectors.

    Each sampled vector gets a made-up neighbour at exactly the threshold in a
    random direction; enough cells are visited to reach that share of them.
    """
    rng = np.random.default_rng(11)
    size = min(len(sample), _codes(total))
    cut = sample.shape[1] // 2
    index = MultiIndex((_codebook(sample[:, :cut], size, rng), _codebook(sample[:, cut:], size, rng)), 1)
    some = sample[:1000]
    aside = rng.normal(size=some.shape)
    aside -= (aside * some).sum(1)[:, None] * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    home = index.nearest_cells(cosine * some + np.sqrt(1 - cosine**2) * aside, 1)
    visits = 1
    while visits < size * size and (index.nearest_cells(some, visits) == home).any(axis=1).mean() < recall:
        visits = min(size * size, visits + max(1, visits // 3))
    return MultiIndex(index.halves, visits)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _dealt(kept: DataFrame, searches: DataFrame, visited: DataFrame) -> DataFrame:
    """Kept vectors (``held``) and searches in groups ``label, cell, part, turn`` of bounded size.

    A crowded cell is dealt into parts and the searches that visit it into
    turns; every part meets every turn once. ``visited`` has the label and
    cell of each search.
    """
    cell = ["label", "cell"]
    crowds = kept.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    crowds = saved(crowds.join(visited.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("turns")), cell), "crowds")

    def own(n: str):
        return F.pmod(F.xxhash64("vec_id"), F.col(n))

    def each(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    held = kept.join(crowds, cell).select(*kept.columns, own("parts").alias("part"), each("turns").alias("turn"), F.lit(True).alias("held"))
    asked = searches.join(crowds, cell).select(*kept.columns, each("parts").alias("part"), own("turns").alias("turn"), F.lit(False).alias("held"))
    return held.unionByName(asked)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = TARGET_RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Vectors are linked if their labels are equal and not NULL and their cosine
    reaches the threshold; those of different lengths aren't compared. Vectors
    that are NULL, zero or hold NULL or non-finite numbers are linked with
    nothing. Equal vectors are searched once and count as often as they occur.
    ``vec_id`` must be unique; ``component_id`` is the smallest one reachable over links.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    norm = F.expr("aggregate(embedding, 0D, (s, x) -> s + x * x)")
    usable = rows.where(F.col("label").isNotNull() & (norm > 0) & (norm < float("inf")))
    # each length has its own index; a table of embeddings has one, or a few after a change of model
    lengths = [r["n"] for r in usable.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()]
    linked = None
    for n in lengths:
        part = _links(usable.where(F.size("embedding") == n), cosine, recall)
        linked = part if linked is None else linked.unionByName(part)
    if linked is None:
        linked = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _links(usable: DataFrame, cosine: float, recall: float) -> DataFrame:
    """``vec_id, n_links, component_id`` of vectors that all have the same length."""
    distinct = saved(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE, PER_CODE * _codes(total))).select("embedding").collect()
    index = fit_index(_unit(np.array([r["embedding"] for r in sample])), total, cosine, recall)

    names = ["label", "cell", "vec_id", "copies", "embedding"]

    def place(visits: int, columns: int = len(names)):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
                for at in range(0, len(points), BLOCK):
                    cells = index.nearest_cells(_unit(points[at : at + BLOCK]), visits)
                    part = batch.slice(at, BLOCK).select(list(range(columns - 1)))
                    part = part.take(pa.array(np.repeat(np.arange(len(cells)), cells.shape[1])))
                    placed = [part.column(0), pa.array(cells.reshape(-1).astype(np.int64)), *part.columns[1:]]
                    yield pa.record_batch(placed, names[:columns])

        return run

    label = dict(usable.dtypes)["label"]
    schema = f"label {label}, cell long, vec_id long, copies long, embedding array<double>"
    known = distinct.select("label", "vec_id", "copies", "embedding")
    kept = saved(known.mapInArrow(place(1), schema), "cells")
    searches = known.mapInArrow(place(index.visits), schema)
    visited = known.mapInArrow(place(index.visits, 2), f"label {label}, cell long")

    def compare(table: pa.Table) -> pa.Table:
        held = table.column("held").to_numpy()
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        points = _unit(table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        out = []
        own, own_ids = points[held], ids[held]
        for at in range(0, int((~held).sum()), BLOCK):
            asking = np.flatnonzero(~held)[at : at + BLOCK]
            linked = points[asking] @ own.T >= cosine
            linked |= ids[asking][:, None] == own_ids
            count = linked @ copies[held] - (ids[asking][:, None] == own_ids) @ copies[held]
            low, low_own = block_groups(linked, ids[asking], own_ids)
            # a held vector whose own search doesn't visit the asking one's cell learns of the link here
            found = linked & (ids[asking][:, None] != own_ids)
            missed = np.zeros(len(own_ids), np.int64)
            a, h = (np.flatnonzero(found.any(axis)) for axis in (1, 0))
            if len(a):
                home, seen = index.nearest_cells(points[asking[a]], 1)[:, 0], index.nearest_cells(own[h], index.visits)
                unseen = np.array([~np.isin(home, cells) for cells in seen]).T
                missed[h] = copies[asking[a]] @ (found[np.ix_(a, h)] & unseen)
            out += [(ids[asking], low, count), (own_ids, low_own, missed)]
        if not out:
            return pa.table({"vec_id": pa.array([], pa.int64()), "low": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        vec_id, low, n = (np.concatenate(c) for c in zip(*out))
        some = (n > 0) | (vec_id != low)
        return pa.table({"vec_id": vec_id[some], "low": low[some], "n": n[some].astype(np.int64)})

    found = _dealt(kept, searches, visited).groupBy("label", "cell", "part", "turn").applyInArrow(compare, "vec_id long, low long, n long")
    found = saved(found, "found")
    groups = connected_components(found.select("vec_id", "low"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    firsts = distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    firsts = firsts.select(
        "label",
        "embedding",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return usable.join(firsts, ["label", "embedding"]).select("vec_id", "n_links", "component_id")


def near_duplicate_vectors_from(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, from a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
