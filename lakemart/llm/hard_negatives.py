"""Hard negatives for contrastive training, found by segment summaries.

A vector is cut into segments, each summarised by its mean and its deviation
from it. The inner product of two vectors lies within the products of their
deviations around the products of their means. Coarse segments are tried first;
only rows that could still be among the wanted ones are looked at in finer
segments, and what remains is scored exactly in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.storage import saved

SEGMENT_LENGTHS = (16, 4, 2)
BLOCK_BYTES = 32 << 20  # of rows, and of anchors, that meet in one task
LEAST_BLOCK = 2_000  # rows; smaller tables aren't split further
PAIRS = 4 << 20  # pairs bounded at a time
ANY_SCORE = 1 << 62  # no score is beyond this, on either side
LONGEST = 3e8  # length of a scaled vector from which a hundred times a score may not fit 64 bits


def _summaries(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Means, times the square root of the segment's length, and deviations of each segment."""
    cuts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff(np.append(cuts, vectors.shape[1]))
    means = np.add.reduceat(vectors, cuts, axis=1) / sizes
    deviations = np.sqrt(np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, cuts, axis=1))
    return means * np.sqrt(sizes), deviations


def _certain(low: np.ndarray, high: np.ndarray, alive: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> np.ndarray:
    """For each anchor a score that its ``k`` best rows between ``least`` and ``most`` are sure to reach."""
    if low.shape[1] < k:
        return least
    inside = np.where(alive & (low >= least) & (high <= most), low, -np.inf)
    return np.maximum(least, np.partition(inside, -k, axis=1)[:, -k:].min(1)[:, None])


def best_in_ranges(
    anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, ranges: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, range, row and score of the rows that may be among the ``k`` best of each range.

    ``ranges`` holds the least and most score by anchor and range, ``allowed``
    which rows an anchor may take. Rows with the same score as the last are all returned.
    """
    longest = [np.sqrt((v.astype(float) ** 2).sum(1).max(initial=0)) for v in (anchors, rows)]
    exact = np.float64 if 100 * longest[0] * longest[1] < 2**53 else np.int64
    slack = 1e-9 * longest[0] * longest[1] + 1e-6
    left = np.arange(len(rows))
    alive = allowed
    for length in SEGMENT_LENGTHS:
        (mean, deviation), (row_mean, row_deviation) = _summaries(anchors.astype(float), length), _summaries(rows[left].astype(float), length)
        middle, spread = mean @ row_mean.T, deviation @ row_deviation.T + slack
        low, high = middle - spread, middle + spread
        reach = np.zeros_like(alive)
        for r in range(ranges.shape[1]):
            least, most = ranges[:, r, :1], ranges[:, r, 1:]
            reach |= (high >= _certain(low, high, alive, least, most, k)) & (low <= most)
        alive = alive & reach
        some = alive.any(0)
        left, alive = left[some], alive[:, some]
    scores = anchors.astype(exact) @ rows[left].astype(exact).T
    for r in range(ranges.shape[1]):
        fits = alive & (scores >= ranges[:, r, :1]) & (scores <= ranges[:, r, 1:])
        ranked = np.where(fits, scores, exact(-ANY_SCORE))
        if len(left) > k:
            fits &= ranked >= np.partition(ranked, -k, axis=1)[:, -k:].min(1)[:, None]
        anchor, row = np.nonzero(fits)
        yield anchor, np.full(len(anchor), r), left[row], scores[anchor, row].astype(np.int64)


def _dealt(rows: DataFrame, anchors: DataFrame, keys: list[str]) -> DataFrame:
    """Rows (``held``) and anchors in groups ``keys, part, turn`` of bounded size, so that every two with equal keys meet once."""
    cores = rows.sparkSession.sparkContext.defaultParallelism

    def blocks(df: DataFrame, name: str) -> DataFrame:
        n = F.count(F.lit(1))
        by_size = F.ceil(n * F.max(F.size("embedding")) * 4 / BLOCK_BYTES)
        return df.groupBy(*keys).agg(by_size.alias(name), F.least(F.lit(cores), F.ceil(n / LEAST_BLOCK)).alias("spread"))

    # parts are also small enough to keep every core busy
    crowds = blocks(rows, "parts").withColumn("parts", F.greatest("parts", "spread")).join(blocks(anchors, "turns").drop("spread"), keys)
    crowds = saved(crowds.drop("spread"), "crowds")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n))

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    held = rows.join(crowds, keys).select(*rows.columns, own("parts").alias("part"), each("turns").alias("turn"))
    asked = anchors.join(crowds, keys).select(*anchors.columns, each("parts").alias("part"), own("turns").alias("turn"))
    return held.unionByName(asked, allowMissingColumns=True).withColumn("held", F.col("positives").isNull())


def _search(rows: DataFrame, anchors: DataFrame, keys: list[str], k: int, same_label: bool, percent: tuple[int, int]) -> DataFrame:
    """The best ``k`` rows of each anchor and positive: ``anchor_id, positive_id, positive_score, vec_id, score, rank``.

    An anchor's column ``positives`` has the positives whose share ``percent`` of
    the score bounds what is searched; without an id there are no bounds.
    """
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def compare(table: pa.Table) -> pa.Table:
        held = table.column("held").to_numpy()
        ids = table.column("vec_id").to_numpy()
        labels = table.column("label").to_numpy()
        vectors = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        rows, queries = np.flatnonzero(held), np.flatnonzero(~held)
        # by length of list, so that the ranges form an array
        positives = [table.column("positives")[int(q)].as_py() for q in queries]
        out = [[np.zeros(0, np.int64)] * 5]
        counts = np.array([len(p) for p in positives])
        step = max(1, PAIRS // max(1, len(rows)))
        for n in np.unique(counts):
            own = np.flatnonzero(counts == n)
            for at in range(0, len(own), step):
                chosen = own[at : at + step]
                who = queries[chosen]
                known = np.array([[(p["vec_id"] or 0, p["score"] or 0) for p in positives[i]] for i in chosen], np.int64)
                allowed = (labels[who][:, None] == labels[rows]) == same_label
                if same_label:
                    allowed &= ids[who][:, None] != ids[rows]
                    ranges = np.broadcast_to([-ANY_SCORE, ANY_SCORE], (len(who), n, 2))
                else:
                    # whole bounds: a share of a score is reached by the next whole number
                    bounds = known[:, :, 1]
                    ranges = np.stack([-(-percent[0] * bounds // 100), percent[1] * bounds // 100], 2)
                for anchor, r, row, score in best_in_ranges(vectors[who], vectors[rows], allowed, ranges, k):
                    order = np.lexsort((ids[rows][row], -score, anchor))
                    anchor, r, row, score = anchor[order], r[order], row[order], score[order]
                    first = np.searchsorted(anchor, anchor)
                    keep = np.arange(len(anchor)) - first < k
                    anchor, r, row, score = anchor[keep], r[keep], row[keep], score[keep]
                    out.append([ids[who][anchor], known[anchor, r, 0], known[anchor, r, 1], ids[rows][row], score])
        return pa.table([np.concatenate(c) for c in zip(*out)], names=names)

    found = _dealt(rows, anchors, keys).groupBy(*keys, "part", "turn").applyInArrow(compare, ", ".join(f"{c} long" for c in names))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: float = 256.0
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, which must be unique, ``label`` and ``embedding``;
    ``anchor`` says which rows to search for. A component becomes the whole number
    ``floor(scale * x)`` and a score is the inner product. An anchor's positives are
    the ``positives`` other rows of its label with the highest score. For each of
    them the ``negatives`` highest rows of other labels are returned whose score is
    within ``percent`` of the positive's. Equal scores go by the smaller ``vec_id``.

    Rows without an id, label or vector, with a NULL or non-finite component or
    longer than 3e8 after scaling take no part. Vectors are compared with those of
    their own number of components. Other columns are ignored.
    """
    norm = F.expr(f"aggregate(embedding, 0D, (s, x) -> s + {scale}D * x * {scale}D * x)")
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"), anchor.alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (norm < LONGEST**2) & (F.size("embedding") > 0))
    whole = F.expr(f"transform(embedding, x -> cast(floor({scale}D * x) AS int))")
    rows = saved(rows.select("vec_id", F.xxhash64("label").alias("label"), whole.alias("embedding"), F.size("embedding").alias("size"), "anchor"), "scaled")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    open_end = "array(named_struct('vec_id', cast(NULL AS bigint), 'score', cast(NULL AS bigint)))"
    found = _search(rows, anchors.withColumn("positives", F.expr(open_end)), ["size", "label"], positives, True, percent)
    lists = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = _search(rows, anchors.join(saved(lists, "positives"), "vec_id"), ["size"], negatives, False, percent)
    return found.select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
