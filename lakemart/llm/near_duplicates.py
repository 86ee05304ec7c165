"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

Every text becomes its set of word shingles. Its sketch fills a fixed number
of coordinates in rounds: in a round each shingle falls into one hashed
coordinate with a hashed value and the smallest stays; a second series of
rounds serves one coordinate each, so even a single shingle fills them all.
Documents that agree on a band of coordinates are candidates, and candidates
are linked only if their full sets are similar enough.

A bucket of candidates is never expanded into rows for all its pairs. Each
member is checked against the bucket's most central document, the one that
meets most others. Where a bucket still holds separate groups, members are
checked against the centre of another of its groups, until a pass finds no new
link. These passes join most of a large group cheaply; what they leave apart in
a bucket is then compared in full, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.graph import block_groups, connected_components
from lakemart.llm.storage import memory_returned, saved
from lakemart.llm.text import Words, mix, word_slices

BANDS, ROWS = 25, 6  # a pair with similarity 0.85 is missed by all bands once in 140,000
BLOCK = 500  # members of a bucket compared with as many others at a time
BLOCK_SHINGLES = 2_000_000  # and their shingles, both on average
SLICE_BYTES = 1 << 20  # of text hashed at a time; a longer text is hashed alone
COLUMNS = 4096  # shingles counted at a time
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (64-bit hashes, ascending per row) and the bounds of each row's.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    hashes, counts = words.hashes(), words.counts
    n = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    start, length = words.first[:-1][owner] + place, np.minimum(counts, size)[owner]
    out = length.astype(np.uint64)
    for k in range(size):
        inside = k < length
        out[inside] = mix(out[inside] * _ODD + hashes[start[inside] + k])
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(counts)))])


def similarity_sketches(shingles: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` coordinates per set; the share of equal coordinates estimates similarity."""
    rows = len(bounds) - 1
    sketch = np.full(rows * width, _EMPTY)
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    for r in range(2 * width):
        if not len(shingles):
            break
        drawn = mix(shingles ^ mix(np.full(1, r + 1, np.uint64) * _ODD))
        column = ((drawn >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64) if r < width else r - width
        value = (np.uint64(r) << np.uint64(50)) | (mix(drawn) >> np.uint64(14))
        np.minimum.at(sketch, owner * width + column, value)
        open_rows = (sketch.reshape(rows, width) == _EMPTY).any(axis=1)
        left = open_rows[owner]
        shingles, owner = shingles[left], owner[left]
    return sketch.reshape(rows, width)


def _sketch_table(documents: DataFrame, shingle: int, lower: bool) -> DataFrame:
    """``doc_id, size, sum, mixed, bands``: set size, two digests of the set, and a key per band."""

    @memory_returned
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), lower, SLICE_BYTES):
                shingles, bounds = shingle_sets(words, shingle)
                rows, sizes = len(bounds) - 1, np.diff(bounds)
                digests = []
                for values in (shingles, mix(shingles ^ _ODD)):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                    digests.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                parts = similarity_sketches(shingles, bounds, BANDS * ROWS).reshape(rows, BANDS, ROWS)
                keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (rows, 1))
                for k in range(ROWS):
                    keys = mix(keys * _ODD + parts[:, :, k])
                keys = pa.ListArray.from_arrays(np.arange(0, rows * BANDS + 1, BANDS, dtype=np.int32), pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.record_batch(
                    [batch.column(0).slice(words.row, rows), pa.array(sizes), *map(pa.array, digests), keys],
                    ["doc_id", "size", "sum", "mixed", "bands"],
                )

    schema = "doc_id long, size long, sum long, mixed long, bands array<long>"
    return documents.select("doc_id", "text").mapInArrow(sketch, schema)


def _set_table(documents: DataFrame, shingle: int, lower: bool) -> DataFrame:
    """``doc_id, shingles``: every document's whole shingle set as 64-bit hashes."""

    @memory_returned
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), lower, SLICE_BYTES):
                shingles, bounds = shingle_sets(words, shingle)
                held = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(shingles.view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(words.row, len(held)), held], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets share at least ``percent`` of their union."""

    one = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    other = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    a, b, shared = F.size("set_a"), F.size("set_b"), F.size(F.array_intersect("set_a", "set_b"))
    # two sets of very different sizes can't be similar, whatever they hold
    possible = 100 * F.least(a, b).cast("long") >= percent * F.greatest(a, b)
    both = pairs.join(one, "b").join(other, "a").where(possible)
    return both.where(100 * shared.cast("long") >= percent * (a + b - shared)).select("a", "b")


def _shared(sets: list[np.ndarray], some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many elements each of ``some`` sets has in common with each of the ``others``, both given by place."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    _, number, often = np.unique(values[order], return_inverse=True, return_counts=True)
    common = often > 1
    kept = common[number]
    column, owner = (np.cumsum(common) - 1)[number[kept]], owner[order][kept]
    total = int(common.sum())
    out = np.zeros((len(some), len(others)))
    for at in range(0, total, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        holds = np.zeros((len(sets), min(COLUMNS, total - at)), np.float32)
        holds[owner[a:b], column[a:b] - at] = 1
        out += holds[some] @ holds[others].T
    return out


def _links_between(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` of components that share a bucket and hold similar documents.

    Every member outside a bucket's largest component is compared with all
    members of other components. Both sides are dealt into blocks.
    """
    groups = grouped.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"))
    split = (
        groups.groupBy("bucket")
        .agg(F.max(F.struct("n", "component", "shingles")).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
        .where("n > main.n and n > 2")  # two documents alone in a bucket have been compared
    )

    def blocks(n: str, shingles: str):
        return F.ceil(F.greatest(F.expr(n) / BLOCK, F.expr(shingles) / BLOCK_SHINGLES))

    split = split.select(
        "bucket", F.col("main.component").alias("main"), blocks("n", "shingles").alias("parts"), blocks("n - main.n", "shingles - main.shingles").alias("turns")
    )
    places = """array_union(
        transform(sequence(0, turns - 1), t -> struct(part, t as turn)),
        if(own_turn is null, array(), transform(sequence(0, parts - 1), p -> struct(p as part, own_turn as turn))))"""
    dealt = (
        grouped.join(split, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        .withColumn("own_turn", F.when(F.col("component") != F.col("main"), F.pmod(F.xxhash64("doc_id"), "turns")))
        .select("bucket", "doc_id", "component", F.col("part").alias("own_part"), "own_turn", F.explode(F.expr(places)).alias("at"))
        .select("bucket", "at.part", "at.turn", "doc_id", "component", (F.col("own_part") == F.col("at.part")).alias("held"), F.coalesce(F.col("own_turn") == F.col("at.turn"), F.lit(False)).alias("asks"))
    )

    def compare(table: pa.Table) -> pa.Table:
        own = [v.values.to_numpy() for v in table.column("shingles")]
        component, size = table.column("component").to_numpy(), np.array([len(s) for s in own])
        asks, held = (np.flatnonzero(table.column(c).to_numpy()) for c in ("asks", "held"))
        low = component
        if len(asks) and len(held):
            shared = _shared(own, asks, held)
            near = 100 * shared >= percent * (size[asks][:, None] + size[held] - shared)
            near &= component[asks][:, None] != component[held]
            low = component.copy()
            for at, least in zip((asks, held), block_groups(near, component[asks], component[held])):
                low[at] = np.minimum(low[at], least)
        return pa.table({"a": low, "b": component}).filter(pa.array(low < component))

    return dealt.join(sets, "doc_id").groupBy("bucket", "part", "turn").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of near-duplicate documents.

    Two documents are linked if their sets of ``shingle``-word shingles share
    at least ``percent`` of their union; ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks that document. Texts
    with equal sets are one until the last step, so copies cost no pairs.
    NULL, empty and blank texts have no shingles and are linked with nothing.
    ``doc_id`` must be unique; other columns are ignored.
    """
    sketches = saved(_sketch_table(documents, shingle, lower), "sketches")
    digest = ["size", "sum", "mixed"]
    firsts = sketches.where("size > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    distinct = sketches.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    buckets = distinct.select("doc_id", "size", F.explode("bands").alias("bucket"))
    crowds = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    members = saved(buckets.join(crowds, "bucket"), "buckets")
    central = members.groupBy("doc_id").agg(F.sum("crowd").alias("central"))
    members = saved(members.join(central, "doc_id").select("bucket", "doc_id", "size", F.struct("central", (-F.col("doc_id")).alias("order")).alias("rank")), "members")
    sets = saved(_set_table(documents.join(central, "doc_id", "left_semi"), shingle, lower), "shingles")

    def by_component(groups: DataFrame) -> DataFrame:
        return members.join(groups, members["doc_id"] == groups["id"], "left").select(
            "bucket", "doc_id", "size", "rank", F.coalesce("component", "doc_id").alias("component")
        )

    # first pass: every member against its bucket's most central document
    centres = members.groupBy("bucket").agg(F.max("rank").alias("centre"))
    against = members.join(centres, "bucket")
    links, tested, passes = None, None, 0
    while True:
        pairs = against.select((-F.col("centre.order")).alias("a"), F.col("doc_id").alias("b")).where("a != b")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = saved(pairs, "pairs")
        found = saved(_similar(pairs, sets, percent), "links")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        if found.isEmpty():
            break
        groups = connected_components(links)
        # next pass: where a bucket holds several groups, each member against the centre of another one
        passes += 1
        grouped = by_component(groups)
        heads = grouped.groupBy("bucket", "component").agg(F.max("rank").alias("head"))
        order = Window.partitionBy("bucket").orderBy(F.col("head").desc())
        another = heads.select(
            "bucket", "component", F.coalesce(F.lead("head", passes).over(order), F.first("head").over(order)).alias("centre"), "head"
        ).where("centre != head")
        against = grouped.join(another, ["bucket", "component"])
    if passes == 0:
        groups = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    rest = saved(_links_between(by_component(groups), sets, percent), "links")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(rest))

    whole = (
        firsts.join(groups, firsts["first_id"] == groups["id"], "left")
        .select(*digest, F.coalesce("component", "first_id").alias("component_id"))
    )
    return (
        sketches.join(whole, digest, "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicates_from(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of at least 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, percent=85)
