"""Mixing sources to target weights with Pareto order sampling.

Each source gets a share of the mix by weight, and each of its documents a
number of copies to expect: longer texts more than short ones, as they teach a
model longer contexts. The whole part of that number is certain. For the
rest every document gets a random number; documents are ranked by its odds
divided by the odds of their own inclusion, and the lowest ranks are taken until
the share is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.storage import saved

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
BINS = 1 << 14  # ranks are summed in this many bins, so only one bin's documents are ordered exactly
# Times that a source's ranking is gone through. A document larger than what is still missing is passed over;
# the last time, one that brings the words closer to the target is taken.
PASSES = 3


def _shared_out(groups: DataFrame, total: Column, within: list[str], tie: Column) -> DataFrame:
    """``groups`` with ``target``: ``total`` divided by ``weight``, none above its ``cap``, the excess going to the others."""
    # a level is words per weight; groups are full from the lowest cap per weight up
    filling = Window.partitionBy(*within).orderBy(F.col("cap") / F.col("weight"), tie)
    left = total - F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = left / open_weight
    full = level * F.col("weight") >= F.col("cap")
    everywhere = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = groups.withColumn("level", F.when(~full, level)).withColumn("level", F.first("level", ignorenulls=True).over(everywhere))
    return levels.withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap"))).drop("level")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """``source, source_no, source_size, target`` from ``source, size`` rows.

    Sources in code-point order, NULL last, take the weights in turn and divide
    ``share`` times all words by them. No target exceeds ``most`` times its
    source's words; what is above goes to the others by weight. One row per
    source is all that the unpartitioned windows here order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = (F.col("source_no") - 1) % len(weights) + 1
    cap = F.col("source_size") * F.lit(float(most))
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn("cap", cap)
    words = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    return _shared_out(totals.withColumn("words", words), F.col("words"), [], F.col("source_no")).select(
        "source", "source_no", "source_size", "target"
    )


def expected_copies(sizes: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``source, length_class, expected``: copies to expect of a document, by the binary digits of its number of words.

    They grow with the number of digits, stay within ``most`` and fill the
    source's target exactly. Sources have some 30 classes at most.
    """
    classes = sizes.where("size > 0").groupBy("source", "length_class").agg(F.sum("size").alias("words"))
    known = targets.select(F.col("source").alias("of"), "source_no", "source_size", F.col("target").alias("due"))
    classes = classes.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    classes = classes.withColumn("weight", F.col("words") * F.col("length_class").cast("double")).withColumn("cap", F.col("words") * F.lit(float(most)))
    return _shared_out(classes, F.col("due"), ["source_no"], F.col("length_class")).select(
        "source_no", "length_class", (F.col("target") / F.col("words")).alias("expected")
    )


def _reach(pool: DataFrame, over: float) -> DataFrame:
    """How far down each source's ranking its ``goal`` of words reaches, and the ``words`` up to there.

    A document is in reach if all but the part ``over`` of it fits. Per source,
    ``end`` is the last bin in reach and ``last`` the last document there.
    """
    bins = pool.groupBy("source_no", "bin").agg(F.sum("size").alias("words"), F.first("goal").alias("goal"))
    upto = F.sum("words").over(Window.partitionBy("source_no").orderBy("bin"))
    ends = bins.withColumn("before", upto - F.col("words")).where("before <= goal").groupBy("source_no").agg(
        F.max(F.struct("bin", "before")).alias("end")
    )
    ranking = Window.partitionBy("source_no").orderBy("rank", "doc_id")
    there = pool.join(F.broadcast(ends), "source_no").where("bin = end.bin")
    there = there.withColumn("sofar", F.col("end.before") + F.sum("size").over(ranking)).where(F.col("sofar") - F.col("size") * over <= F.col("goal"))
    last = there.groupBy("source_no").agg(F.max(F.struct("rank", "doc_id")).alias("last"), F.max("sofar").alias("words"))
    return ends.join(last, "source_no", "left").select("source_no", F.col("end.bin").alias("end"), "last", F.coalesce("words", "end.before").alias("words"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 7,
) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` of every document.

    ``size`` counts words, NULL and blank texts having none and no copies.
    The words taken of a source come within half a small document of its
    target where it has small documents. Ranks depend on ``doc_id`` and
    ``seed`` only, so reruns agree; ``doc_id`` must be unique.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = saved(documents.select("doc_id", "source", size.alias("size")), "sizes")
    sizes = sizes.withColumn("length_class", F.length(F.bin("size")))
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    expected = saved(expected_copies(sizes, targets, most), "expected")
    rows = sizes.join(F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"])).drop("source")
    rows = rows.join(F.broadcast(expected), ["source_no", "length_class"], "left")
    copies = F.when(F.col("size") > 0, F.col("expected")).otherwise(0.0)
    rows = rows.withColumn("certain", F.floor(copies + 1e-9)).withColumn("chance", F.greatest(copies - F.col("certain"), F.lit(0.0)))
    # the Pareto rank, as a number between 0 and 1 that keeps its order
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    odds = (u / (1 - u)) / (F.col("chance") / (1 - F.col("chance")))
    rows = rows.withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0)).withColumn("bin", F.floor(F.col("rank") * BINS))
    sure = rows.groupBy("source_no").agg(F.sum(F.col("certain") * F.col("size")).alias("sure"))
    rows = rows.join(F.broadcast(saved(sure, "sure")), "source_no").withColumn("goal", F.col("target") - F.col("sure")).withColumn("taken", F.lit(False))
    for over in (*[0.0] * (PASSES - 1), 0.5):
        fits = ~F.col("taken") & (F.col("chance") > 0) & (F.col("size") * (1 - over) <= F.col("goal"))
        reach = saved(_reach(rows.where(fits), over), "reach")
        inside = (F.col("bin") < F.col("end")) | ((F.col("bin") == F.col("end")) & (F.struct("rank", "doc_id") <= F.col("last")))
        rows = rows.join(F.broadcast(reach), "source_no", "left").withColumn("taken", F.col("taken") | (fits & F.coalesce(inside, F.lit(False))))
        rows = rows.withColumn("goal", F.col("goal") - F.coalesce("words", F.lit(0))).drop("end", "last", "words")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("certain") + F.col("taken").cast("int")).cast("int").alias("copies"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them; see :func:`mix_sources` for the options."""
    copies = mix_sources(documents, **options).where("copies > 0")
    # one row per copy, without a column that documents could have too
    return documents.join(copies.select("doc_id", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id"), "doc_id").select(*documents.columns)


def source_mix_from(spark, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
