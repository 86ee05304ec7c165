"""Long passages that repeat across or within documents, found as compacted word paths.

Every run of ``window`` words is an edge of a De Bruijn graph over words. Edges
met only once can't be part of a repeat, and most are ruled out early: each
edge is represented by its smallest inner word sequence (its anchor), equal
edges have equal anchors, and only edges whose anchor occurs twice go on.

Consecutive edges with one anchor form a path without branches, and such paths
are joined to their first occurrence as a whole. Only where an anchor lies on
different paths, which is where repeats begin, end or were edited, are the
single edges of the paths' first occurrences compared. What continues at the
same place of the same source is compacted into one span, given with its
source's coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.storage import memory_returned, saved
from lakemart.llm.text import Words, slices, span_hashes, word_slices

SLICE_BYTES = 1 << 20  # of text worked on at a time; a longer text is a slice of its own
WINDOW = 20
ANCHOR = 6  # words of an anchor
_PLACE_BITS = 26  # a slice of text holds fewer words than this many bits can number


def _edges(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the place of each one's anchor, and the hashes of all words and anchors."""
    hashes, anchor = words.hashes(), min(ANCHOR, window)
    places = np.arange(len(hashes))
    last = np.repeat(words.first[1:], words.counts)
    starts = places[places + window <= last]
    short = places[places + anchor <= len(hashes)]
    anchors = np.zeros(len(hashes), np.uint64)
    anchors[short] = span_hashes(hashes, short, short + anchor)
    # smallest anchor of each window, the first of equal ones, by doubling the reach
    key = (anchors >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places.astype(np.uint64)
    reach, want = 1, window - anchor + 1
    while reach < want:
        step = min(reach, want - reach)
        key[:-step] = np.minimum(key[:-step], key[step:])
        reach += step
    chosen = (key[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    return starts, chosen, hashes, anchors


def _marked(words: Words, places: pa.ListArray) -> np.ndarray:
    """Which words of a slice are at their row's ``places``."""
    marked = np.zeros(len(words.starts) + 1, bool)
    marked[places.flatten().to_numpy() + np.repeat(words.first[:-1], np.diff(places.offsets.to_numpy()))] = True
    return marked


def _path_table(documents: DataFrame, window: int) -> DataFrame:
    """``path, anchor, doc_id, start, edges, place``: runs of edges with the same anchor, which is at ``place``.

    If the documents have a column ``places``, only edges with their anchor at
    one of them are given, one in each row.
    """
    single = "places" in documents.columns
    names = ["path", "anchor", "doc_id", "start", "edges", "place"]

    @memory_returned
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in word_slices(batch.column(1), size=SLICE_BYTES):
                starts, chosen, hashes, anchors = _edges(words, window)
                if single:
                    wanted = _marked(words, batch.column(2).slice(words.row, len(words.counts)))[chosen]
                    starts, chosen = starts[wanted], chosen[wanted]
                new = np.arange(len(starts)) if single else np.flatnonzero(np.diff(chosen, prepend=-1))
                count = np.diff(new, append=len(starts))
                starts, chosen = starts[new], chosen[new]
                row = np.searchsorted(words.first, starts, "right") - 1
                begin = words.first[row]
                columns = [
                    span_hashes(hashes, starts, starts + count - 1 + window).view(np.int64),
                    anchors[chosen].view(np.int64),
                    ids[words.row + row],
                    (starts - begin).astype(np.int32),
                    count.astype(np.int32),
                    (chosen - begin).astype(np.int32),
                ]
                yield pa.record_batch([pa.array(c) for c in columns], names)

    schema = "path long, anchor long, doc_id long, start int, edges int, place int"
    return documents.select("doc_id", "text", *["places"][:single]).mapInArrow(paths, schema)


def _texts(documents: DataFrame) -> DataFrame:
    # the same columns and filter wherever texts are joined, so that they are shuffled once
    return documents.select("doc_id", "text").where("doc_id is not null")


def _joined_to_first(paths: DataFrame, firsts: DataFrame) -> DataFrame:
    """Later occurrences of paths with the coordinates of the first."""
    source = firsts.where("n > 1").select("path", F.col("first.doc_id").alias("source_doc_id"), F.col("first.start").alias("source_start"))
    later = paths.select("path", "doc_id", "start", "edges").join(source, "path")
    return later.where("doc_id != source_doc_id or start != source_start").drop("path")


def repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, end, source_doc_id, source_start``: spans of words that also start earlier.

    A span covers word windows that all occur earlier too (in a document with
    a smaller id, or before in the same one), continuing at the same place of
    the same source. Places count words; ``end`` is exclusive. Texts without
    ``window`` words have none. ``doc_id`` must be unique.
    """
    texts = _texts(documents)
    every = _path_table(texts, window)
    common = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    # read back from a table, the anchors are a plain side of the join, whose frequent ones Spark can then split
    paths = saved(every.join(saved(common, "anchors"), "anchor"), "paths")

    first = F.min(F.struct("doc_id", "start", "place")).alias("first")
    firsts = saved(paths.groupBy("path", "anchor").agg(first, F.count(F.lit(1)).alias("n")), "first-paths")
    branching = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("paths")).where("paths > 1")
    unsure = firsts.join(branching, "anchor").groupBy(F.col("first.doc_id").alias("doc_id"))
    edges = _path_table(texts.join(unsure.agg(F.collect_list("first.place").alias("places")), "doc_id"), window)
    first_edges = edges.groupBy("path").agg(first, F.count(F.lit(1)).alias("n"))
    repeats = _joined_to_first(paths, firsts).unionByName(_joined_to_first(edges, first_edges))

    along = Window.partitionBy("doc_id").orderBy("start")
    before = F.lag("edges").over(along)
    continues = (
        (F.lag("start").over(along) + before == F.col("start"))
        & (F.lag("source_doc_id").over(along) == F.col("source_doc_id"))
        & (F.lag("source_start").over(along) + before == F.col("source_start"))
    )
    spans = repeats.withColumn("new", F.when(continues, 0).otherwise(1)).withColumn("span", F.sum("new").over(along))
    return spans.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"),
        (F.max(F.col("start") + F.col("edges")) + (window - 1)).alias("end"),
        F.min("source_doc_id").alias("source_doc_id"),
        F.min("source_start").alias("source_start"),
    ).drop("span")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, text_if_whole: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every document.

    Each word in a window of words that starts earlier elsewhere is removed;
    the first occurrence stays. ``kept_text`` joins the other words by single
    spaces, or is the text as it was if nothing is removed and ``text_if_whole``.
    NULL and empty texts have no words and an empty ``kept_text``.
    """
    spans = repeated_passages(documents, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    names = ["doc_id", "n_words", "n_removed", "kept_text"]

    @memory_returned
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1), size=SLICE_BYTES):
                raw, totals, removed, kept = data.tobytes(), [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), row):
                    words = raw[a:b].split()  # at the same bytes as text.word_slices
                    totals.append(len(words))
                    spans_of = batch.column(2)[i].as_py()
                    if spans_of:
                        keep = np.ones(len(words), bool)
                        for span in spans_of:
                            keep[span["start"] : span["end"]] = False
                        words = list(compress(words, keep))
                    removed.append(totals[-1] - len(words))
                    whole = text_if_whole and not removed[-1]
                    kept.append((raw[a:b] if whole else b" ".join(words)).decode())
                ids = batch.column(0).slice(row, len(kept))
                yield pa.record_batch([ids, pa.array(totals), pa.array(removed), pa.array(kept)], names)

    joined = _texts(documents).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages_removed_from(spark, data_dir: str) -> DataFrame:
    """Per document its words, those in repeated 20-word passages, and a SHA-256 of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
