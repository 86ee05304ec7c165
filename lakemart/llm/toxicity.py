"""Toxicity scores from compressed lengths of short windows of text.

Toxic text differs from ordinary text in few words. So the toxic dictionary
holds the word beginnings that labelled toxic text uses in many contexts and
ordinary text hardly ever; the ordinary dictionary holds common ordinary words
in their place; the rest of both is the same ordinary text. A window that
compresses better with the toxic dictionary holds such a word. The savings of
all windows of a text are calibrated into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.labelled import fit_logistic, held_out, labelled_sample, logistic
from lakemart.llm.storage import saved
from lakemart.llm.text import slices

PER_CLASS = 1000  # labelled documents of each class used at most
WINDOW = 64
OVERLAP = 12  # bytes of the window before that a window repeats, so that no word is cut
SHORTEST, LONGEST = 4, 12  # characters of a word beginning
LEAST_CONTEXTS = 12  # different preceding words; copies of one passage give only one
LEAST_RATIO = 20.0
MOST_STRINGS = 400
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Distinctive strings with as much ordinary text, shared text and the calibration's weights."""

    toxic: bytes
    ordinary: bytes
    shared: bytes
    weights: list[float]


def _compressor(own: bytes, shared: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(own + shared, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        3,
        dict_size=len(own) + len(shared),
        source_size=WINDOW + OVERLAP,
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=5,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    data.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=how)


def features(texts: list[bytes], toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: logarithms of the bytes saved in all windows, of the most in one, and of that total per window."""
    windows, owner = [], []
    for i, text in enumerate(texts):
        own = [text[max(0, k - OVERLAP) : k + WINDOW] for k in range(0, len(text), WINDOW)]
        windows += own
        owner += [i] * len(own)
    if not windows:
        return np.zeros((len(texts), 3))
    a, b = (c.multi_compress_to_buffer(windows, threads=1) for c in (ordinary, toxic))
    saved = np.fromiter((len(a[i]) - len(b[i]) for i in range(len(windows))), np.int64, len(windows))
    saved = np.maximum(saved - 1, 0)
    total = np.bincount(owner, saved, len(texts))
    most = np.zeros(len(texts))
    np.maximum.at(most, owner, saved)
    count = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    return np.column_stack([np.log1p(total), np.log1p(most), np.log1p(20 * total / count)])


def _measured(texts: pa.Array, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """The features of whole texts, A-Z as a-z."""
    parts = [np.zeros((0, 3))]
    for _, data, bounds in slices(texts, lower=True):
        raw = data.tobytes()
        parts.append(features([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])], *compressors))
    return np.concatenate(parts)


def _lowered(texts: DataFrame) -> DataFrame:
    ascii_lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return texts.withColumn("text", ascii_lower)


def distinctive_strings(sample: DataFrame) -> list[str]:
    """Word beginnings found in many contexts of toxic text and hardly any of ordinary text.

    A context is the word before. None is the beginning of another.
    """
    words = F.split(F.col("text"), r"[\x20\x09-\x0D]+")
    cut = F.col("y").alias("y"), F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before")))
    spans = (
        sample.select(*cut)
        .select("y", "col.word", "col.before")
        .where(F.length("word") >= SHORTEST)
        .distinct()
        .select("y", "before", F.explode(F.expr(f"transform(sequence({SHORTEST}, least(length(word), {LONGEST})), n -> left(word, n))")).alias("s"))
        .distinct()
        .groupBy("s")
        .agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("ordinary"))
    )
    texts = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    often = F.col("toxic") / max(texts.get(1, 0), 1)
    rate = often / ((F.col("ordinary") + F.lit(0.5)) / max(texts.get(0, 0), 1))
    best = (
        spans.where((F.col("toxic") >= LEAST_CONTEXTS) & (rate >= LEAST_RATIO))
        .orderBy((F.log(rate) * F.sqrt("toxic")).desc(), F.length("s").desc(), "s")
        .limit(MOST_STRINGS)
        .collect()
    )
    chosen: list[str] = []
    for row in best:
        if not any(row["s"].startswith(c) or c.startswith(row["s"]) for c in chosen):
            whole = [r["s"] for r in best if r["s"].startswith(row["s"]) and r["toxic"] >= 0.8 * row["toxic"]]
            chosen.append(max(whole, key=len))
    return chosen


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from the whole texts of at most ``per_class`` labelled documents of each class.

    Texts are read in Spark tasks; only their features are collected. Rows of the held-out fold are never used. Without labels, or when toxic
    text has no words of its own, all texts score alike.
    """
    sample = saved(_lowered(labelled_sample(documents, labels, label, per_class)).select("doc_id", "text", "y"), "labelled")
    toxic = f" {' '.join(reversed(distinctive_strings(sample)))} ".encode()
    calm = sample.where("y = 0").select("doc_id", F.left("text", F.lit(400)).alias("text")).collect()
    calm.sort(key=lambda r: r["doc_id"])
    text = b" ".join(r["text"].encode()[:400] for r in calm[::5])
    shared, ordinary = text[:16384], text[16384 : 16384 + len(toxic)].ljust(len(toxic))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(own, shared) for own in (toxic, ordinary)]
        for batch in batches:
            x = _measured(batch.column(2), compressors)
            yield pa.record_batch([batch.column(0), batch.column(1), *map(pa.array, x.T)], ["doc_id", "y", "total", "most", "mean"])

    measured = sample.select("doc_id", "y", "text").mapInArrow(measure, "doc_id long, y int, total double, most double, mean double")
    rows = sorted(measured.collect(), key=lambda r: r["doc_id"])
    x = np.array([r[2:] for r in rows], float).reshape(len(rows), 3)
    return ToxicityModel(toxic, ordinary, shared, fit_logistic(x, np.array([r["y"] for r in rows], float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: 0 to 1 for every document, higher for likelier toxic text.

    Whole texts are scored, A-Z as a-z. NULL counts as empty, and all empty
    texts get the same, low score. Equal texts get equal scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(own, model.shared) for own in (model.toxic, model.ordinary)]
        for batch in batches:
            scores = logistic(_measured(batch.column(1), compressors), model.weights)
            yield pa.record_batch([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores_from(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.7)."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        held_out(scored["doc_id"]).alias("held_out"),
        "score",
        (scored["score"] >= THRESHOLD).cast("int").alias("predicted"),
    )
