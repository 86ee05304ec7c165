"""Quality scores from compression with dictionaries of good and bad text.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad. Text like the good sample compresses better with the good
dictionary. The difference of the compressed sizes, normalised by their size,
and how far the text shrinks on its own are calibrated into a probability.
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
from lakemart.llm.storage import memory_returned
from lakemart.llm.text import slices

PER_CLASS = 1500  # labelled documents of each class used at most, with their whole texts
PIECE = 2048  # texts are compressed in pieces of this many bytes, so that the dictionary matters throughout
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the calibration's weights."""

    good: bytes
    bad: bytes
    weights: list[float]


def _compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    plain = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(**plain)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **plain)


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE] for i in range(0, len(text), PIECE)]


def _sizes(compressor: zstandard.ZstdCompressor, pieces: list[bytes]) -> np.ndarray:
    packed = compressor.multi_compress_to_buffer(pieces, threads=1)
    return np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed))


def features(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: normalised size difference (bad less good), and the share of its size left without a dictionary."""
    out = np.zeros((len(texts), 2))
    out[:, 1] = 0.5
    pieces, owner = [], []
    for i, text in enumerate(texts):
        own = _pieces(text)
        pieces += own
        owner += [i] * len(own)
    if not pieces:
        return out
    good, bad, alone = (np.bincount(owner, _sizes(c, pieces), len(texts)) for c in compressors)
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    some = length > 0
    out[some, 0] = 10 * (bad - good)[some] / np.maximum(bad, good)[some]
    out[some, 1] = np.minimum(alone[some] / length[some], 1)
    return out


def _dictionary(texts: list[bytes]) -> bytes:
    samples = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their text itself is the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    One half trains the dictionaries, the other the calibration. Rows of the
    held-out fold are never used. Without labels every score is 0.5.
    """
    rows = labelled_sample(documents, labels, label, per_class).select("doc_id", "text", "y").collect()
    rows.sort(key=lambda r: r["doc_id"])
    texts = {y: [r["text"].encode() for r in rows if r["y"] == y] for y in (0, 1)}
    good, bad = (_dictionary(texts[y][::2]) for y in (1, 0))
    rest = [(t, y) for y in (0, 1) for t in texts[y][1::2]]
    x = features([t for t, _ in rest], [_compressor(d) for d in (good, bad, None)])
    return QualityModel(good, bad, fit_logistic(x, np.array([y for _, y in rest], float)))


def _scores(texts: pa.Array, model: QualityModel, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    scores = [np.zeros(0)]
    for _, data, bounds in slices(texts):
        raw = data.tobytes()
        scores.append(logistic(features([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])], compressors), model.weights))
    return np.concatenate(scores)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: 0 to 1 for every document, higher for better text.

    Whole texts are scored. NULL counts as empty, and all empty texts get the
    same score. Other columns are ignored; equal texts get equal scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(d) for d in (model.good, model.bad, None)]
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_scores(batch.column(1), model, compressors))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The documents with a score of at least ``least``, with all their columns and without a shuffle."""

    @memory_returned
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_compressor(d) for d in (model.good, model.bad, None)]
        for text in texts:
            yield pa.array(_scores(text, model, compressors))

    # only texts go to Python, and only their scores come back
    return documents.where(F.arrow_udf(score, "double")("text") >= least)


def quality_scores_from(spark, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.5)."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id",
        held_out(scored["doc_id"]).alias("held_out"),
        "score",
        (scored["score"] >= 0.5).cast("int").alias("predicted"),
    )
