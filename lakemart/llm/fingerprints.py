"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of every ``SPAN`` hashes in a
row the smallest is kept, the rightmost of equal ones. Any passage of
``GRAM + SPAN - 1`` characters that two texts share leaves them a common hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.text import mix, span_hashes

GRAM, SPAN = 16, 49
_LOW = np.uint64(0xFFFFFFFF)
BLOCK_DOCUMENTS = 2_000


def winnow(text: str, gram: int = GRAM, span: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the selected runs and their places in ``text``, in order.

    A text shorter than ``gram`` is one run; an empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    starts = np.arange(max(1, len(points) - gram + 1))
    hashes = span_hashes(mix(points.astype(np.uint64) + np.uint64(1)), starts, np.minimum(starts + gram, len(points)))
    # the hash in the high half; a later place makes a smaller low half
    key = (hashes & ~_LOW) | (_LOW - starts.astype(np.uint64))
    reach, want = 1, min(span, len(key))
    while reach < want:
        step = min(reach, want - reach)
        key = np.minimum(key[:-step], key[step:])
        reach += step
    chosen = key[np.flatnonzero(np.diff(key, prepend=~key[:1]))]
    return (chosen >> np.uint64(32)).astype(np.uint32), (_LOW - (chosen & _LOW)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two fingerprints' distinct hashes; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - shared
    return shared / union if union else 1.0


def _hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, places`` of every document: eight hex digits and a character place for each hash.

    NULL and empty texts have an empty fingerprint; equal texts have equal ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(t or "") for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([_hex(h) for h, _ in found], pa.string()), pa.array([p for _, p in found], pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "fingerprint", "places"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string, places array<long>")


def with_next(documents: DataFrame) -> DataFrame:
    """``block, border, doc_id, text``, partitioned and sorted so that the next row is the next document.

    Documents are cut into ranges of ``doc_id``. The first of a range also
    closes the range before it as a ``border`` row, and the very first closes
    the last, so no task needs to see another's rows.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(1, -(-documents.count() // BLOCK_DOCUMENTS))
    number = F.col("doc_id").cast("double").alias("at")
    inner = texts.select(number).approxQuantile("at", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    splits = [-float("inf"), *sorted({*inner} or {0.0}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="at", outputCol="block")
    # one row per block from here on
    heads = cut.transform(documents.select("doc_id", number)).groupBy("block").agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("block")
    last = F.last("block").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("doc_id", F.coalesce(F.lag("block").over(order), last).alias("before"))
    placed = cut.transform(texts.withColumn("at", number)).join(F.broadcast(heads), "doc_id", "left")
    own = F.struct("block", F.lit(False).alias("border"))
    border = F.struct(F.col("before").alias("block"), F.lit(True).alias("border"))
    rows = placed.select(F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, border))).alias("to"), "doc_id", "text")
    return rows.select("to.*", "doc_id", "text").repartition("block").sortWithinPartitions("block", "border", "doc_id")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The copy has its last quarter of characters (rounded down) replaced by as
    many from the start of the next document in order of ``doc_id``, or by all
    of a shorter one; the first document follows the last.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for border, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                hashes = winnow(text)[0]
                if before:
                    own_id, own, own_hashes = before
                    edited = own[: len(own) - len(own) // 4] + text[: len(own) // 4]
                    changed = winnow(edited)[0]
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    near = likeness(own_hashes, changed), likeness(own_hashes, hashes)
                    out.append((own_id, len(own), digest, _hex(own_hashes), _hex(changed), *near))
                before = None if border else (doc_id, text, hashes)
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(documents).mapInArrow(run, schema)


def document_fingerprints_from(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
