"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, with how often
each byte followed. A byte that a context has never seen costs an escape to the
next shorter context, down to eight bits for a byte that the language lacks. A
text's code length is the sum over its bytes, and the language with the shortest
code wins. The counts are frozen after training, so a byte's cost depends on its
context alone and whole batches are looked up at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.labelled import held_out
from lakemart.llm.text import slices

ORDER = 3  # bytes of context at most; four bytes with the one to predict fit 32 bits
PER_LANGUAGE = 3_000  # training documents of each language used, about; their whole texts are counted
MOST_LANGUAGES = 500
MOST_GRAMS = 1_000_000  # size of all trees together: the most frequent four-byte sequences
CHUNK = 1 << 19  # bytes looked up at a time
UNIT = 1 << 10  # code lengths are counted in whole 1/1024 bits, so that sums don't depend on their order
UNKNOWN = "und"


def _grams(data: np.ndarray, bounds: np.ndarray, start: int, end: int) -> np.ndarray:
    """Every byte of ``data[start:end]`` below its three predecessors; before a text come spaces."""
    grams = np.zeros(end - start, np.int64)
    for back in range(ORDER, -1, -1):
        part = np.full(end - start, 32, np.uint8)
        have = min(max(back - start, 0), end - start)
        part[have:] = data[start + have - back : end - back]
        for i in range(back):
            first = bounds[:-1] + i
            first = first[(first < bounds[1:]) & (first >= start) & (first < end)]
            part[first - start] = 32
        grams = (grams << 8) | part
    return grams


@dataclass(frozen=True)
class ContextTrees:
    """Frozen trees: per context length the known byte sequences and their cost in every language.

    ``known[n]`` holds the sorted sequences of ``n`` context bytes and the next one with their code
    lengths; ``escapes[n]`` the sorted contexts with the code lengths of an escape.
    """

    languages: list[str]
    prior: np.ndarray
    known: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def grown(cls, languages: list[str], documents: list[int], language: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTrees:
        """Trees from how often each language has each four-byte sequence."""
        known, escapes = [], []
        for order in range(ORDER + 1):
            own = gram & ((1 << 8 * (order + 1)) - 1)
            grams, at = np.unique(own, return_inverse=True)
            counts = np.zeros((len(grams), len(languages)))
            np.add.at(counts, (at, language), n)
            contexts, parent = np.unique(grams >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, parent, counts)
            np.add.at(kinds, parent, counts > 0)
            # an escape is as likely as the number of different bytes seen in the context says
            leave = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
            stay = -np.log2(np.maximum(counts, 1) / np.maximum(total + kinds, 1)[parent])
            if order == 0:
                shorter = np.full_like(counts, 8.0)
            else:
                before = np.searchsorted(known[-1][0], grams & ((1 << 8 * order) - 1))
                shorter = known[-1][1][before] / UNIT
            bits = np.where(counts > 0, stay, leave[parent] + shorter)
            known.append((grams, np.rint(bits * UNIT).astype(np.int32)))
            escapes.append((contexts, np.rint(leave * UNIT).astype(np.int32)))
        share = np.array(documents, float) + 1
        return cls(languages, -np.log2(share / share.sum()), known, escapes)

    def _bits(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        known, bits = self.known[order]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = bits[at]
        new = np.flatnonzero(known[at] != grams)
        if len(new):
            contexts, leave = self.escapes[order]
            own = grams[new] >> 8
            at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
            shorter = self._bits(grams[new] & ((1 << 8 * order) - 1), order - 1) if order else 8 * UNIT
            out[new] = np.where((contexts[at] == own)[:, None], leave[at], 0) + shorter
        return out

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each text ``data[bounds[i]:bounds[i + 1]]`` takes in each language."""
        lengths = np.zeros((len(bounds) - 1, len(self.languages)), np.int64)
        filled = np.flatnonzero(np.diff(bounds))
        for start in range(0, len(data), CHUNK):
            end = min(len(data), start + CHUNK)
            texts = filled[(bounds[filled] < end) & (bounds[filled + 1] > start)]
            bits = self._bits(_grams(data, bounds, start, end))
            lengths[texts] += np.add.reduceat(bits, np.maximum(bounds[texts] - start, 0), axis=0, dtype=np.int64)
        return lengths / UNIT


def train_languages(documents: DataFrame, per_language: int = PER_LANGUAGE) -> ContextTrees:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each language.

    Which documents depends on a hash of their ids, so reruns agree. Rows of the
    held-out fold and rows without a text or language are left out.
    """
    usable = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out(F.col("doc_id"))
    )
    sizes = usable.groupBy("lang").count().orderBy("lang").limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different values of lang: is it a language?")
    languages, counts = [r["lang"] for r in sizes], [r["count"] for r in sizes]
    if not languages:
        return ContextTrees([], np.zeros(0), [], [])
    numbered = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    shares = F.array(*[F.lit(min(1.0, per_language / n)) for n in counts])
    chosen = usable.select("doc_id", "text", numbered[F.col("lang")].alias("language"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = chosen.where(chance < F.element_at(shares, F.col("language") + 1)).select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(0).to_numpy().astype(np.int64)
            for row, data, bounds in slices(batch.column(1)):
                owner = np.repeat(language[row : row + len(bounds) - 1], np.diff(bounds))
                for start in range(0, len(data), CHUNK):
                    end = min(len(data), start + CHUNK)
                    found, n = np.unique(owner[start:end] << 32 | _grams(data, bounds, start, end), return_counts=True)
                    yield pa.record_batch([pa.array(found), pa.array(n.astype(np.int64))], ["gram", "n"])

    grams = chosen.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = grams.orderBy(F.desc("n"), "gram").limit(MOST_GRAMS).toArrow()
    gram, n = (rows.column(c).to_numpy() for c in ("gram", "n"))
    return ContextTrees.grown(languages, counts, gram >> 32, gram & 0xFFFFFFFF, n)


def predict_languages(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text.

    The score is the language's probability given the code lengths and how
    common the languages are. Texts that are NULL or have no letter are
    ``und`` with a score of 0, as are all texts if nothing was learnt. Other
    columns are ignored; equal texts get equal predictions.
    """
    languages = np.array([*trees.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            best, score = np.full(batch.num_rows, len(languages) - 1), np.zeros(batch.num_rows)
            for row, data, bounds in slices(batch.column(1)) if trees.languages else ():
                bits = trees.code_lengths(data, bounds) + trees.prior
                rows = slice(row, row + len(bits))
                best[rows] = bits.argmin(1)
                score[rows] = 1 / np.exp2(-np.minimum(bits - bits.min(1)[:, None], 1000)).sum(1)
            best[~letters], score[~letters] = len(languages) - 1, 0
            yield pa.record_batch([batch.column(0), pa.array(languages[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select("doc_id", "text", has_letter.alias("has_letter"))
    return rows.mapInArrow(predict, f"doc_id {dict(documents.dtypes)['doc_id']}, lang_pred string, score double")


def document_languages_from(spark, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = predict_languages(documents, train_languages(documents))
    return found.select("doc_id", held_out(found["doc_id"]).alias("held_out"), "lang_pred", "score")
