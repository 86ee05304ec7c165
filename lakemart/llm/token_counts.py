"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic
programming over their ends keeps the best score and its number of pieces. Of
equally good segmentations the one whose last piece starts first wins, as in
unigram tokenizers. Characters that no piece covers count one for each byte.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a blank in the vocabulary
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character that no piece covers
MOST_WORDS = 1_000_000  # words remembered at a time in one task
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece file, without control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]


class TokenCounter:
    """Counts the pieces of the best segmentation of whole texts."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary):
            raise ValueError("a piece reaches over a word's end, so words can't be counted one by one")
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Pieces of ``text``, to which a leading blank is added; an empty text has none."""
        if not text:
            return 0
        if len(self._counts) > MOST_WORDS:
            self._counts.clear()
        counts, total = self._counts, 0
        for word in _WORD.findall(SPACE + text.replace(" ", SPACE)):
            n = counts.get(word)
            if n is None:
                n = counts[word] = self._count_word(word)
            total += n
        return total

    def _count_word(self, word: str) -> int:
        best: list[float | None] = [0.0] + [None] * len(word)
        pieces, longest, single = [0] * (len(word) + 1), [0] * (len(word) + 1), [False] * (len(word) + 1)
        done = 0

        def unknown_upto(end: int) -> None:
            # a character without a piece of its own can always be taken as unknown
            nonlocal done
            while done < end:
                done += 1
                if not single[done]:
                    score = best[done - 1] + self._unknown
                    if best[done] is None or score > best[done]:
                        best[done], pieces[done] = score, pieces[done - 1] + len(word[done - 1].encode())

        for last, (length, score) in self._pieces.iter(word):
            end = last + 1
            unknown_upto(end - 1)
            score += best[end - length]
            single[end] |= length == 1
            if best[end] is None or score > best[end] or (score == best[end] and length > longest[end]):
                best[end], pieces[end], longest[end] = score, pieces[end - length] + 1, length
        unknown_upto(len(word))
        return pieces[-1]


def token_counts(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id, n_tokens`` of every document's whole text; NULL and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")


def token_counts_from(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under the vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), unigram_vocabulary(path))
