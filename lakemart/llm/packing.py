"""Packing documents into training sequences by vector best fit.

Texts are tokenised, ended with a separator id and cut only where they exceed
a sequence. Pieces go, largest first, to the open sequence that fits them best
under every limit: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are dealt into blocks of bounded size that are packed
side by side; a block wastes about half a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.storage import memory_returned, saved
from lakemart.llm.text import slices
from lakemart.llm.tokens import read_tokenizer, word_tokenizer

SEQUENCE = 2048
MOST_DOCUMENTS = 512  # pieces of documents in a sequence; only tables of mostly empty texts need more sequences for it
MOST_ATTENTION = SEQUENCE**2  # what a single piece of full length costs
BLOCK_PIECES = 20_000
BLOCK_TOKENS, SLICE_PIECES = 4 << 20, 500  # of a task that fills sequences; some 2,000 sequences at a time


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]


def _cut_into_pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    end, tokens = end_id.to_bytes(4, "little"), word_tokenizer(tokenizer)
    for batch in batches:
        for row, data, bounds in slices(batch.column(1)):
            raw = data.tobytes()
            rows, numbers, ids = [], [], []
            for i, own in enumerate(tokens.encode([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])]), row):
                own += end
                for number, at in enumerate(range(0, len(own), 4 * length)):
                    rows.append(i)
                    numbers.append(number)
                    ids.append(own[at : at + 4 * length])
            number = np.array(numbers, np.int32)
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array(number),
                pa.array(number.astype(np.int64) * length),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, PIECE_COLUMNS)


def token_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, ids`` of every document's pieces.

    ``ids`` are packed little-endian unsigned 32-bit ids. NULL and empty texts
    have one piece with the end id alone. ``tokenizer`` is a tokenizer's
    definition (see :func:`lakemart.llm.tokens.read_tokenizer`).
    """
    return documents.select("doc_id", "text").mapInArrow(lambda batches: _cut_into_pieces(batches, tokenizer, length, end_id), PIECE)


def best_fit(demand: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin of each item, and its order within the bin, for demands given per dimension.

    Items are taken largest first. Of the bins that can hold an item in every
    dimension, ``norm`` takes the one with the smallest weighted norm of what
    stays free, ``dot`` the one whose free space has the smallest weighted dot
    product with the item; of equal ones the oldest.
    """
    share = demand / capacity
    bins, places = np.zeros(len(demand), np.int64), np.zeros(len(demand), np.int64)
    free = np.zeros((len(demand) + 1, len(capacity)))
    number, held = np.zeros(len(demand) + 1, np.int64), np.zeros(len(demand) + 1, np.int64)
    opened = used = 0
    least = np.minimum.accumulate(share[np.argsort(-(share @ weights), kind="stable")][::-1], axis=0)[::-1]
    for step, item in enumerate(np.argsort(-(share @ weights), kind="stable")):
        if step % 256 == 0:  # forget bins too full for any item still to come
            useful = np.flatnonzero((free[:opened] >= least[step] - 1e-12).all(axis=1))
            free[: len(useful)], number[: len(useful)] = free[useful], number[useful]
            opened = len(useful)
        left = free[:opened] - share[item]
        fits = (left >= -1e-12).all(axis=1)
        cost = (left * left) @ weights if rule == "norm" else free[:opened] @ (weights * share[item])
        cost = np.where(fits, cost, np.inf)
        at = int(np.argmin(cost)) if opened else 0
        if not opened or not fits[at]:
            at, opened = opened, opened + 1
            free[at], number[at] = 1.0, used
            used += 1
        free[at] -= share[item]
        bins[item], places[item] = number[at], held[number[at]]
        held[number[at]] += 1
    return bins, places


def places(
    size: np.ndarray, length: int = SEQUENCE, most_documents: int | None = None, most_attention: int | None = None, rule: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece of a block, given their lengths. A limit of ``None`` does not bind."""
    limits = [(1, length), (0, most_documents), (2, most_attention)]  # each a power of the length
    powers = np.array([p for p, most in limits if most is not None])
    capacity = np.array([most for _, most in limits if most is not None], float)
    bins, turns = best_fit(size[:, None].astype(float) ** powers, capacity, np.ones(len(capacity)), rule)
    order = np.lexsort((turns, bins))
    ends = np.cumsum(size[order])
    first = np.flatnonzero(np.diff(bins[order], prepend=-1))
    before = np.repeat(ends[first] - size[order][first], np.diff(first, append=len(order)))
    offset = np.empty(len(order), np.int64)
    offset[order] = ends - size[order] - before
    return bins, offset


def pack_pieces(pieces: DataFrame, **limits) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece in its sequence.

    Offsets are gapless from 0; ``limits`` are those of :func:`places`. Needs
    the columns ``doc_id, piece, length``, whose pairs of the first two are
    unique; the others are kept. Equal input gives equal sequences.
    """
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "piece"], ignore_index=True)
        bins, offset = places(block["length"].to_numpy(), **limits)
        return block.assign(sequence_id=block["_block"].astype("int64") * (1 << 32) + bins, offset=offset).drop(columns="_block")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    return dealt.groupBy("_block").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def filled_sequences(documents: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = 0, **limits) -> DataFrame:
    """``sequence_id, length, ids, pieces``: sequences filled with the documents' token ids.

    ``ids`` joins the packed ids of a sequence's pieces in order; ``pieces`` says
    which documents they are from and where each begins. ``doc_id`` may repeat.
    ``limits`` are those of :func:`places`. Each task packs its own pieces in
    blocks as they come, so no token is shuffled; documents should lie in random order.
    """
    names = PIECE_COLUMNS[:-1]

    def filled(block: pa.Table) -> pa.RecordBatch:
        bins, offset = places(block.column("length").to_numpy(), length, **limits)
        order = np.lexsort((offset, bins))
        ids = block.column("ids").take(pa.array(order)).to_pylist()
        cuts = np.append(np.flatnonzero(np.diff(bins[order], prepend=-1)), len(order))
        joined = [b"".join(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        own = [pa.array(offset[order]), *(block.column(c).combine_chunks().take(pa.array(order)) for c in names)]
        held = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(own, ["offset", *names]))
        return pa.record_batch([pa.array([len(x) // 4 for x in joined], pa.int64()), pa.array(joined, pa.binary()), held], ["length", "ids", "pieces"])

    @memory_returned
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tokens = [], 0
        for batch in _cut_into_pieces(batches, tokenizer, length, end_id):
            for at in range(0, batch.num_rows, SLICE_PIECES):
                waiting.append(batch.slice(at, SLICE_PIECES))
                tokens += sum(waiting[-1].column("length").to_pylist())
                if tokens >= BLOCK_TOKENS:
                    yield filled(pa.Table.from_batches(waiting))
                    waiting, tokens = [], 0
        if waiting:
            yield filled(pa.Table.from_batches(waiting))

    places_type = "array<struct<offset: long, doc_id: long, piece: int, start: long, length: long, ids_crc32: long>>"
    sequences = documents.select("doc_id", "text").mapInArrow(fill, f"length long, ids binary, pieces {places_type}")
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def packed_sequences_from(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their place in sequences of at most 2,048 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(documents, read_tokenizer(tokenizer)).drop("ids")
    return pack_pieces(saved(pieces, "pieces"), most_documents=MOST_DOCUMENTS, most_attention=MOST_ATTENTION)
