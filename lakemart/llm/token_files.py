"""Token ids in binary shards, with document boundaries in Elias-Fano code.

A shard is one row of a Parquet table: the ids of consecutive documents in one
array, and two ascending sequences, the documents' ids and where each ends.
An ascending sequence is split into low bits, stored as they are, and high
bits, stored as gaps in unary; that takes about two bits a value more than the
low bits. Where every 512th value's one bit lies is stored too, so a single
boundary is found without decoding the others.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.text import slices
from lakemart.llm.tokens import read_tokenizer, word_tokenizer
from lakemart.session import scratch_dir

SAMPLE = 512
_HEADER = struct.Struct("<QQB")  # count, first value, low bits


class EliasFano:
    """An ascending sequence of integers in near-minimal space."""

    def __init__(self, packed: bytes) -> None:
        self.count, self.first, self.low_bits = _HEADER.unpack_from(packed)
        samples = -(-self.count // SAMPLE)
        low = -(-self.count * self.low_bits // 8)
        at = _HEADER.size
        self.samples = np.frombuffer(packed, "<u4", samples, at)
        self._low = np.frombuffer(packed, np.uint8, low, at + 4 * samples)
        self._high = np.frombuffer(packed, np.uint8, offset=at + 4 * samples + low)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Pack ascending (not strictly) 64-bit integers."""
        n = len(values)
        if not n:
            return _HEADER.pack(0, 0, 0)
        first = int(values[0])
        gaps = (values - values[0]).astype(np.uint64)
        bits = max(0, (int(gaps[-1]) // n).bit_length() - 1)
        low = (gaps[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (gaps >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        parts = [ones[::SAMPLE].astype("<u4"), np.packbits(low.reshape(-1), bitorder="little"), np.packbits(high, bitorder="little")]
        return _HEADER.pack(n, first & (1 << 64) - 1, bits) + b"".join(p.tobytes() for p in parts)

    def _values(self, index: np.ndarray, ones: np.ndarray) -> np.ndarray:
        places = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self._low[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return ((ones - index) << self.low_bits) + low + np.int64(np.uint64(self.first).astype(np.int64))

    def select(self, i: int) -> int:
        """The ``i``-th value (from 0), reading only the stretch between two samples."""
        sample = i // SAMPLE
        start = int(self.samples[sample])
        end = int(self.samples[sample + 1]) if sample + 1 < len(self.samples) else 8 * len(self._high) - 1
        bits = np.unpackbits(self._high[start // 8 : end // 8 + 1], bitorder="little")
        ones = np.flatnonzero(bits[start % 8 :])
        return int(self._values(np.array([i]), np.array([start + ones[i % SAMPLE]]))[0])

    def decode(self) -> np.ndarray:
        """All values."""
        if not self.count:
            return np.zeros(0, np.int64)
        return self._values(np.arange(self.count), np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.count])


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write all documents' ids, each ended by ``end_id``, in ascending ``doc_id`` order.

    NULL and empty texts have the end id alone. ``doc_id`` must be unique.
    ``tokenizer`` is a tokenizer's definition.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokenizer(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                raw = data.tobytes()
                encoded = tokens.encode([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
                ids = np.frombuffer(b"".join(x + end for x in encoded), "<u4")
                if ids.max() < 1 << 16:
                    ids = ids.astype("<u2")
                ends = np.cumsum([len(x) // 4 + 1 for x in encoded])
                names = batch.column(0).slice(row, len(encoded)).to_numpy()
                values = [int(names[0]), len(ids), ids.itemsize, EliasFano.encode(names), EliasFano.encode(ends), ids.tobytes()]
                yield pa.record_batch([pa.array([v]) for v in values], ["first_id", "n_ids", "width", "doc_ids", "ends", "ids"])

    schema = "first_id long, n_ids long, width long, doc_ids binary, ends binary, ids binary"
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, schema).write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """``doc_id, start, ids`` from the files; ``start`` counts the ids of all documents before.

    ``ids`` are packed little-endian unsigned 32-bit ids.
    """
    files = spark.read.parquet(path)
    before = F.sum("n_ids").over(Window.orderBy("first_id")) - F.col("n_ids")
    # two numbers for each shard of some megabytes, so both the window and the broadcast stay small
    starts = files.select("first_id", before.alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ends = EliasFano(shard["ends"]).decode()
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(shard["ids"], f"<u{shard['width']}").astype("<u4").tobytes()
                yield pa.record_batch(
                    [
                        pa.array(EliasFano(shard["doc_ids"]).decode()),
                        pa.array(begins + shard["before"]),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    placed = files.join(F.broadcast(starts), "first_id").select("before", "width", "doc_ids", "ends", "ids")
    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")


def token_files_from(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to files and give each one's place, count and CRC-32 as read back."""
    path = scratch_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_tokenizer(tokenizer))
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
