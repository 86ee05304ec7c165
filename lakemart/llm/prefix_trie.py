"""Trie of conversation openings, to see which prompts could share a cache.

Conversations are dealt by id into shards. In each shard an index maps every
position and turn to a bitset of the conversations that have it there. From a
node's bitset, intersections with the next position's postings give its
children, walked depth-first. Nodes of different shards that stand for the same
turns are then merged. Within a shard every ancestor of a node is present, so
sums over subtrees are taken there, each node counted by one shard only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.storage import saved

SHARD = 1024  # consecutive ids in a shard, and so bits in a bitset
BAND = 20_000  # turns indexed at a time; a band always holds whole positions
ROOT = bytes(16)

PART = pa.schema(
    [("shard", pa.int64()), ("node", pa.binary()), ("depth", pa.int64()), ("first", pa.int64()), ("members", pa.int64()), ("n_ends", pa.int64())]
    + [("length", pa.int64()), ("parent", pa.binary()), ("ends", pa.binary())]
)
PART_TYPES = "shard long, node binary, depth long, first long, members long, n_ends long, length long, parent binary, ends binary"


def _bits(bitset: int) -> list[int]:
    """The set positions of a bitset, ascending."""
    raw = np.frombuffer(bitset.to_bytes(SHARD // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little")).tolist()


class _ShardTrie:
    """Walks one shard's trie, band by band of positions."""

    def __init__(self, shard: int) -> None:
        self.shard = shard
        self.waiting: list[tuple] = []  # nodes whose next position is in a later band

    def _part(self, node: tuple, ends: int) -> tuple:
        key, depth, members, length, parent = node
        first = self.shard * SHARD + (members & -members).bit_length() - 1
        packed = ends.to_bytes(SHARD // 8, "little") if ends else None
        return self.shard, key, depth, first, members.bit_count(), ends.bit_count(), length, parent, packed

    def walk(self, rows: list[tuple[int, int, bytes, int]]) -> Iterator[tuple]:
        """Nodes that rows ``position, conversation, turn, length`` complete; position 0 stands for the start."""
        postings: dict[tuple[int, bytes], int] = {}
        turns: dict[tuple[int, int], tuple[bytes, int]] = {}
        present: dict[int, int] = {}
        for position, conversation, turn, length in rows:
            bit = 1 << conversation
            postings[position, turn] = postings.get((position, turn), 0) | bit
            turns[position, conversation] = turn, length
            present[position] = present.get(position, 0) | bit
        if 0 in present:
            self.waiting.append((ROOT, 0, present[0], 0, None))
        last = max(present)
        stack, self.waiting = self.waiting, []
        while stack:
            node = stack.pop()
            key, depth, members, _, _ = node
            if depth >= last:
                self.waiting.append(node)
                continue
            rest = members & present.get(depth + 1, 0)
            yield self._part(node, members & ~rest)
            while rest:
                turn, length = turns[depth + 1, (rest & -rest).bit_length() - 1]
                child = members & postings[depth + 1, turn]
                rest &= ~child
                stack.append((hashlib.sha256(key + turn).digest()[:16], depth + 1, child, length, key))

    def finish(self) -> Iterator[tuple]:
        """Nodes that no later turn continues."""
        return (self._part(node, node[2]) for node in self.waiting)


def _walk_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie parts of turns sorted by shard and position."""
    trie, band, found = None, [], []
    for batch in batches:
        for shard, *row in zip(*(c.to_pylist() for c in batch.columns)):
            new = trie is None or shard != trie.shard
            if band and (new or (len(band) >= BAND and row[0] != band[-1][0])):
                found += trie.walk(band)
                band = []
            if new:
                found += trie.finish() if trie else ()
                trie = _ShardTrie(shard)
            band.append(row)
            if len(found) >= BAND:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), PART)], schema=PART)
                found = []
    if trie:
        found += trie.walk(band)
        found += trie.finish()
    if found:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), PART)], schema=PART)


def trie_parts(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per shard and node: its members in the shard and, as a bitset, those that end there.

    ``turns`` has ``conv_id, turn, role, text``; turns follow their number, NULL
    first, and equal numbers a fixed order. NULL roles and texts are empty, rows
    without ``conv_id`` are ignored. ``conversations`` may name ids in ``conv_id``
    that count even without turns. Bit ``i`` of ``ends`` is the conversation
    ``shard * 1024 + i``; ``node`` and ``parent`` are hashes of the turns so far.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.length(role), F.lit(":"), role, text)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.substring(F.unhex(F.sha2(whole, 256)), 1, 16).alias("key"), F.length(text).cast("long").alias("length")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "key")
    rows = rows.select("conv_id", F.row_number().over(order).cast("long").alias("position"), "key", "length")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    starts = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    rows = rows.unionByName(starts.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit(ROOT).alias("key"), F.lit(0).cast("long").alias("length")))
    place = F.pmod("conv_id", F.lit(SHARD))
    rows = rows.select(F.expr(f"(conv_id - pmod(conv_id, {SHARD})) div {SHARD}").alias("shard"), "position", place.alias("conversation"), "key", "length")
    return rows.repartition("shard").sortWithinPartitions("shard", "position").mapInArrow(_walk_shards, PART_TYPES)


NODE = pa.schema(
    [("node", pa.binary()), ("shard", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.binary())]
)
NODE_TYPES = (
    "node binary, shard long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary"
)


MERGED = pa.schema([*list(NODE)[2:-1], pa.field("ends_sha256", pa.string())])
MERGED_TYPES = NODE_TYPES.removeprefix("node binary, shard long, ").replace("ends binary", "ends_sha256 string")


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of parts sorted by shard, deepest first.

    A node's children wait for it, to learn its smallest member. At most two
    depths of one shard wait at a time.
    """
    current, waiting, done = None, {}, []
    for batch in batches:
        for part in batch.to_pylist():
            if part["shard"] != current:
                current, waiting = part["shard"], {}
            children = waiting.pop(part["node"], [])
            own = int(part["own"])
            leaves = sum(c[7] for c in children) + own * part["leaf"]
            tokens = sum(c[8] for c in children) + own * (part["n_convs"] - 1) * part["length"]
            done += [tuple(part["conv_id"] if i == 4 else x for i, x in enumerate(c[:-1])) for c in children]
            n_children = sum(c[-1] for c in children)
            node = (part["node"], current, part["conv_id"], part["depth"], None, part["n_convs"], n_children, leaves, tokens, part["ends"])
            if part["parent"] is None:
                done.append(node)
            else:
                waiting.setdefault(part["parent"], []).append((*node, own))
        if done:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), NODE)], schema=NODE)
            done = []


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from rows sorted by node and shard; the list of ends is hashed as it passes."""
    current, row, digest, any_end, done = None, None, None, False, []

    def whole() -> tuple:
        return *row, digest.hexdigest()

    for batch in batches:
        for node, shard, *values, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if node != current:
                if current is not None:
                    done.append(whole())
                current, row, digest, any_end = node, values, hashlib.sha256(), False
            else:
                row[4:] = [a + b for a, b in zip(row[4:], values[4:])]
            if ends:
                ids = ",".join(str(shard * SHARD + i) for i in _bits(int.from_bytes(ends, "little")))
                digest.update(("," + ids if any_end else ids).encode())
                any_end = True
        if done:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), MERGED)], schema=MERGED)
            done = []
    if current is not None:
        yield pa.record_batch([pa.array([v], f.type) for v, f in zip(whole(), MERGED)], schema=MERGED)


def prefix_trie(parts: DataFrame) -> DataFrame:
    """One row per node of the trie whose shards ``trie_parts`` found.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent
    (NULL for the root), ``n_convs`` the members, ``n_children`` the children,
    ``n_leaves`` the childless nodes of the subtree with the node itself.
    ``saved_tokens`` sums over the subtree the code points that members after
    the first need not process again, and ``ends_sha256`` hashes the
    comma-joined ids of the conversations that end at the node. Without
    conversations there is no node.
    """
    same = Window.partitionBy("node")
    merged = saved(parts, "trie-parts").select(
        "shard",
        "node",
        "parent",
        "depth",
        "length",
        "ends",
        F.min("first").over(same).alias("conv_id"),
        (F.col("first") == F.min("first").over(same)).alias("own"),
        F.sum("members").over(same).alias("n_convs"),
        (F.sum("n_ends").over(same) == F.sum("members").over(same)).alias("leaf"),
    )
    sums = merged.repartition("shard").sortWithinPartitions("shard", F.desc("depth")).mapInArrow(_sum_subtrees, NODE_TYPES)
    return sums.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_merge_shards, MERGED_TYPES)
