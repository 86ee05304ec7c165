"""The prefix trie against a plain dictionary of prefixes. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lakemart.llm import prefix_trie as tries
from lakemart.llm.prefix_trie import prefix_trie, trie_parts

SCHEMA = "conv_id long, turn long, role string, text string, node string, shard int"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for prefix, own in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += prefix not in children
            saved[prefix[:d]] += (len(own) - 1) * len(prefix[-1][1]) if prefix else 0
    rows = []
    for p, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(p))
        parent = members[p[:-1]][0] if p else None
        rows.append((own[0], len(p), parent, len(own), children[p], leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(c, i, r or None, t or None, "extra", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("band", [20_000, 3])
def test_trie_matches_a_dictionary_of_prefixes(spark, monkeypatch, band):
    monkeypatch.setattr(tries, "BAND", band)
    rng = random.Random(2)
    turns = [("user", "hi"), ("user", ""), ("", "héllo 日本"), ("assistant", "hi"), ("us", "erhi")]
    # ids of four shards, one negative; two to many copies, and one conversation far longer than the rest
    ids = [-5, *range(1000, 1060), 5000, 1 << 40]
    conversations = {c: rng.choices(turns, k=rng.randint(1, 4)) for c in ids}
    conversations |= {c: turns[:2] for c in range(2000, 2040)} | {7: turns * 12}
    rows = spark.createDataFrame(_rows(conversations) + [(None, 0, "user", "no id", "", 0)], SCHEMA)
    ids = spark.createDataFrame([(3,), (7,), (None,)], "conv_id long")
    got = prefix_trie(trie_parts(rows, ids)).collect()
    assert sorted(map(tuple, got), key=str) == _expected(conversations | {3: []})


def test_ends_are_kept_per_shard(spark):
    rows = spark.createDataFrame(_rows({c: [("user", "same")] for c in (1, 3, 1024)}), SCHEMA)
    ends = {r["shard"]: r["ends"] for r in trie_parts(rows).where("depth = 1").collect()}
    assert {s: int.from_bytes(e, "little") for s, e in ends.items()} == {0: 0b1010, 1: 1}


def test_turns_follow_their_number_with_null_first(spark):
    rows = [(1, 5, "b", "x"), (1, None, "a", "xyz"), (2, 0, "a", "xyz"), (2, 1, "b", "x"), (2, 1, "b", "x")]
    got = prefix_trie(trie_parts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert sorted((r["depth"], r["n_convs"], r["saved_tokens"]) for r in got.collect()) == [(0, 2, 4), (1, 2, 4), (2, 2, 1), (3, 1, 0)]


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(trie_parts(spark.createDataFrame([], SCHEMA))).count() == 0
