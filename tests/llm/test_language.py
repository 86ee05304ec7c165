"""Language prediction on held-out rows, and code lengths against a byte-by-byte version."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from conftest import sf_dir

from lakemart.llm import language
from lakemart.llm.language import ContextTrees, document_languages_from, predict_languages, train_languages

SCHEMA = "doc_id long, text string, lang string, has_letter string, score int"


def _plain_length(text: bytes, training: list[bytes]) -> float:
    """Bits of a text, byte by byte, with escapes to shorter contexts."""
    seen = Counter()
    for own in training:
        padded = b"   " + own
        seen.update(padded[i - n : i + 1] for i in range(3, len(padded)) for n in range(4))
    bits, padded = 0.0, b"   " + text
    for i in range(3, len(padded)):
        for n in (3, 2, 1, 0):
            after = {g: c for g, c in seen.items() if len(g) == n + 1 and g[:-1] == padded[i - n : i]}
            total = sum(after.values()) + len(after)
            gram = padded[i - n : i + 1]
            if gram in after:
                bits -= math.log2(after[gram] / total)
                break
            bits -= math.log2(len(after) / total) if after else 0
        else:
            bits += 8
    return bits


def _trees(spark, texts: dict[str, list[str]]) -> ContextTrees:
    rows = [(3 * i, t, lang, "", 0) for i, (lang, t) in enumerate((lang, t) for lang, own in texts.items() for t in own)]
    return train_languages(spark.createDataFrame([r for r in rows], SCHEMA))


def test_code_lengths_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(language, "CHUNK", 7)
    monkeypatch.setattr(language, "held_out", lambda doc_id: doc_id < 0)
    training = {"aa": ["abra cadabra", "abba"], "bb": ["über öl", "x"]}
    trees = _trees(spark, training)
    assert trees.languages == ["aa", "bb"]
    texts = [t.encode() for t in ("abra", "", "z", "öl abba öl", "brabracadöz")]
    bounds = np.cumsum([0, *map(len, texts)])
    got = trees.code_lengths(np.frombuffer(b"".join(texts), np.uint8), bounds)
    want = [[_plain_length(t, [s.encode() for s in own]) for own in training.values()] for t in texts]
    assert np.abs(got - want).max() < 0.02


def test_odd_texts_have_a_defined_language(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(("ab", "ba") if i % 2 else ("cd", "dc"), k=20)), "xy"[i % 2], "", 0) for i in range(60)]
    rows += [(100, None, "x", "", 0), (101, "", None, "", 0), (102, "12 !\n", "x", "", 0), (103, "ab " * 400_000, None, "", 0), (104, "日本", "x", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in predict_languages(docs, train_languages(docs)).collect()}
    assert all(got[i]["lang_pred"] == "xy"[i % 2] and got[i]["score"] > 0.99 for i in range(60))
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (100, 101, 102)] == [("und", 0)] * 3
    assert got[103]["lang_pred"] == "y" and got[104]["lang_pred"] in ("x", "y")
    unlabelled = train_languages(docs.where("lang IS NULL"))
    assert {r["lang_pred"] for r in predict_languages(docs, unlabelled).collect()} == {"und"}
    assert predict_languages(docs.limit(0), train_languages(docs.limit(0))).count() == 0


def test_a_column_of_free_text_is_no_language(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 3)
    docs = spark.createDataFrame([(i, "text", f"l{i}", "", 0) for i in range(20)], SCHEMA)
    with pytest.raises(ValueError, match="lang"):
        train_languages(docs)


def test_held_out_documents_are_told_apart(spark):
    docs = spark.read.parquet(f"{sf_dir()}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = document_languages_from(spark, sf_dir()).where("held_out").join(docs, "doc_id").collect()
    assert len(found) > 300 and sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
