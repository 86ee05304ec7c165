"""Corpus operators on small invented rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

import corpus_pipeline
from lakemart.llm import embeddings, mixing, near_duplicates as near, token_counts, tokens
from lakemart.llm.embeddings import near_duplicate_vectors
from lakemart.llm.fingerprints import GRAM, SPAN, compare_with_edits, fingerprints, winnow
from lakemart.llm.near_duplicates import near_duplicates
from lakemart.llm.packing import best_fit, pack_pieces, token_pieces
from lakemart.llm.passages import remove_repeated_passages, repeated_passages
from lakemart.llm.quality import keep_good, score_quality, train_quality
from lakemart.llm.token_files import EliasFano, read_token_files, write_token_files
from lakemart.llm.tokens import WordTokenizer, read_tokenizer
from lakemart.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, places string"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def _texts() -> list[str | None]:
    """Made up for the tests: copies, edited copies, shared passages, odd white space, NULL and empty."""
    rng = random.Random(3)
    base, shared = _words(rng, 120), _words(rng, 60)
    edited = base[:50] + ["changed"] + base[51:]
    texts = [None, "", " \t\n ", "one", "One", "two words", "é́ 日本 <|endoftext|> X.", " ".join(base), " ".join(base)]
    texts += [" ".join(edited).upper(), "\n".join(_words(rng, 30) + shared), " ".join(shared + _words(rng, 5) + shared[:25])]
    texts += [" ".join(["again"] * 50), " ".join(_words(rng, 5000))] + [" ".join(_words(rng, rng.randint(1, 80))) for _ in range(40)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(3 * i, t, None, None if i % 5 == 0 else f"s{i % 4}", None, 1, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(n: int, linked) -> list[int]:
    lowest = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_near_duplicates_match_brute_force(documents, texts):
    def shingles(text):
        w = (text or "").lower().encode().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for t in texts]
    want = _components(len(sets), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    got = near_duplicates(documents, shingle=3, percent=85).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in got] == [
        (len(s), 3 * c, c == i) for i, (s, c) in enumerate(zip(sets, want))
    ]


def test_links_far_from_every_centre_are_found(spark, monkeypatch):
    # without rows in a band all texts share one bucket, so every pair is a candidate
    monkeypatch.setattr(near, "BANDS", 1)
    monkeypatch.setattr(near, "ROWS", 0)
    monkeypatch.setattr(near, "BLOCK", 3)
    rng = random.Random(5)
    words = _words(rng, 60)
    texts = [words[i : i + 40] for i in range(0, 13, 2)]
    rng.shuffle(texts)
    sets = [{tuple(t[i : i + 3]) for i in range(len(t) - 2)} for t in texts]
    want = _components(len(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates(rows, shingle=3, percent=85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == want


def test_repeated_passages_match_brute_force(documents, texts):
    seen, want = set(), []
    for text in texts:
        words = (text or "").encode().split()
        cut = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            cut |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in cut).decode()
        want.append((len(words), len(cut), kept))
    got = remove_repeated_passages(documents).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept_text"]) for r in got] == want


def test_spans_name_their_source(documents, texts):
    words = {3 * i: (t or "").split() for i, t in enumerate(texts)}
    spans = repeated_passages(documents).collect()
    assert spans
    for s in spans:
        length = s["end"] - s["start"]
        source = words[s["source_doc_id"]][s["source_start"] : s["source_start"] + length]
        assert length >= 20 and words[s["doc_id"]][s["start"] : s["end"]] == source


def test_pieces_and_files_hold_the_tokenizer_ids(spark, documents, texts, tmp_path):
    definition = read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    packed = pack_pieces(token_pieces(documents, definition, length=256), length=256).orderBy("doc_id", "piece").collect()
    got = {}
    for r in packed:
        assert r["start"] == 256 * r["piece"] and len(r["ids"]) == 4 * r["length"] and r["ids_crc32"] == zlib.crc32(r["ids"])
        got.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert got == {3 * i: own + [0] for i, own in enumerate(ids)}
    sequences = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256 and len(sequences) <= 1 + -(-sum(sequences.values()) // 256)

    write_token_files(documents, str(tmp_path / "tokens"), definition)
    start = 0
    for r, own in zip(read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect(), ids, strict=True):
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, own + [1])
        start += len(own) + 1


def test_pipeline_fills_sequences_with_tokens(spark, documents, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    got = {}
    for r in corpus_pipeline.packing(spark, documents.unionByName(documents.where("doc_id = 21")), "").collect():
        ids, end = np.frombuffer(r["ids"], "<u4").tolist(), 0
        for p in r["pieces"]:
            assert p["offset"] == end
            end += p["length"]
            got.setdefault((p["doc_id"], p["start"]), []).append(ids[p["offset"] : end])
        assert len(ids) == r["length"] == end <= 2048
    assert len(got[21, 0]) == 2 and got[21, 0][0] == got[21, 0][1]
    for i, text in enumerate(texts):
        own = [x for (doc, _), pieces in sorted(got.items()) if doc == 3 * i for x in pieces[0]]
        assert own == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_words_encode_like_whole_texts():
    definition = read_tokenizer()
    odd = ["A<|endoftext|>. B", "a.,b. .", "3. x. É.", "İST ΣΑΣ", "don't 's", "A\x1cB\x85c d", "é ́x"]
    whole = Tokenizer.from_str(definition)
    for text, packed in zip(odd, WordTokenizer(definition).encode([t.encode() for t in odd])):
        assert np.frombuffer(packed, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 8)
    definition = read_tokenizer()
    rng = random.Random(4)
    texts = [" ".join(_words(rng, 6) + ["often.", "été,"]) for _ in range(12)] * 2
    own, whole = WordTokenizer(definition), Tokenizer.from_str(definition)
    for text in texts:
        assert np.frombuffer(own.encode([text.encode()])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for n, most in ((0, 1), (1, 5), (3, 0), (1500, 10), (1500, 10**12)):
        values = np.sort(rng.integers(-3, most + 1, n))
        code = EliasFano(EliasFano.encode(values))
        assert code.decode().tolist() == values.tolist()
        assert [code.select(i) for i in range(0, n, 50)] == values[::50].tolist()


def test_best_fit_respects_every_limit():
    rng = np.random.default_rng(2)
    demand = np.column_stack([rng.integers(1, 60, 500), np.ones(500), rng.integers(1, 900, 500)]).astype(float)
    capacity = np.array([100.0, 4.0, 1000.0])
    for rule in ("norm", "dot"):
        bins, places = best_fit(demand, capacity, np.ones(3), rule)
        for b in np.unique(bins):
            assert (demand[bins == b].sum(0) <= capacity).all()
            assert sorted(places[bins == b]) == list(range((bins == b).sum()))


def test_fingerprints(documents, texts):
    rows = compare_with_edits(documents).orderBy("doc_id").collect()
    whole = {r["doc_id"]: r["fingerprint"] for r in fingerprints(documents).collect()}
    for i, r in enumerate(rows):
        own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        edited = own[: len(own) - len(own) // 4] + following[: len(own) // 4]
        assert (r["n_chars"], r["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert r["fingerprint"] == whole[r["doc_id"]] and 0 <= r["near_next"] <= 1
    assert rows[7]["fingerprint"] == rows[8]["fingerprint"] and rows[7]["near_next"] == 1
    passage = "".join(random.Random(1).choices("abcdef ", k=GRAM + SPAN - 1))
    assert set(winnow("xy" * 40 + passage)[0]) & set(winnow(passage + "zw" * 33)[0])


def test_mix_meets_its_targets(documents, texts):
    mix = mixing.mix_sources(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    assert {r["doc_id"]: r["size"] for r in mix} == {3 * i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    total = sum(r["size"] for r in mix)
    for source in {r["source"] for r in mix}:
        own = [r for r in mix if r["source"] == source]
        taken = sum(r["copies"] * r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1e-6
        assert own[0]["target"] <= 2 * own[0]["source_size"] and max(r["copies"] for r in own) <= 2
    assert sum({r["source"]: r["target"] for r in mix}.values()) == pytest.approx(1.5 * total)
    assert sorted(mixing.mix_sources(documents.repartition(2)).collect()) == sorted(mixing.mix_sources(documents).collect())


def test_longer_texts_are_likelier_in_the_mix(spark):
    """Copies of each length, on average, against targets shared out by hand."""
    lengths = {2: 4000, 40: 4000, 600: 400}  # 2, 6 and 10 binary digits
    texts = spark.createDataFrame([(n, "w " * n) for n in lengths], "n int, text string")
    documents = spark.range(8400).selectExpr("id doc_id", "'s' source", "case when id < 4000 then 2 when id < 8000 then 40 else 600 end n")
    mix = mixing.mix_sources(documents.join(texts, "n"), share=0.5).groupBy("size").avg("copies").collect()
    level = 0.5 * sum(n * k for n, k in lengths.items()) / sum(n * k * n.bit_length() for n, k in lengths.items())
    for size, copies in mix:
        assert copies == pytest.approx(level * size.bit_length(), abs=0.06)


def test_targets_match_repeated_resharing(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 30, None: 200}
    weight = dict(zip(sizes, [5, 2, 1, 5, 2]))
    want, left, total = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: (total - sum(want.values())) * weight[s] / sum(weight[o] for o in left) for s in left}
        full = {s for s in left if share[s] > 2 * sizes[s]}
        if not full:
            break
        want |= {s: 2.0 * sizes[s] for s in full}
        left -= full
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r["source"]: r["target"] for r in got} == pytest.approx(want | share)


def test_token_counts_match_a_unigram_tokenizer(texts):
    vocabulary = [("▁", -2.0), ("▁▁", -3.0), ("▁a", -3.0), ("a", -3.0), ("ab", -5.0), ("b", -2.0), ("▁ab", -5.0), ("ba", -5.0), ("é", -4.0)]
    counter = token_counts.TokenCounter(vocabulary)
    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    for text in ["ab", "aba  ba", "bab", "abab é", "   ", "日a"]:
        marked = "▁" + text.replace(" ", "▁")
        found = reference.encode(marked)
        want = sum(1 if i else len(marked[a:b].encode()) for i, (a, b) in zip(found.ids, found.offsets))
        assert counter.count(text) == want
    assert counter.count("") == 0


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 8))
    points[100:160] = points[5] + 0.05 * rng.normal(size=(60, 8))
    points[160:170] = points[7]
    rows = [(2 * i, p.tolist(), None if i % 50 == 0 else i % 3) for i, p in enumerate(points)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [1.0] * 3, []]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    label = np.array([r[2] if r[2] is not None else -1 - i for i, r in enumerate(rows[:300])])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).orderBy("vec_id").collect()
    assert len(got) == len(rows) and all(r["n_links"] == 0 and r["kept"] for r in got[300:])
    found = np.array([r["n_links"] for r in got[:300]])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum()


def test_links_count_on_both_sides(spark, monkeypatch):
    # many small cells, and pairs that barely reach the threshold, so that some are found by one search only
    monkeypatch.setattr(embeddings, "PER_CELL", 4)
    rng = np.random.default_rng(7)
    one = rng.normal(size=(1000, 16))
    one /= np.linalg.norm(one, axis=1)[:, None]
    aside = rng.normal(size=one.shape)
    aside -= (aside * one).sum(1)[:, None] * one
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    points = np.concatenate([one, 0.932 * one + np.sqrt(1 - 0.932**2) * aside])
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(5000 + i, [1.0, float(i // 2)], 1) for i in range(4)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), recall=0.9).collect()
    grouped = {r["component_id"] for r in got if not r["kept"]}
    assert all((r["n_links"] > 0) == (not r["kept"] or r["vec_id"] in grouped) for r in got)
    found = {r["vec_id"]: r["n_links"] for r in got}
    assert sum(found[i] for i in range(1000)) >= 850 and sum(found.values()) % 2 == 0
    assert [found[5000 + i] for i in range(4)] == [1, 1, 1, 1]


def test_many_searches_of_a_sparse_cell_are_split(spark):
    rows = spark.range(5000).selectExpr("1 AS label", "7L AS cell", "id AS vec_id")
    dealt = embeddings._dealt(rows.where("vec_id < 5"), rows, rows.select("label", "cell"))
    groups = dealt.groupBy("part", "turn").agg({"*": "count", "held": "count_if"}).collect()
    counts = [(r["count_if(held)"], r["count(1)"]) for r in groups]
    assert max(n for _, n in counts) <= 1.5 * embeddings.BLOCK
    assert sum(held * (n - held) for held, n in counts) == 5 * 5000


def test_classifiers_learn(spark):
    # invented labelled texts: bad ones carry symbols, toxic ones the made-up word "grumblex"
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words, good, toxic = _words(rng, 60), i % 3 > 0, i % 4 == 0
        words = words if good else [w + "&&%" for w in words]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), "grumblex")
        rows.append((i, " ".join(words)))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    quality = train_quality(docs, marks)
    for scored, column in ((score_quality(docs, quality), 1), (score_toxicity(docs, train_toxicity(docs, marks)), 2)):
        scores = {r["doc_id"]: r["score"] for r in scored.collect()}
        held = [r for r in labels if zlib.crc32(str(r[0]).encode()) % 3 == 1]
        assert sum((scores[r[0]] >= 0.5) == bool(r[column]) for r in held) >= 0.95 * len(held)
        assert len(scores) == 602 and scores[1000] == scores[1001]
    assert keep_good(docs, quality, 0.0).count() == 602


def test_toxic_words_late_in_a_text_are_learnt(spark):
    # invented texts: the made-up word "grumblex" marks toxic ones, only after some 9,000 characters
    rng = random.Random(6)
    rows = []
    for i in range(120):
        words = _words(rng, 1800)
        for at in (1700, 1740, 1780) if i % 2 else ():
            words[at] = "grumblex"
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, train_toxicity(docs, docs.select("doc_id", "toxic"))).collect()}
    held = [i for i in range(120) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in held) >= 0.95 * len(held)


def test_empty_tables(spark, none, tmp_path):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    write_token_files(none, str(tmp_path / "none"), read_tokenizer())
    results = [
        near_duplicates(none),
        remove_repeated_passages(none),
        pack_pieces(token_pieces(none, read_tokenizer())),
        read_token_files(spark, str(tmp_path / "none")),
        compare_with_edits(none),
        mixing.mixed_documents(none),
        near_duplicate_vectors(vectors),
        score_quality(none, train_quality(none, marks)),
        score_toxicity(none, train_toxicity(none, marks)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
