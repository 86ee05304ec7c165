"""Hard negatives against sorting all scores. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm import hard_negatives as mining
from lakemart.llm.hard_negatives import best_in_ranges, hard_negatives

SCHEMA = "vec_id long, label string, embedding array<float>, anchor string, score int"


def _expected(rows: list[tuple]) -> set[tuple]:
    found = set()
    for anchor, label, vector, *_ in rows:
        if anchor % 10:
            continue
        def score(r):
            return sum(int(a) * int(b) for a, b in zip(np.floor(256 * np.array(vector)), np.floor(256 * np.array(r[2]))))
        ranked = sorted(((-score(r), r[0], r[1]) for r in rows if len(r[2]) == len(vector) and r[0] != anchor))
        for p, positive, own in [r for r in ranked if r[2] == label][:5]:
            far = [r for r in ranked if r[2] != label and -30 * p <= -100 * r[0] <= -90 * p][:10]
            found |= {(anchor, positive, i + 1, negative, -p, -n) for i, (n, negative, _) in enumerate(far)}
    return found


@pytest.mark.parametrize("scale", [1, 40_000])
def test_negatives_match_sorting_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "LEAST_BLOCK", 40)
    monkeypatch.setattr(mining, "BLOCK_BYTES", 2_000)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 9))
    vectors = (centres[rng.integers(0, 6, 300)] + 0.4 * rng.normal(size=(300, 9))) * scale
    vectors[50:90] = vectors[50]  # equal scores
    vectors[5] = 0
    rows = [(i, "abc"[i % 3], v.astype(np.float32).tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, "abc"[i % 3], v[:3].astype(np.float32).tolist(), "x", 1) for i, v in enumerate(vectors[:30])]
    odd = [(2000, None, rows[0][2], "", 0), (2010, "a", None, "", 0), (2020, "a", [1.0, None, 2.0], "", 0), (2030, "a", [], "", 0)]
    odd += [(2040, "a", [float("nan")] * 9, "", 0), (2050, "a", [float("inf")] * 9, "", 0), (None, "a", rows[0][2], "", 0)]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    want = _expected(rows)
    assert len(want) > 500 and {tuple(r) for r in got.collect()} == want


def test_bounds_hold_and_leave_out_rows():
    rng = np.random.default_rng(6)
    near, far = rng.integers(90, 110, (50, 32)), rng.integers(-110, -90, (2_000, 32))
    rows, anchors = np.concatenate([near, far]), near[:4]
    scored = []
    ranges = np.broadcast_to([-mining.ANY_SCORE, mining.ANY_SCORE], (4, 1, 2))
    for anchor, _, row, score in best_in_ranges(anchors, rows, np.ones((4, len(rows)), bool), ranges, 3):
        scored += zip(anchor.tolist(), row.tolist(), score.tolist())
    exact = anchors @ rows.T
    for a in range(4):
        best = np.sort(exact[a])[-3]
        assert sorted(s for s in scored if s[0] == a) == [(a, j, exact[a, j]) for j in np.flatnonzero(exact[a] >= best)]


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
