"""Hard negatives against brute force over all pairs of small tables."""

from __future__ import annotations

import numpy as np
import pytest

from snaptally.llm import hard_negatives as H

ROWS = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, every, positives=5, negatives=5):
    rows = [(i, np.floor(256 * np.array(v, float)).astype(np.int64), label) for i, v, label in rows]
    out = []
    for i, v, label in rows:
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in rows if j != i and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(n, j) for n, j, other in scored
                    if other != label and -80 * p <= -100 * n <= -100 * p][:negatives]
            out += [(i, positive, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("shape", ["round", "long and short", "common vector"])
def test_mining_matches_brute_force(spark, monkeypatch, shape):
    """Small parts and blocks, so that several rounds run."""
    for name, value in (("PART", 60), ("BLOCK", 7), ("BUCKET", 16)):
        monkeypatch.setattr(H, name, value)
    rng = np.random.default_rng(len(shape))
    vectors = rng.normal(size=(700, 6)).astype(np.float32)
    if shape == "long and short":
        vectors *= rng.exponential(size=(700, 1)).astype(np.float32) ** 3
        vectors[5:50] = 0
    if shape == "common vector":
        vectors[100:350] = vectors[3]
    rows = [(i, [float(x) for x in v], int(rng.integers(4))) for i, v in enumerate(vectors)]
    odd = [(700, None, 1), (710, [1.0] * 6, None), (720, [float("nan")] * 6, 1), (730, [None] * 6, 2),
           (740, [float("inf")] * 6, 1), (None, [1.0] * 6, 1)]
    short = [(800 + i, [1.0 + i], i % 2) for i in range(30)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd + short + rows[:40]], ROWS)
    got = sorted(map(tuple, H.mine(frame, "id % 10 = 0").collect()))
    assert got == brute_force(rows + short, 10) and got


def test_tables_without_results(spark):
    assert H.mine(spark.createDataFrame([], ROWS), "id % 10 = 0").collect() == []
    alone = spark.createDataFrame([(10, [1.0], 1, ""), (11, [1.0], 2, "")], ROWS)
    assert H.mine(alone, "id % 10 = 0").collect() == []


def test_candidates_reach_every_score():
    """No vector that reaches the wanted score is left out."""
    rng = np.random.default_rng(0)
    vectors = rng.integers(-300, 300, (400, 8))
    bucket = H.Bucket(vectors, np.sqrt((vectors.astype(float) ** 2).sum(1)))
    for anchor in rng.integers(-300, 300, (50, 8)):
        scores = vectors @ anchor
        for least in np.quantile(scores, [0, 0.3, 0.6, 0.99, 1]).astype(int):
            found = bucket.candidates(anchor, float(np.sqrt((anchor**2).sum())),
                                      np.argsort(-np.abs(anchor))[:H.FOCUS], least)
            assert set(np.flatnonzero(scores >= least)) <= set(found)
