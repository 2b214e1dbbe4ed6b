"""Hard negatives against scores of all pairs, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from staylens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block int"


def _direct(rows, every):
    """Anchors, positives and negatives from every pair's score."""
    known = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[vec_id] = min(known.get(vec_id, row), row)
    out = []
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        score = lambda i, v=vector: sum(a * b for a, b in zip(v, known[i][1]))
        best = sorted((i for i in known if i != anchor), key=lambda i: (-score(i), i))
        for positive in [i for i in best if known[i][0] == label][:5]:
            p = score(positive)
            others = [i for i in best if known[i][0] != label and 30 * p <= 100 * score(i) <= 90 * p][:10]
            out += [(anchor, positive, rank, i, p, score(i)) for rank, i in enumerate(others, 1)]
    return sorted(out)


def _found(spark, rows, every):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.hard_negatives(table, anchor_every=every).collect()))


@pytest.mark.parametrize("together", [3, 128])
def test_against_all_pairs(spark, monkeypatch, together):
    rng = np.random.default_rng(together)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.7).tolist(), int(i % 4)) for i in range(300)]
    rows += [(i, rows[0][1], int(i % 4)) for i in range(300, 360)]
    rows += [(400, [1.0], 1), (401, [], 1), (402, [float("nan")] * 12, 1), (403, None, 1), (404, [None] * 12, 2),
             (405, [1.0] * 12, None), (None, [1.0] * 12, 1), (7, rows[7][1], 3), (8, rows[9][1], 0), (410, [float("inf")] * 12, 0)]
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 15)
    monkeypatch.setattr(hard_negatives, "TOGETHER", together)
    assert _found(spark, rows, 10) == _direct(rows, 10)


def test_empty_table(spark):
    assert _found(spark, [], 10) == []


def test_reading_stops_early():
    vectors = np.zeros((5000, 2))
    vectors[:, 0] = np.arange(5000)
    met = []
    products = hard_negatives.inner_products
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hard_negatives, "inner_products", lambda a, b: met.append(len(b)) or products(a, b))
        best = hard_negatives.best_in_windows(
            vectors, np.array([[1.0, 0.0]]), np.ones((1, 5000), bool), np.array([[0]]), np.array([[10_000]]), 5
        )
    assert best[:, 2].tolist() == [4999, 4998, 4997, 4996, 4995]
    assert sum(met) < 200


def test_scores_past_exact_doubles():
    a, b = np.array([[3.0 * 2**30, 1.0]]), np.array([[2.0**30, 1.0], [2.0**62, 0.0], [-(2.0**62), 0.0]])
    limits = np.iinfo(np.int64)
    assert hard_negatives.inner_products(a, b).tolist() == [[3 * 2**60 + 1, limits.max, limits.min]]


def test_tables_are_sent_to_few_tasks():
    blocks, parts = hard_negatives.blocks_and_parts(5_000_000, 50_000, cores=12)
    assert parts <= 4 and blocks <= 12  # copies of every vector, and results for every anchor
    assert hard_negatives.blocks_and_parts(0, 0, cores=12) == (1, 1)
