"""The language model against a direct reading of its formulas."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from staylens.llm import katz

TRAINING = ["the cat sat on the mat", "The cat ran", "", "a dog sat on a mat the end", "the cat sat", None]


def _rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _probabilities(model):
    """p(w | c) over the whole vocabulary and the unknown word, for every context."""
    stats, rows = katz.statistics(model), model.orderBy("bucket").collect()
    words = np.concatenate([katz.unpacked_hashes(r.words) for r in rows])
    totals = np.concatenate([katz.unpacked(r.totals, "<i8") for r in rows])
    p = np.r_[katz.discounted(totals, stats["singles"]) * stats["unit"], stats["unknown"]]
    weights = katz.context_weights(model, stats, 8).orderBy("bucket", "source").collect()
    alpha = 10 ** np.concatenate([katz.unpacked(r.weights, "<f8") for r in weights if r.source is None])
    table, at = alpha[:, None] * p, 0
    for r in rows:
        sizes = katz.unpacked(r.sizes, "<u4")
        own = np.repeat(np.arange(at, at + len(sizes)), sizes)
        contexts, uses = np.searchsorted(words, katz.unpacked_hashes(r.contexts)), katz.unpacked(r.uses, "<u4")
        ratios = [katz.unpacked(w.weights, "<f8") for w in weights if w.bucket == r.bucket and w.source is not None]
        factor = 10 ** np.concatenate(ratios) * alpha[contexts]
        counts = katz.discounted(katz.unpacked(r.counts, "<i8"), stats["pairs"])
        table[contexts[uses], own] = counts * factor[uses]
        at += len(sizes)
    return words, p, table


def test_probabilities_sum_to_one(spark):
    _, p, table = _probabilities(katz.train(_rows(spark, TRAINING * 3)))
    assert p.sum() == pytest.approx(1)
    assert table.sum(axis=1) == pytest.approx(1)


def test_scores_are_sums_of_the_probabilities(spark):
    model = katz.train(_rows(spark, TRAINING * 3))
    words, p, table = _probabilities(model)
    texts = ["the cat sat", "mat dog the unseen", "", "end ran a cat"]
    for r in katz.scored(_rows(spark, texts), model).collect():
        tokens, expected = katz.token_hashes(texts[r.doc_id].encode()), 0
        for before, own in zip(np.r_[tokens[-1], tokens[:-1]], tokens, strict=True):
            column = np.flatnonzero(words == own)[0] if own in words else -1
            expected += math.log10(table[np.flatnonzero(words == before)[0], column] if before in words else p[column])
        assert r.score == pytest.approx(expected)


def test_no_two_words_share_their_counts_as_contexts(spark):
    words = {}
    for i in range(5000):
        place = int(katz.token_hashes(b"w%d" % i)[0] >> np.uint64(48))
        if place in words:
            first, second = words[place], f"w{i}"
            break
        words[place] = f"w{i}"
    model = katz.train(_rows(spark, [f"{first} north", f"{second} south"] * 9))
    right, wrong = katz.scored(_rows(spark, [f"{first} north", f"{first} south"]), model).orderBy("doc_id").collect()
    assert right.score > wrong.score + 0.5


def test_counts_and_base_score(spark):
    texts = ["the cat", "THE  unseen\tmat", None, "", "word " * 5000]
    counts = Counter(w for t in TRAINING for w in [*(t or "").lower().split(), " "])
    n, types = counts.total(), len(counts)
    found = {r.doc_id: r for r in katz.scored(_rows(spark, texts), katz.train(_rows(spark, TRAINING))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), " "]
        assert found[i].n_tokens == len(tokens)
        assert found[i].n_known == sum(t in counts for t in tokens)
        assert found[i].train_tokens == n
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + types + 1)) for t in tokens))
        assert found[i].score < 0


def test_seen_text_is_likelier_than_its_reverse(spark):
    model = katz.train(_rows(spark, TRAINING * 5))
    first, second = katz.scored(_rows(spark, ["the cat sat on the mat", "mat the on sat cat the"]), model).orderBy("doc_id").collect()
    assert first.score > second.score


def test_empty_tables_repeated_and_missing_ids(spark):
    none = _rows(spark, [])
    assert katz.scored(none, katz.train(none)).count() == 0
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    found = katz.scored(rows, katz.train(none)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.score) for r in found) == [(0, 2, 0.0), (1, 3, 0.0), (1, 3, 0.0)]
