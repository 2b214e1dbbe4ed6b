"""Runs of repeated words against a direct search, odd rows included."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import repetitions


def _search(words):
    """Every run, found by comparing words one period apart."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


_unit = st.lists(st.integers(0, 3), min_size=1, max_size=6)
_text = st.lists(st.tuples(_unit, st.integers(1, 9)), max_size=8).map(lambda parts: [w for unit, n in parts for w in unit * n])


@settings(max_examples=300, deadline=None)
@given(st.lists(_text, max_size=5))
def test_runs_of_several_texts(texts):
    found = repetitions.runs([np.array(t, dtype=np.int64) for t in texts])
    assert [[tuple(r) for r in own.tolist()] for own in found] == [_search(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(_text.filter(lambda t: len(t) > 1), st.data())
def test_common_extensions(words, data):
    a, b = data.draw(st.lists(st.integers(0, len(words) - 1), min_size=2, max_size=2, unique=True))
    want = 0
    while max(a, b) + want < len(words) and words[a + want] == words[b + want]:
        want += 1
    back = 0
    while back < min(a, b) and words[a - back - 1] == words[b - back - 1]:
        back += 1
    levels = repetitions.grammar(np.array(words))
    ask = lambda levels, x, y: int(repetitions.common_extension(levels, np.array([x]), np.array([y]))[0])
    assert ask(levels, a, b) == want
    assert ask(repetitions.mirrored(levels), len(words) - a, len(words) - b) == back


def test_odd_rows(spark):
    long = "x y " * 30_000
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n ", None), (4, "no no no no no no end", "c"), (4, "no no no no no no end", "c"),
            (None, "É é É é É é É é", "d"), (5, long, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repetitions.repeated_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 7, [(0, 6, 1)], "no end"), (4, 7, [(0, 6, 1)], "no end"),
        (None, 8, [(0, 8, 2)], "É é"), (5, 60_000, [(0, 60_000, 2)], "x y"),
    ], key=str)
    assert repetitions.repeated_runs(docs.limit(0)).collect() == []
