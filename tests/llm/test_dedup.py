"""Deduplication operators on small tables, odd rows included."""

from __future__ import annotations

import textwrap

import numpy as np
import pytest

from staylens.llm import components, exact_dedup, paragraphs, runs, simhash

SCHEMA = "doc_id long, text string, row string, digest int"
#: Passages that the test makes up: forty-five distinct words, and one with two words changed.
PASSAGE = " ".join(f"w{i}" for i in range(60))
NEAR = PASSAGE.replace("w3 ", "changed ")


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def test_exact_copies(spark):
    docs = _docs(spark, [(1, "Same"), (2, "sAME"), (3, None), (4, ""), (5, "É"), (6, "é"), (None, "same"), (2, "same")])
    found = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_copies(docs).collect()}
    assert found == {(1, 2, 4), (2, 2, 4), (None, 2, 4), (3, 4, 2), (4, 4, 2), (5, 5, 1), (6, 6, 1)}
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]


def test_texts_of_a_history_are_repeats(spark):
    digests = lambda rows: exact_dedup.text_digests(_docs(spark, rows).selectExpr("doc_id as row", "doc_id", "text"))
    found = exact_dedup.copies_by_digest(digests([(7, "a"), (8, "b"), (9, "b")]), digests([(1, "a"), (2, "c")]))
    assert {(r.doc_id, r.keep_id, r.kept) for r in found.collect()} == {(7, 1, False), (8, 9, False), (9, 9, True)}


def test_the_index_decides_what_it_holds(spark):
    """The second index is altered on purpose, to show where the decisions come from."""
    digests = exact_dedup.text_digests(_docs(spark, [(1, "a"), (2, "a"), (3, "b"), (None, None)]).selectExpr("coalesce(doc_id, 9) as row", "doc_id", "text"))
    index = exact_dedup.build_index(digests, 2)
    of = lambda index: {(r.keep_id, r.group_size, r.known) for r in exact_dedup.decisions(digests, index, 2).collect()}
    assert of(index) == {(2, 2, True), (3, 1, True), (None, 1, True)}
    assert of(index.limit(0)) == {(2, 2, False), (3, 1, False), (None, 1, False)}
    assert of(exact_dedup.build_index(digests.where("row != 2"), 2)) == {(1, 1, True), (3, 1, True), (None, 1, True)}


def test_perfect_hash_is_minimal():
    digests = np.random.default_rng(3).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    levels, slots = exact_dedup.build_levels(digests)
    assert sorted(slots) == list(range(5000))
    assert (exact_dedup.find_slots(levels, digests) == slots).all()


def test_close_fingerprints_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-(1 << 62), 1 << 62, 20)
    prints = {int(b) ^ int(np.bitwise_or.reduce(1 << rng.integers(0, 62, 2))) for b in base for _ in range(12)}
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.fingerprint: r.component for r in simhash.close_components(rows).collect()}
    assert {p: found.get(p, p) for p in prints} == root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (61, 60)], "x long, y long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {60: 60, 61: 60}


def test_repeated_passages(spark):
    docs = _docs(spark, [(1, f"one\n{PASSAGE}\nend"), (2, f"two\n{NEAR.upper()}"), (3, PASSAGE), (4, "short\nshort"), (5, None), (6, "")])
    found = paragraphs.repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.paragraph, r.keep.doc_id, r.kept) for r in found} == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 1, False)}
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    assert left == {1: f"one\n{PASSAGE}\nend", 2: "two", 4: "short\nshort", 5: None, 6: ""}


def test_passages_inside_longer_lines(spark):
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = own("é", 50)
    rows = [
        (1, f"{own('a', 90)} {shared} {own('b', 70)}"),
        (2, f"{own('c', 9)}\n{own('d', 99)} {shared.replace('é7 ', 'é7  ')} {own('e', 80)}"),
        (3, f"{own('f', 60)}\n{shared.replace(' é25 ', chr(10) + 'é25 ')}\n{own('g', 60)}"),
        (None, own("h", 200)), (5, "ha " * 500), (6, None),
    ]
    found = paragraphs.repeated_passages(_docs(spark, rows)).collect()
    assert {(r.doc_id, r.paragraph, r.keep.doc_id, r.kept) for r in found} == {(1, 0, 1, True), (2, 1, 1, False), (3, 1, 1, False)}
    assert all(r.words == 50 for r in found)
    texts = dict(rows)
    for r in found:
        assert " ".join(texts[r.doc_id][r.start : r.end].split()) == shared
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(_docs(spark, rows)).collect()}
    assert {i: left[i] for i in (1, None, 5, 6)} == {i: texts[i] for i in (1, None, 5, 6)}
    for r in found:
        if not r.kept:
            assert left[r.doc_id].split() == (texts[r.doc_id][: r.start] + texts[r.doc_id][r.end :]).split()


def test_short_lines_beside_repeated_ones(spark):
    short = "\n".join(f"a{i} b{i} c{i} d{i}" for i in range(7))
    docs = _docs(spark, [(i, f"own{i}\n{PASSAGE}\n{short}") for i in range(3)])
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    assert left[0] == f"own0\n{PASSAGE}\n{short}"
    assert [left[i] for i in (1, 2)] == ["own1", "own2"]


def test_passages_reach_as_far_as_the_words_agree(spark):
    """Two documents share different stretches of the first one's text, across its lines."""
    rng = np.random.default_rng(8)
    own = lambda name, n: [f"{name}{i}" for i in range(n)]
    text = own("t", 400)
    rows = [(1, " ".join(text))]
    for i in range(2, 12):
        start, size = int(rng.integers(0, 300)), int(rng.integers(50, 100))
        rows.append((i, " ".join(own(f"a{i}-", 120)) + "\n" + " ".join(text[start : start + size]).upper() + " " + " ".join(own(f"b{i}-", 110))))
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(_docs(spark, rows)).collect()}
    assert left[1] == rows[0][1]
    assert all(left[i].split() == own(f"a{i}-", 120) + own(f"b{i}-", 110) for i in range(2, 12))
    found = [r for r in paragraphs.repeated_passages(_docs(spark, rows)).collect() if r.kept]
    shared = {w for _, t in rows[1:] for w in t.lower().split() if w[0] == "t"}
    assert {w for r in found for w in rows[0][1][r.start : r.end].split()} == shared
    assert sum(r.words for r in found) == len(shared)


def test_short_and_wrapped_paragraphs(spark):
    line = " ".join(f"k{i}" for i in range(30))
    wrapped = [textwrap.fill(PASSAGE, width) for width in (70, 90)]
    docs = _docs(spark, [(1, line), (2, line.replace("k0", "other")), (3, f"own\n\n{wrapped[0]}"), (4, wrapped[1]), (5, "one two three four five"), (6, "one two three  four five")])
    found = paragraphs.repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.paragraph, r.words, r.keep.doc_id) for r in found} == {
        (1, 0, 30, 1), (2, 0, 30, 1), (3, 2, 60, 3), (4, 0, 60, 3), (5, 0, 5, 5), (6, 0, 5, 5)
    }
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    assert left == {r.doc_id: r.text for r in docs.collect() if r.doc_id not in (2, 4)}


@pytest.mark.parametrize("words", [50, 57, 140])
def test_runs_chosen_in_shared_words(words):
    rng = np.random.default_rng(words)
    for _ in range(50):
        shared = rng.integers(1, 1 << 63, words, dtype=np.uint64)
        texts = [np.concatenate([rng.integers(1, 1 << 63, rng.integers(0, 99), dtype=np.uint64), shared,
                                 rng.integers(1, 1 << 63, rng.integers(0, 99), dtype=np.uint64)]) for _ in range(2)]
        chosen = [set(runs.chosen_runs(t, np.zeros(len(t)))[1].tolist()) for t in texts]
        assert chosen[0] & chosen[1]


@pytest.mark.parametrize("operator", [exact_dedup.exact_copies, simhash.near_copies, paragraphs.repeated_passages, paragraphs.without_repeats])
def test_empty_tables(spark, operator):
    assert operator(_docs(spark, [])).count() == 0
