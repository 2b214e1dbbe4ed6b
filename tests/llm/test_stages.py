"""What each filtering stage keeps of a small table with known survivors."""

from __future__ import annotations

from staylens.llm import exact_dedup, paragraphs, quality, simhash

SCHEMA = "doc_id long, text string, lang string"
# Made up for the tests: plain prose, and lines of capitals and marks.
PROSE = [f"The guest in room {i} asked for a quiet place near the garden and a late breakfast.\nWe found one for them." for i in range(40)]
JUNK = [f"BUY NOW!!! {i}$$$ >>> CLICK CLICK CLICK <<<\n### {i} ### WIN WIN WIN !!!" for i in range(40)]


def _ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_quality_keeps_clean_documents(spark):
    rows = [(i, text, "en") for i, text in enumerate(PROSE + JUNK)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)], "doc_id long, quality int")
    kept = quality.good_documents(docs, quality.train(docs, labels))
    assert kept.columns == docs.columns
    assert _ids(kept) == list(range(40))


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(400)]
    near = " ".join([*words[:-1], "other"])
    rows = [(3, " ".join(words), "en"), (2, near, "en"), (7, " ".join(words), None), (5, " ".join(reversed(words)), "en"), (9, None, None), (8, "", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert _ids(simhash.one_of_each_group(docs)) == [2, 5, 8]
    assert _ids(exact_dedup.without_copies(docs)) == [2, 5, 7, 9]


def test_texts_are_cut_once(spark):
    docs = spark.createDataFrame([(1, " ".join(f"x{i}" for i in range(60)), "en")], SCHEMA)
    plan = paragraphs.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
