"""Lines that earlier documents hold, against a direct count, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import repeated_lines

SCHEMA = "doc_id long, text string, keep string, line int, high long"


def _direct(rows):
    """Kept text, lines and dropped lines of each row, by a plain search for the first holder."""
    lower = {i: i + 32 for i in range(65, 91)}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    first: dict[str, tuple] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), order(doc_id)), order(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if len(key(line)) < 10 or first[key(line)] == order(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out, key=str)


def _found(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)
    kept = F.coalesce(repeated_lines.kept_text("text", "keep"), F.lit(""))
    out = repeated_lines.keep_bitmaps(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept"))
    return sorted(map(tuple, out.collect()), key=str)


def test_odd_rows(spark):
    rows = [
        (5, "A common line\nown line of five\n a COMMON line\t\nshort"), (2, "short\na common line\na common line"),
        (None, "a common line\nlast"), (None, "only without id\nonly without id"), (7, None), (8, ""), (9, "\n\n"),
        (3, "ÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ"), (4, "ÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ\nééééé ééééé"), (6, "x" * 100_000 + "\nown line of five"),
        (10, "same id, same line"), (10, "same id, same line"), (10, "same id, same line\nmore"), (11, "same id, same line"),
    ]
    assert _found(spark, rows) == _direct(rows)
    assert _found(spark, []) == []


@pytest.mark.parametrize("ranges", ["1", "40"])
def test_common_lines_over_many_ranges(spark, ranges):
    rng = np.random.default_rng(int(ranges))
    line = lambda: "the line of everyone" if rng.random() < 0.4 else f"one of the other lines {rng.integers(0, 40)}"
    rows = [(int(i), "\n".join(line() for _ in range(rng.integers(1, 12)))) for i in rng.permutation(400)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        assert _found(spark, rows) == _direct(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
