"""Runs of words that several documents share, wherever in a line they begin.

Every run of ``RUN_WORDS`` words has a hash, and of each ``CHOSEN_FROM`` runs
that begin one after another the one with the least hash is chosen.  The choice
depends on the words alone, so two documents that share at least ``RUN_WORDS +
CHOSEN_FROM - 1`` words in a row choose a run in common there.  What they share
beyond the first and last such run is fewer than ``CHOSEN_FROM`` words at each
end, which are then compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from staylens.llm.work import slices, text_bytes, written

#: Shared passages of at least 32 + 19 - 1 = 50 words are always found.
RUN_WORDS, CHOSEN_FROM = 32, 19

_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BYTE_STEP, _BYTE_BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_STEP, _CHECK_STEP = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)
#: Words hashed at once, which bounds the memory that a very long text takes.
_BLOCK = 1 << 14
#: Bytes of short texts that are hashed together.
_TEXT_BYTES = 1 << 18

_WORD = re.compile("[^\\t-\\r ]+")
_NEAR = "row long, place int, after boolean, near array<struct<word: long, place: int, breaks: int>>"
_HITS = "row long, doc_id long, run long, check int, paragraph int, last int, at int, start int, end int"


@lru_cache(maxsize=64)
def _powers(step: int, size: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, step, np.uint64))])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _WORD_STEP
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and hash of each word; A-Z count as lower case."""
    edges = np.flatnonzero(np.diff(_SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = [np.zeros(0, np.uint64)]
    for i in range(0, len(starts), _BLOCK):
        first, after = starts[i : i + _BLOCK], ends[i : i + _BLOCK]
        size = 1 << int(after[-1] - first[0]).bit_length()
        sums = np.zeros(after[-1] - first[0] + 1, np.uint64)
        values = _BYTE_VALUES[data[first[0] : after[-1]]]
        np.cumsum(values * _powers(int(_BYTE_STEP), size)[: len(values)], out=sums[1:])
        begin = first - first[0]
        hashes.append(_mixed((sums[after - first[0]] - sums[begin]) * _powers(int(_BYTE_BACK), size)[begin]))
    return starts, ends, np.concatenate(hashes)


def _run_hashes(words: np.ndarray, step: np.uint64) -> np.ndarray:
    """One hash for each run of ``RUN_WORDS`` words: halves are joined until a run is whole."""
    size = 1
    while size < RUN_WORDS:
        words = _mixed(words[:-size] * step + words[size:])
        size *= 2
    return words


def _extremes(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``CHOSEN_FROM`` values in a row, by doubling."""
    size = 1
    while 2 * size <= CHOSEN_FROM:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = CHOSEN_FROM - size
    return pick(values[:-rest], values[rest:]) if rest else values


def chosen_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the first word, hash and check value of each chosen run.

    ``texts`` numbers the text that each word belongs to; no run crosses texts.
    """
    if len(words) < RUN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    hashes = _run_hashes(words, _WORD_STEP)
    hashes[texts[: len(hashes)] != texts[RUN_WORDS - 1 :]] = none
    edge = np.full(CHOSEN_FROM - 1, none)
    least = _extremes(np.concatenate([edge, hashes, edge]), np.minimum)
    at = np.flatnonzero((hashes == _extremes(least, np.maximum)) & (hashes != none))
    checks = _run_hashes(words, _CHECK_STEP)[at]
    return at, hashes[at].view(np.int64), (checks >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a batch's texts, a line feed after each, and where each text starts."""
    texts = text_bytes(batch.column("text"))
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), np.cumsum(lengths) - lengths


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 10_000, _TEXT_BYTES):
        data, texts = _joined(batch)
        starts, _, words = word_hashes(data)
        runs = chosen_runs(words, np.searchsorted(texts, starts, "right"))[1]
        yield pa.RecordBatch.from_arrays([pa.array(runs)], names=["run"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 10_000, _TEXT_BYTES):
        data, texts = _joined(batch)
        starts, ends, words = word_hashes(data)
        text = np.searchsorted(texts, starts, "right") - 1
        at, runs, checks = chosen_runs(words, text)
        own, start, end = text[at], starts[at], ends[at + RUN_WORDS - 1] if len(at) else at
        lines, inner = np.flatnonzero(data == 10), np.flatnonzero((data & 0xC0) == 0x80)
        line = lambda places: np.searchsorted(lines, places) - np.searchsorted(lines, texts[own])
        char = lambda places: places - texts[own] - np.searchsorted(inner, places) + np.searchsorted(inner, texts[own])
        numbers = (line(start), line(end), at - np.searchsorted(text, own), char(start), char(end))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(own)), batch.column("doc_id").take(pa.array(own))]
            + [pa.array(runs), pa.array(checks)] + [pa.array(n.astype(np.int32)) for n in numbers],
            names=[field.split()[0] for field in _HITS.split(", ")],
        )


def words_near(text: str, place: int, after: bool) -> list[dict[str, int]]:
    """The ``CHOSEN_FROM - 1`` words before or after a place, the nearest first.

    Each has its hash (A-Z count as lower case), its far edge in the text and
    the line breaks between that edge and the place.
    """
    size, most = 256, CHOSEN_FROM - 1
    while True:
        base = place if after else max(0, place - size)
        piece = text[base : place + size if after else place]
        words = list(_WORD.finditer(piece))
        # A word at the far end of the piece may be cut, so one more than needed must be there.
        if len(words) > most or size >= len(text):
            break
        size *= 4
    return [
        {
            "word": int.from_bytes(xxh3_64_digest(w[0].encode().lower()), "little", signed=True),
            "place": base + (w.end() if after else w.start()),
            "breaks": 0 if after else piece.count("\n", w.start()),
        }
        for w in (words if after else words[::-1])[:most]
    ]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("word", pa.int64()), ("place", pa.int32()), ("breaks", pa.int32())]))
    for batch in slices(batches, "text", 1000, _TEXT_BYTES):
        out = [
            (row, edge["place"], edge["after"], words_near(text, edge["place"], edge["after"]))
            for row, text, edges in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "edges")), strict=True)
            for edge in edges
        ]
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, [pa.int64(), pa.int32(), pa.bool_(), kind], strict=True)],
            names=["row", "place", "after", "near"],
        )


def _whole_passages(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with ``before`` and ``behind``: how far each passage goes on at its two ends.

    Both have the number of further words in common (``more``), and in the
    passage's text and the holder's the new edge and the line breaks up to it.
    """
    edge = lambda row, place, after: F.struct(F.col(row).alias("row"), F.col(place).alias("place"), F.lit(after).alias("after"))
    ends = [("row", "start", False), ("row", "end", True), ("holder", "held_start", False), ("holder", "held_end", True)]
    edges = found.select(F.explode(F.array(*(edge(*e) for e in ends))).alias("edge")).select("edge.*")
    # Written, so that a small table of edges is sent to the texts and these stay where they are.
    by_row = written(edges.groupBy("row").agg(F.collect_set(F.struct("place", "after")).alias("edges")), "passage-edges")
    near = written(rows.select("row", "text").join(by_row, "row").select("row", "text", "edges").mapInArrow(_near, _NEAR), "edge-words")

    def words(name: str, after: bool, row: str, place: str) -> DataFrame:
        return near.where(F.col("after") == after).select(F.col("row").alias(row), F.col("place").alias(place), F.col("near").alias(name))

    def grown(own: str, held: str, place: str, held_place: str) -> Column:
        same = F.zip_with(own, held, lambda a, b: F.coalesce(a["word"] == b["word"], F.lit(False)))
        more = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same)).cast("int")
        last = lambda side, name, other: F.coalesce(F.get(side, more - 1)[name], other)
        return F.struct(
            more.alias("more"),
            last(own, "place", F.col(place)).alias("place"), last(own, "breaks", F.lit(0)).alias("breaks"),
            last(held, "place", F.col(held_place)).alias("held_place"), last(held, "breaks", F.lit(0)).alias("held_breaks"),
        )

    for after, name, place in ((False, "before", "start"), (True, "behind", "end")):
        found = (
            found.join(words("own", after, "row", place), ["row", place])
            .join(words("held", after, "holder", f"held_{place}"), ["holder", f"held_{place}"])
            .withColumn(name, grown("own", "held", place, f"held_{place}"))
            .drop("own", "held")
        )
    return found


def _numbered_stretches(spans: DataFrame, *keys: str) -> DataFrame:
    """``spans`` with ``passage``, the same number for those of a text that overlap or touch."""
    place = Window.partitionBy(*keys).orderBy("start", "end")
    ended = F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("start") > F.coalesce(ended, F.lit(-1))
    return spans.withColumn("apart", apart.cast("int")).withColumn(
        "passage", F.sum("apart").over(place.rowsBetween(Window.unboundedPreceding, 0))
    )


def shared_runs(rows: DataFrame, lines_out: DataFrame) -> DataFrame:
    """One row for each passage that a document shares with an earlier one, and for the earlier one's.

    ``rows`` has row, doc_id and text.  ``lines_out`` (row, paragraph) lists
    lines that go anyway: a run inside them alone neither holds a passage for
    others nor repeats one.  A run that has words of other lines too does both;
    it always stays in the earliest place, so none of those words goes everywhere.
    Overlapping runs that the same document held first are one passage, and it
    reaches as far as the words of both documents agree.
    """
    counted = rows.select("text").mapInArrow(_hashes, "run long").groupBy("run").count()
    shared = written(counted.where("count > 1").select("run"), "shared-runs")
    out = lines_out.groupBy("row").agg(F.collect_set("paragraph").alias("out"))
    gone = F.forall(F.sequence("paragraph", "last"), lambda line: F.array_contains("out", line))
    hits = written(
        rows.mapInArrow(_places, _HITS).join(shared, "run").join(out, "row", "left")
        .where(~F.coalesce(gone, F.lit(False))).drop("out", "last"),
        "run-places",
    )
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "paragraph", "start", "end", "at")
    held = hits.groupBy("run", "check").agg(F.min(order).alias("keep"), F.min("row").alias("a"), F.max("row").alias("b"))
    # Written, so that the join below does not gather a common passage's places in the aggregate's partitions.
    holders = written(held.where("a < b").select("run", "check", "keep"), "run-holders")
    repeats = hits.join(holders, ["run", "check"]).withColumn("holder", F.col("keep.row")).where("row != holder")
    found = written(
        _numbered_stretches(repeats, "row", "holder").groupBy("row", "holder", "passage")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min("paragraph").alias("paragraph"),
            F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max("at") - F.min("at") + RUN_WORDS).alias("words"),
            F.min_by("keep", "start").alias("keep"), F.max_by("keep", "end").alias("keep_last"),
        )
        .withColumn("held_start", F.col("keep.start")).withColumn("held_end", F.col("keep_last.end")),
        "run-passages",
    )
    whole = written(_whole_passages(rows, found), "whole-passages")
    keep = lambda paragraph: F.struct("keep.none", "keep.doc_id", "keep.row", paragraph.cast("int").alias("paragraph"))
    columns = ["row", "doc_id", "paragraph", "start", "end", "words", "keep", "kept"]
    away = whole.select(
        "row", "doc_id", (F.col("paragraph") - F.col("before.breaks")).alias("paragraph"),
        F.col("before.place").cast("long").alias("start"), F.col("behind.place").cast("long").alias("end"),
        (F.col("words") + F.col("before.more") + F.col("behind.more")).alias("words"),
        keep(F.col("keep.paragraph") - F.col("before.held_breaks")).alias("keep"), F.lit(False).alias("kept"),
    )

    # What stays: the holders' runs, and the words before and behind them that any other document shares.
    run = F.struct("keep.start", "keep.end", F.col("keep.at").alias("first"), (F.col("keep.at") + RUN_WORDS).alias("after"), "keep.paragraph")
    reach = lambda keep, side, **own: F.struct(
        own.get("start", F.col(f"{keep}.start")).alias("start"), own.get("end", F.col(f"{keep}.end")).alias("end"),
        (F.col(f"{keep}.at") - (F.col(f"{side}.more") if "start" in own else 0)).alias("first"),
        (F.col(f"{keep}.at") + RUN_WORDS + (F.col(f"{side}.more") if "end" in own else 0)).alias("after"),
        (F.col(f"{keep}.paragraph") - F.col(f"{side}.held_breaks")).alias("paragraph"),
    )
    ends = F.array(
        reach("keep", "before", start=F.col("before.held_place")), reach("keep_last", "behind", end=F.col("behind.held_place"))
    )
    spans = holders.select("keep", run.alias("span")).unionByName(whole.select("keep", F.explode(ends).alias("span")))
    spans = spans.select(F.col("keep.none").alias("none"), F.col("keep.doc_id").alias("doc_id"), F.col("keep.row").alias("row"), "span.*").distinct()
    stays = (
        _numbered_stretches(spans, "row").groupBy("row", "passage")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min("none").alias("none"), F.min("paragraph").cast("int").alias("paragraph"),
            F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"),
            (F.max("after") - F.min("first")).alias("words"),
        )
        .withColumn("keep", F.struct("none", "doc_id", "row", "paragraph")).withColumn("kept", F.lit(True))
    )
    return away.select(columns).unionByName(stays.select(columns))
