"""Near-duplicate paragraphs across documents: MinHash bands, exact checks, components.

A paragraph is a line of a text, or several that one was wrapped into.  Equal paragraphs are one; different ones are
compared when they agree in a band of their MinHash signature, linked when
their five-word shingles have a Jaccard similarity of at least the threshold,
and grouped by the connected components of those links.  Passages that
documents share inside longer lines are found by their runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from staylens.llm.components import connected_components, spanning_links
from staylens.llm.runs import shared_runs
from staylens.llm.simhash import parted_cells
from staylens.llm.work import column, id_and_text, numbered, written

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Shorter paragraphs stay where they are when repeats are cut: headings, notices and other common lines.
LEAST_CUT_WORDS = 20
#: Characters in the longest line of wrapped text, at least and at most.
WRAP_WIDTHS = 60, 120
#: The chance that a pair exactly at the threshold shares a band, at least.
RECALL = 0.995
#: Members of one band value that a task compares at once, and rows a task is meant to get.
CELL_PART, TASK_ROWS = 1024, 10_000

_PARAGRAPH = "row long, doc_id long, paragraph int, last int, start long, end long, words int, key binary, bands array<long>"


def tuned_bands(similarity: float, recall: float, values: int = 4) -> int:
    """Bands of ``values`` MinHash values needed to catch pairs at ``similarity`` with ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**values)))


def shingles(words: list[bytes]) -> np.ndarray:
    """Distinct hashes of the five-word runs; a shorter list is one run."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    return np.unique(runs ^ (runs >> np.uint64(29)))


@lru_cache(maxsize=4)
def _factors(count: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 63, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature_bands(runs: np.ndarray, bands: int, values: int = 4) -> np.ndarray:
    """One hash per band of the MinHash signature of a shingle set."""
    least = ((runs * _factors(bands * values)) >> np.uint64(16)).min(axis=1).reshape(bands, values)
    mixed = np.arange(bands, dtype=np.uint64)
    for i in range(values):
        mixed = (mixed ^ least[:, i]) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def _wrapped(lines: list[str]) -> list[bool]:
    """Whether each of some short lines in a row goes on in the next one.

    It does where the next word had no room, unless such lines mostly end
    sentences: then they are lines of their own that happen to be equally long.
    """
    width = max(map(len, lines))
    full = [len(a) + 1 + len(b.split(None, 1)[0]) > width for a, b in zip(lines, lines[1:], strict=False)]
    ended = sum(f and line.rstrip()[-1] in ".!?:;" for f, line in zip(full, lines, strict=False))
    return [f and width >= WRAP_WIDTHS[0] and 2 * ended < sum(full) for f in full] + [False]


def text_paragraphs(text: str, least: int) -> Iterator[tuple[int, int, int, int, list[bytes]]]:
    """First and last line, start, end and words of each paragraph of at least ``least`` words."""
    lines = text.split("\n")
    short = [len(line) <= WRAP_WIDTHS[1] and not line.isspace() and line != "" for line in lines]
    goes_on: list[bool] = []
    while len(goes_on) < len(lines):
        i = j = len(goes_on)
        while j < len(lines) and short[j]:
            j += 1
        goes_on += _wrapped(lines[i:j]) if j > i else [False]
    first = start = end = 0
    for i, line in enumerate(lines):
        end += len(line)
        if not goes_on[i]:
            words = text[start:end].encode().lower().split() if end - start >= 2 * least - 1 else []
            if len(words) >= least:
                yield first, i, start, end, words
            first, start = i + 1, end + 1
        end += 1


def _signatures(batches: Iterator[pa.RecordBatch], bands: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [
            (row, doc_id, first, last, start, end, len(words), xxh3_128_digest(b" ".join(words)),
             signature_bands(shingles(words), bands))
            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True)
            for first, last, start, end, words in text_paragraphs(text or "", least)
        ]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
        columns = list(zip(*out, strict=True)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
            names=["row", "doc_id", "paragraph", "last", "start", "end", "words", "key", "bands"],
        )


def _texts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[bytes, bytes] = {}
        for text in batch.column("text").to_pylist():
            for *_, words in text_paragraphs(text or "", least):
                joined = b" ".join(words)
                seen[xxh3_128_digest(joined)] = joined
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.binary())],
            names=["key", "words"],
        )


def _link(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    links: list[tuple[bytes, bytes]] = []
    for _, cell in group.groupby("cell"):
        keys = cell["key"].tolist()
        runs = [shingles(bytes(w).split()) for w in cell["words"]]

        def near(i: int, others: np.ndarray, runs: list[np.ndarray] = runs) -> np.ndarray:
            own, sizes = runs[i], np.array([len(runs[j]) for j in others])
            rest = np.concatenate([runs[j] for j in others])
            same = own[np.minimum(np.searchsorted(own, rest), len(own) - 1)] == rest
            shared = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)
            return shared >= similarity * (len(own) + sizes - shared) - 1e-9

        links += [(keys[i], keys[j]) for i, j in spanning_links(len(keys), near)]
    return pd.DataFrame(links, columns=["a", "b"])


def _candidates(distinct: DataFrame) -> DataFrame:
    """(cell, key) for the band values that different paragraphs share.

    Bands that hold the same paragraphs as another are compared once.
    """
    members = distinct.select("key", F.explode("bands").alias("cell"))
    mark = F.sum(F.xxhash64("key").cast("decimal(38,0)"))
    shared = (
        members.groupBy("cell").agg(F.count("*").alias("n"), mark.alias("mark")).where("n > 1")
        .groupBy("n", "mark").agg(F.min("cell").alias("cell"))
    )
    return written(members.join(shared.select("cell"), "cell"), "bands")


def repeated_paragraphs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    least_words: int = SHINGLE_WORDS,
    row_col: str | None = None,
) -> DataFrame:
    """One row for each occurrence of a paragraph that occurs more than once, alike or equal.

    Returns row, doc_id, paragraph and last (numbers of its first and last line),
    start and end (characters in the text), words, keep (doc_id, row and paragraph of the occurrence that
    stays, the first by doc_id) and kept.  Words are compared with A-Z in lower
    case, whatever the white space.  Paragraphs of fewer than ``least_words``
    have no rows.
    """
    rows = id_and_text(docs, id_col, text_col, row_col)
    bands = tuned_bands(similarity, RECALL)
    found = written(rows.mapInArrow(partial(_signatures, bands=bands, least=least_words), _PARAGRAPH), "paragraphs")
    candidates = _candidates(found.groupBy("key").agg(F.first("bands").alias("bands")))
    texts = (
        rows.select("text").mapInArrow(partial(_texts, least=least_words), "key binary, words binary")
        .join(candidates.select("key").distinct(), "key", "left_semi")
        .groupBy("key").agg(F.first("words").alias("words"))
    )
    tasks = max(1, -(-candidates.count() // TASK_ROWS))
    links = (
        parted_cells(candidates, "key", CELL_PART)
        .join(texts, "key")
        .groupBy(F.pmod(F.xxhash64("cell"), F.lit(tasks)).alias("task"))
        .applyInPandas(partial(_link, similarity=similarity), "a binary, b binary")
    )
    groups = connected_components(links)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "paragraph")
    by_key = found.groupBy("key").agg(F.min(order).alias("least"), F.count("*").alias("n"))
    labelled = by_key.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    repeated = (
        labelled.groupBy("component").agg(F.min("least").alias("keep"), F.sum("n").alias("n")).where("n > 1")
    )
    kept_by_key = labelled.join(repeated.select("component", "keep"), "component").select("key", "keep")
    own = (F.col("row") == F.col("keep.row")) & (F.col("paragraph") == F.col("keep.paragraph"))
    return found.join(kept_by_key, "key").select(
        "row", "doc_id", "paragraph", "last", "start", "end", "words", "keep", own.alias("kept")
    )


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = SHINGLE_WORDS,
    row_col: str | None = None,
) -> DataFrame:
    """:func:`repeated_paragraphs`, and the passages that documents share within longer lines.

    A passage of 50 or more words that stands in several documents is always
    found, whatever surrounds it and wherever its lines break, and reported from
    its first word to its last; shorter ones of at least 32 words may be.  Both kinds have the same columns; a shared
    passage has the number of its first line, and stays in the first document
    by doc_id.  Null, empty and short texts have no rows; very long ones are
    compared whole.  An empty table gives an empty result.
    """
    rows = id_and_text(docs, id_col, text_col, row_col)
    found = repeated_paragraphs(docs, id_col, text_col, least_words=least_words, row_col=row_col)
    lines = written(found, "repeated-lines")
    out = lines.where(~F.col("kept")).select("row", F.explode(F.sequence("paragraph", "last")).alias("paragraph"))
    return lines.drop("last").unionByName(shared_runs(rows, out))


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without its spans of characters; lines that only they filled go too."""

    def left(text: str, cuts: list[dict[str, int]]) -> str:
        lines, start = [], 0
        gone = np.zeros(len(text), bool)
        for cut in cuts:
            gone[cut["start"] : cut["end"]] = True
        for line in text.split("\n"):
            out = gone[start : start + len(line)]
            if out.any():
                edges = np.flatnonzero(np.diff(out, prepend=True, append=True))
                rest = "".join(line[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                lines += [rest] if rest.strip() else []
            else:
                lines.append(line)
            start += len(line) + 1
        return "\n".join(lines)

    return pd.Series([None if t is None else left(t, c) for t, c in zip(texts, spans, strict=True)], dtype=object)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that an earlier document, or line, holds already.

    Paragraphs of fewer than ``LEAST_CUT_WORDS`` stay, unless they are part of a
    longer shared passage.  Only the text changes, and ``n_chars`` where there is such a column.  A
    document of which nothing but white space is left goes.
    """
    rows, row = numbered(docs)
    repeats = repeated_passages(rows, id_col, text_col, LEAST_CUT_WORDS, row).where(~F.col("kept"))
    cuts = repeats.groupBy(F.col("row").alias("cut_row")).agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    text, whole = column(rows, text_col), F.col("cuts").isNull()
    joined = rows.join(cuts, column(rows, row) == F.col("cut_row"), "left")
    left = F.when(whole, text).otherwise(F.col("left_text"))
    new = {text_col: left.alias(text_col)}
    if "n_chars" in docs.columns:
        new["n_chars"] = (
            F.when(whole, column(rows, "n_chars"))
            .otherwise(F.char_length(left)).cast(docs.schema["n_chars"].dataType).alias("n_chars")
        )
    # Marked as not deterministic, so that the filter below doesn't have every text cut twice.
    cut = _cut.asNondeterministic()
    return (
        joined.withColumn("left_text", cut(F.when(~whole, text), "cuts"))
        .where(whole | (F.trim(F.translate(left, "\n\r\t", "   ")) != ""))
        .select(*(new.get(c, column(rows, c)) for c in docs.columns))
    )
