"""SimHash near-duplicate groups by a range join over segment bit counts.

A 64-bit fingerprint is embedded as the bit counts of its 32 two-bit segments.
The Manhattan distance of two embeddings is at most the number of differing
bits.  The segments are dealt into blocks; fingerprints within distance d
differ in at most d blocks, so they share a cell of the grid that some choice
of the other blocks spans.  Cells are compared inside tasks: first by
Manhattan distance, then by the exact number of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staylens.llm.components import connected_components, spanning_links
from staylens.llm.work import column, id_and_text, numbered, text_bytes, written

#: Fingerprints of one cell that a task compares at once; larger cells are split into pairs of parts.
CELL_PART = 4096
#: Rows that one comparing task is meant to get.
TASK_ROWS = 200_000
#: Blocks of segments beyond the distance; more make cells smaller and rows more.
SPARE_BLOCKS = 3

_EVEN_BITS = 0x5555555555555555


def simhash(words: list[bytes], shingle: int) -> int:
    """The 64-bit SimHash of a word list; 0 without words.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of all
    runs of ``shingle`` words, repeats included; shorter lists are one run.
    """
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), dtype=np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def _fingerprint(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [simhash(t.lower().split(), shingle) for t in text_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("doc_id"),
                pa.array(np.array(prints, dtype=np.uint64).view(np.int64)),
            ],
            names=["row", "doc_id", "fingerprint"],
        )


def fingerprints(rows: DataFrame, shingle: int = 3) -> DataFrame:
    """``row``, ``doc_id`` and the SimHash of each text as a signed long (written)."""
    schema = "row long, doc_id long, fingerprint long"
    return written(rows.mapInArrow(partial(_fingerprint, shingle=shingle), schema), "simhash")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(fingerprint: Column) -> Column:
    """The bit counts of the 32 two-bit segments, two bits each, in one long."""
    even, next_bit = F.lit(_EVEN_BITS), F.shiftrightunsigned(fingerprint, 1)
    both = fingerprint.bitwiseAND(next_bit).bitwiseAND(even)
    return F.shiftleft(both, 1).bitwiseOR(fingerprint.bitwiseXOR(next_bit).bitwiseAND(even))


def _cells(fingerprint: Column, distance: int) -> Column:
    """The grid cells of a fingerprint: one for each choice of blocks that must agree."""
    blocks = distance + SPARE_BLOCKS
    masks = [sum(3 << (2 * s) for s in range(32) if s % blocks == b) for b in range(blocks)]
    counts = segment_counts(fingerprint)
    return F.array(*(
        F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(_signed(sum(chosen)))))
        for k, chosen in enumerate(combinations(masks, SPARE_BLOCKS))
    ))


def _counts(prints: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1)
    return (bits[:, ::2] + bits[:, 1::2]).view(np.int8)


def _link(group: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that connect each cell's fingerprints as all its close pairs would."""
    cells = group["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    cells, prints = cells[order], group["fingerprint"].to_numpy()[order].astype(np.int64)
    bits, counts = prints.view(np.uint64), _counts(prints)
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])

    def near(i: np.ndarray | int, others: np.ndarray) -> np.ndarray:
        hit = np.abs(counts[others] - counts[i]).sum(axis=1) <= distance
        hit[hit] = np.bitwise_count(bits[others] ^ bits[i])[hit] <= distance
        return hit

    pairs = starts[sizes == 2]
    first = pairs[near(pairs, pairs + 1)]
    links = [np.stack([first, first + 1], axis=1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        own = spanning_links(int(size), lambda i, others, s=start: near(s + i, s + others))
        links.append(np.array(own, dtype=np.int64).reshape(-1, 2) + start)
    found = prints[np.concatenate(links)]
    return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})


def parted_cells(members: DataFrame, value: str, part: int) -> DataFrame:
    """Rows (cell, ``value``) with cells of over ``part`` members split into pairs of parts.

    Every two members of a cell still meet in one of the new cells, and no new
    cell holds more than about twice ``part`` members.
    """
    large = (
        members.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > part)
        .select("cell", F.ceil(F.col("n") / part).cast("long").alias("parts"))
    )
    own = F.pmod(F.xxhash64(value), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    split = (
        members.join(large, "cell")
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            value,
        )
    )
    return members.join(large, "cell", "left_anti").select("cell", value).unionAll(split)


def close_components(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``fingerprint`` and ``component`` for fingerprints that others are within ``distance`` of."""
    distinct = written(prints.select("fingerprint").distinct(), "distinct-simhash")
    members = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"), distance)).alias("cell"))
    cells = len(list(combinations(range(distance + SPARE_BLOCKS), SPARE_BLOCKS)))
    tasks = max(1, -(-distinct.count() * cells // TASK_ROWS))
    links = (
        parted_cells(members, "fingerprint", CELL_PART)
        .groupBy(F.pmod(F.xxhash64("cell"), F.lit(tasks)).alias("task"))
        .applyInPandas(partial(_link, distance=distance), "a long, b long")
    )
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    distance: int = 3,
) -> DataFrame:
    """``row``, ``doc_id``, ``fingerprint`` (long), ``keep`` and ``component_id`` per document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over links, and
    ``keep`` (doc_id, row) the one row that stands for the group.  Null and
    empty texts have fingerprint 0 and are linked like any others; null ids
    count as largest.  An empty table gives an empty result.
    """
    prints = fingerprints(id_and_text(docs, id_col, text_col), shingle)
    return grouped(prints, distance)


def grouped(prints: DataFrame, distance: int = 3) -> DataFrame:
    """:func:`near_copies` for a table that :func:`fingerprints` made."""
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    least = prints.groupBy("fingerprint").agg(F.min(order).alias("least"))
    labelled = least.join(close_components(prints, distance), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    first = labelled.groupBy("component").agg(F.min("least").alias("keep"))
    of_print = labelled.join(first, "component").select("fingerprint", "keep")
    return prints.join(of_print, "fingerprint").select(
        "row", "doc_id", "fingerprint", "keep", F.col("keep.doc_id").alias("component_id")
    )


def one_of_each_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    distance: int = 3,
) -> DataFrame:
    """The rows of ``docs``, unchanged, that stand for their near-duplicate group."""
    rows, row = numbered(docs)
    groups = grouped(fingerprints(id_and_text(rows, id_col, text_col, row), shingle), distance)
    kept = groups.where(F.col("keep.row") == F.col("row")).select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*(column(rows, c) for c in docs.columns))
