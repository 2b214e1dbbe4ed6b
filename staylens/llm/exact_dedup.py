"""Exact deduplication through a minimal perfect hash of the texts already known.

The index holds one row per shard: the bit levels of a minimal perfect hash
over the shard's distinct digests and, by slot, each digest in full with the
locator of the document that stays and the number of its copies.  A lookup
compares the digest in the slot byte by byte, so a text that is not in the
index is never taken for one that is; such texts are grouped among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.work import column, id_and_text, numbered, text_bytes, written

#: Distinct digests that one shard of the index is meant to hold.
SHARD_DIGESTS = 16_384

_NO_ID = np.iinfo(np.int64).min
_INDEX = (
    "shard long, bits array<binary>, digests binary, "
    "keep_ids binary, keep_rows binary, copies binary"
)
_DECISION = "digest binary, keep_id long, keep_row long, group_size long, known boolean"


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = digests[:, 0] + np.uint64(level) * (digests[:, 1] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32)) % np.uint64(size)


def build_levels(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit levels of a minimal perfect hash, and the slot of each digest.

    Each level marks the places that exactly one remaining digest falls on;
    the others go on to the next level.  A digest's slot is the number of
    marked places before its own.
    """
    slots = np.zeros(len(digests), dtype=np.int64)
    left, levels, taken = np.arange(len(digests)), [], 0
    while len(left):
        size = -(-2 * len(left) // 8) * 8
        places = _places(digests[left], len(levels), size).astype(np.int64)
        alone = np.bincount(places, minlength=size) == 1
        rank = np.cumsum(alone) - 1
        placed = alone[places]
        slots[left[placed]] = taken + rank[places[placed]]
        taken += int(alone.sum())
        levels.append(alone)
        left = left[~placed]
    return levels, slots


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 where no level marks it."""
    slots = np.full(len(digests), -1, dtype=np.int64)
    left, taken = np.arange(len(digests)), 0
    for level, alone in enumerate(levels):
        places = _places(digests[left], level, len(alone)).astype(np.int64)
        hit = alone[places]
        slots[left[hit]] = taken + (np.cumsum(alone) - 1)[places[hit]]
        taken += int(alone.sum())
        left = left[~hit]
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digests)), dtype="<u8").reshape(-1, 4)


def _build(group: pd.DataFrame) -> pd.DataFrame:
    levels, slots = build_levels(_words(group["digest"]))
    order = np.argsort(slots)
    packed = {
        "keep_ids": group["keep_id"].fillna(_NO_ID),
        "keep_rows": group["keep_row"],
        "copies": group["group_size"],
    }
    row = {name: values.to_numpy(np.int64)[order].tobytes() for name, values in packed.items()}
    return pd.DataFrame([{
        "shard": group["shard"].iloc[0],
        "bits": [np.packbits(level).tobytes() for level in levels],
        "digests": _words(group["digest"])[order].tobytes(),
        **row,
    }])


def _look_up(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """What the index holds of the digests asked for; ``known`` is false, and the rest null, for others."""
    out = pd.DataFrame({"digest": asked["digest"]})
    for name in ("keep_id", "keep_row", "group_size"):
        out[name] = pd.array([pd.NA] * len(out), dtype="Int64")
    out["known"] = False
    if len(index) and len(asked):
        shard, digests = index.iloc[0], _words(asked["digest"])
        levels = [np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in shard["bits"]]
        slots = find_slots(levels, digests)
        held = np.frombuffer(shard["digests"], dtype="<u8").reshape(-1, 4)
        known = (slots >= 0) & (held[slots] == digests).all(axis=1)
        for name, source in (
            ("keep_id", "keep_ids"), ("keep_row", "keep_rows"), ("group_size", "copies")
        ):
            values = pd.array(np.frombuffer(shard[source], np.int64)[slots[known]], dtype="Int64")
            if name == "keep_id":
                values[values == _NO_ID] = pd.NA
            out.loc[known, name] = values
        out["known"] = known
    return out


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.lower()).digest() for t in text_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(digests, pa.binary())],
            names=["row", "doc_id", "digest"],
        )


def text_digests(rows: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and the SHA-256 of each text with A-Z in lower case (written)."""
    return written(rows.mapInArrow(_digest, "row long, doc_id long, digest binary"), "digests")


def _winners(digests: DataFrame) -> DataFrame:
    best = F.max(F.struct("doc_id", "row"))
    return (
        digests.groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")
    )


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The perfect-hash index of a history's distinct digests, one row per shard."""
    return _winners(history).select(_shard(shards), "*").groupBy("shard").applyInPandas(_build, _INDEX)


def decisions(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``keep_id``, ``keep_row``, ``group_size`` and ``known`` of each distinct digest.

    They come from the index where it holds the digest; only the rows of other
    digests are grouped among themselves.
    """
    asked = digests.select("digest").distinct().select(_shard(shards), "digest")
    found = written(
        asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_look_up, _DECISION), "lookup"
    )
    new = digests.join(found.where(~F.col("known")).select("digest"), "digest", "left_semi")
    return found.where("known").unionByName(_winners(new).withColumn("known", F.lit(False)))


def copies_by_digest(digests: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Group documents by digest through an index of ``history`` (by default: the same table).

    Both tables come from :func:`text_digests`.  Returns every row of
    ``digests`` with ``keep_id``, ``keep_row``, ``group_size`` and ``kept``.
    Of equal texts the row with the largest id stays, nulls counting as
    smallest; of rows that repeat that id, exactly one.  With a history of its
    own, a text found there is a repeat: no new row of it is kept, and keep_id,
    keep_row and group_size are those of the history.
    """
    known = digests if history is None else history
    shards = max(1, -(-known.count() // SHARD_DIGESTS))
    found = decisions(digests, build_index(known, shards), shards)
    stays = F.col("row") == F.col("keep_row")
    if history is not None:
        stays = stays & ~F.col("known")
    return digests.join(found, "digest").select(
        "row", "doc_id", "digest", "keep_id", "keep_row", "group_size", stays.alias("kept")
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays of its equal texts.

    Texts are equal when they match after lower-casing A-Z; a null text is
    empty.  An empty table gives an empty result.
    """
    found = copies_by_digest(text_digests(id_and_text(docs, id_col, text_col)))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, without those whose text another row holds too."""
    rows, row = numbered(docs)
    found = copies_by_digest(text_digests(id_and_text(rows, id_col, text_col, row)))
    kept = found.where("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*(column(rows, c) for c in docs.columns))
