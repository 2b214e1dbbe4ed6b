"""Packing documents into fixed-length token sequences along a space-filling curve.

A document's vector hashes its tokens into a few dimensions.  Sorted by the
Hilbert key of that vector, similar documents are neighbours, and the sorted
documents form one long run of tokens that is cut every ``length`` tokens: only
the last sequence is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.bpe import unit_encoder
from staylens.llm.work import id_and_text, slices, text_bytes, written

#: Dimensions of a document's vector and bits of each in the Hilbert key.
DIMENSIONS, BITS = 3, 10


@lru_cache(maxsize=2)
def _directions(vocabulary: int) -> np.ndarray:
    """A fixed random direction for each token id (hashing and projection in one table)."""
    return np.random.default_rng(1).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (n, dimensions), each below 2**bits."""
    x = points.astype(np.int64).T.copy()
    dims, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap if i else 0
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _tokens(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = unit_encoder(path, False)
    directions = _directions(encoder.tokenizer.get_vocab_size())
    end = np.array([end_id], dtype=encoder.dtype)
    for batch in slices(batches, "text", 2000, 1 << 20):
        ids = [np.concatenate([encoder.ids(t.split()), end]) for t in text_bytes(batch.column("text"))]
        sizes = np.array([len(i) for i in ids], dtype=np.int64)
        vectors = np.array([directions[i].mean(axis=0) for i in ids]).reshape(-1, DIMENSIONS)
        grid = np.clip((vectors + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("doc_id"),
                pa.array(hilbert_keys(grid)),
                pa.array(sizes),
                pa.array([i.tobytes() for i in ids], pa.binary()),
            ],
            names=["row", "doc_id", "key", "doc_tokens", "ids"],
        )


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens before each document within its range of the curve."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch.column("doc_tokens").to_numpy()
        ends = before + np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array(np.full(len(sizes), part, dtype=np.int64)),
                pa.array(ends - sizes),
                batch.column("doc_tokens"),
            ],
            names=["row", "part", "before", "doc_tokens"],
        )
        before = int(ends[-1]) if len(ends) else before


def _cut(batches: Iterator[pa.RecordBatch], length: int, width: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple] = []
        columns = (batch.column(c).to_pylist() for c in ("doc_id", "place", "ids"))
        for doc_id, place, packed in zip(*columns, strict=True):
            ids = np.frombuffer(packed, dtype=width).astype("<u4")
            start = 0
            while start < len(ids):
                sequence, offset = divmod(place + start, length)
                piece = ids[start : start + length - offset]
                out.append((doc_id, start, len(piece), len(ids), sequence, offset, piece.tobytes()))
                start += len(piece)
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        values = list(zip(*out, strict=True)) or [()] * 7
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.array(v, pa.int64()) for v in values[:6]),
                pa.array([zlib.crc32(p) for p in values[6]], pa.int64()),
                pa.array(values[6], pa.binary()),
            ],
            names=[*names, "ids_crc32", "ids"],
        )


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    Returns doc_id, start (tokens of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence), ids_crc32 and ids
    (both over little-endian unsigned 32-bit ids).  Each document ends with
    ``end_id``; a null or empty text is that id alone.  The word-splitting
    tokenizer file must be readable on every executor.  Offsets leave no gap,
    and only the last sequence can be shorter than ``length``.  Rows that repeat
    an id are packed as documents of their own.
    """
    width = unit_encoder(tokenizer_path, False).dtype.str
    tokens = written(
        id_and_text(docs, id_col, text_col).mapInArrow(
            partial(_tokens, path=tokenizer_path, end_id=end_id),
            "row long, doc_id long, key long, doc_tokens long, ids binary",
        ),
        "tokens",
    )
    curve = tokens.select("key", "doc_id", "row", "doc_tokens").repartitionByRange("key", "doc_id", "row")
    places = written(
        curve.sortWithinPartitions("key", "doc_id", "row").mapInArrow(
            _running, "row long, part long, before long, doc_tokens long"
        ),
        "places",
    )
    totals = places.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(t.n for t in totals)]).tolist()
    # An Arrow table needs no Python workers of its own on the executors.
    base = docs.sparkSession.createDataFrame(pa.table(
        {"part": pa.array([t.part for t in totals], pa.int64()), "base": pa.array(starts[:-1], pa.int64())}
    ))
    return (
        places.join(base, "part")
        .select("row", (F.col("base") + F.col("before")).alias("place"))
        .join(tokens.select("row", "doc_id", "ids"), "row")
        .select("doc_id", "place", "ids")
        .mapInArrow(
            partial(_cut, length=length, width=width),
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
            "offset long, ids_crc32 long, ids binary",
        )
    )
