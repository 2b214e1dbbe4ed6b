"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of its
neighbours; a document's score is the share of its characters in good lines,
weighting each line's marginal probability by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.work import column, id_and_text, slices, text_bytes

#: Labelled documents that a model is fitted on at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4000
#: Gradient steps of a fit, and the weight that pulls parameters to zero.
STEPS, SHRINK = 120, 1e-3
#: Bytes of text scored at once: features take many times the memory of their text.
SCORED_BYTES = 1 << 20

_BYTES = np.arange(256)
_UPPER = ((_BYTES >= 65) & (_BYTES <= 90)).astype(np.int32)
_DIGIT = ((_BYTES >= 48) & (_BYTES <= 57)).astype(np.int32)
_WORDLIKE = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128) | (_BYTES <= 32)
_MARK = (~_WORDLIKE & (_UPPER == 0) & (_DIGIT == 0)).astype(np.int32)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length, and the number of lines of each text.

    A text has one line more than it has line feeds, so an empty text has one
    empty line.  Features cover capitals, digits, other marks, word length,
    repeated words and length, for the line and the lines before and after it.
    """
    lines = [line for text in texts for line in text.split(b"\n")]
    counts = np.array([text.count(b"\n") + 1 for text in texts], dtype=np.int64)
    data = np.frombuffer(b"\n".join(lines) + b"\n", dtype=np.uint8)
    sizes = np.array([len(line) + 1 for line in lines], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    upper, digit, mark = (
        np.add.reduceat(table[data], starts) / sizes for table in (_UPPER, _DIGIT, _MARK)
    )
    split = [line.split() for line in lines]
    words = np.array([len(w) for w in split], dtype=np.float64)
    distinct = np.array([len(set(w)) for w in split], dtype=np.float64)
    repeated = 1 - distinct / np.maximum(words, 1)
    own = np.stack([
        upper, digit, mark, repeated,
        upper > 0.4, mark > 0.08, repeated > 0.6,
        np.minimum(sizes / np.maximum(words, 1), 30) / 10, np.log1p(sizes) / 8,
    ], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(counts)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([np.ones((len(own), 1)), own, before, after]), sizes, counts


def marginals(
    good: np.ndarray, counts: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward over many chains at once.

    ``good`` holds each line's log-odds of being good, ``moves`` the 2 x 2
    scores of a line's label after the one before.  Returns each line's
    probability of being good, the expected number of each move, and the sum of
    the chains' log partition functions.
    """
    order = np.argsort(-counts, kind="stable")
    first, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    step, own = np.exp(moves), np.ones((len(good), 2))
    own[:, 1] = np.exp(np.clip(good, -30, 30))
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]))]
    forward, backward = np.empty_like(own), np.ones_like(own)
    total, state = 0.0, None
    for t, m in enumerate(active):
        state = own[first] if t == 0 else (state[:m] @ step) * own[first[:m] + t]
        scale = state.sum(axis=1, keepdims=True)
        total += float(np.log(scale).sum())
        state = state / scale
        forward[first[:m] + t] = state
    moved = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = own[at] * backward[at]
        pairs = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        moved += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        ahead = ahead @ step.T
        backward[at - 1] = ahead / ahead.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), moved, total


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and move scores that make each document's label likeliest for all its lines."""
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    if not len(counts):
        return weights, moves
    y = np.repeat(labels, counts).astype(np.float64)
    stays = np.array([((counts - 1) * (labels == k)).sum() for k in (0, 1)])
    mean, square = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for i in range(1, STEPS + 1):
        p, moved, _ = marginals(features @ weights, counts, moves)
        slope = np.r_[(y - p) @ features, (np.diag(stays) - moved).ravel()] / len(counts)
        slope -= SHRINK * np.r_[weights, moves.ravel()]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return weights, moves


def document_scores(texts: list[bytes], weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The length-weighted mean probability of good lines of each text."""
    features, sizes, counts = line_features(texts)
    good, _, _ = marginals(features @ weights, counts, moves)
    starts = np.cumsum(counts) - counts
    return np.clip(np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts), 0, 1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple:
    """Fit on at most ``TRAINING_DOCUMENTS`` documents of ``labels`` (doc_id, quality 0 or 1).

    Rows without an id or a label are left out.  Without any labelled document
    the model scores every text 0.5.
    """
    chosen = (
        labels.select(column(labels, "doc_id").cast("long").alias("doc_id"), column(labels, "quality").cast("int").alias("quality"))
        .where("doc_id is not null and quality in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    rows = (
        docs.select(column(docs, id_col).cast("long").alias("doc_id"), column(docs, text_col).cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "quality")
        .collect()
    )
    if not rows:
        return np.zeros(28), np.zeros((2, 2))
    features, _, counts = line_features([bytes(r.text or b"") for r in rows])
    return fit(features, counts, np.array([r.quality for r in rows]))


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, moves: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2000, SCORED_BYTES):
        scores = document_scores(text_bytes(batch.column("text")), weights, moves)
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array(scores)], names=[*names, "score"]
        )


def scored(docs: DataFrame, model: tuple, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; a null text counts as empty."""
    return id_and_text(docs, id_col, text_col).drop("row").mapInArrow(
        partial(_score, weights=model[0], moves=model[1]), "doc_id long, score double"
    )


def _keep(batches: Iterator[pa.RecordBatch], text_col: str, least: float, weights: np.ndarray, moves: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text_col, 2000, SCORED_BYTES):
        scores = document_scores(text_bytes(batch.column(text_col)), weights, moves)
        yield batch.filter(pa.array(scores >= least))


def good_documents(docs: DataFrame, model: tuple, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``least`` or more."""
    return docs.mapInArrow(
        partial(_keep, text_col=text_col, least=least, weights=model[0], moves=model[1]), docs.schema
    )
