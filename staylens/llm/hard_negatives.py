"""Hard negatives: for anchors and their positives, near vectors with another label.

Vectors become whole numbers, so scores are exact inner products.  A task holds
a part of the anchors and reads a block of the vectors past them in order of id.
Every window keeps its best scores so far, and only what beats the last of them
is looked at again; longer vectors go first, and an anchor stops once no vector
that is left is long enough to reach any of its windows' best scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.work import column, written

#: Whole steps that a component of 1.0 is cut into.
STEPS = 256
#: Most vectors that pass one task, anchors that it holds, and anchors that are scored together.
BLOCK_VECTORS, BLOCK_ANCHORS, TOGETHER = 2**19, 2**14, 256
#: Fewest vectors that are worth a task of their own, and vectors that a task takes up at once.
LEAST_VECTORS, TAKEN = 4096, 2**14
#: Vectors that are scored at first and at most; every further step doubles those scored so far.
FIRST_DEPTH, MOST_DEPTH = 64, 4096

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_FOUND = "anchor_id long, window int, vec_id long, score long"
#: Whole numbers up to these are exact.
_EXACT = {np.dtype(np.float32): 2**24, np.dtype(np.float64): 2**53}


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Lengths of vectors, never too small for rounding."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)) * (1 + 1e-9)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as floats; one that no long can hold ends at its limit."""
    most = _lengths(a).max(initial=0) * _lengths(b).max(initial=0)  # no partial sum is larger
    for kind, exact in _EXACT.items():
        if most < exact:
            return a.astype(kind, copy=False) @ b.astype(kind, copy=False).T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, _LEAST, _MOST).astype(np.int64)


def _first(rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best of rows (anchor, window, vector, score) in each window, and which are the last of so many."""
    rows = rows[np.lexsort((rows[:, 2], ~rows[:, 3], rows[:, 1], rows[:, 0]))]
    new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]
    place = np.arange(len(rows)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return rows[place < count], place[place < count] == count - 1


def best_in_windows(
    vectors: np.ndarray, anchors: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
) -> np.ndarray:
    """Rows (anchor, window, vector, score) of the ``count`` best vectors in each window of scores.

    ``allowed`` tells which vectors an anchor may take; ``low`` and ``high`` hold
    a row for each anchor and a column for each window.  Of equal scores the
    vector that comes first wins.
    """
    size, lengths, reach = len(vectors), _lengths(vectors), _lengths(anchors)
    order = np.arange(size)
    if size and lengths.max() > 1.1 * lengths.min():  # else their order hardly matters
        order = np.argsort(-lengths, kind="stable")
        vectors, allowed, lengths = vectors[order], allowed[:, order], lengths[order]
    longest = np.maximum.accumulate(lengths[::-1])[::-1]
    low, best, active, start = low.copy(), np.zeros((0, 4), np.int64), np.arange(len(anchors)), 0
    while start < size:
        short = (longest[start] * reach[active])[:, None] < low[active]
        active = active[~(short | (low[active] > high[active])).all(axis=1)]
        if not len(active):
            break
        stop = min(size, start + min(max(FIRST_DEPTH, start), MOST_DEPTH))
        scores, free = inner_products(anchors[active], vectors[start:stop]), allowed[active, start:stop]
        exact = _EXACT.get(scores.dtype, _MOST)
        least, most = low[active].min(axis=1, initial=_MOST), high[active].max(axis=1, initial=_LEAST)
        least, most = (np.clip(x, -exact, exact).astype(scores.dtype)[:, None] for x in (least, most))
        inside = scores >= least
        inside &= scores <= most
        inside &= free
        anchor, vector = np.divmod(np.flatnonzero(inside), stop - start)  # in the range of all windows together
        score, anchor = scores[anchor, vector].astype(np.int64), active[anchor]
        hit, window = np.nonzero((score[:, None] >= low[anchor]) & (score[:, None] <= high[anchor]))
        if len(hit):
            found = np.stack([anchor[hit], window, order[start + vector[hit]], score[hit]], axis=1)
            best, last = _first(np.concatenate([best, found]), count)
            low[best[last, 0], best[last, 1]] = best[last, 3]
        start = stop
    return best


def _percent(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of whole scores, rounded up or down, in parts that no long overflows."""
    whole, rest = scores // 100, scores % 100
    return percent * whole + (-(-percent * rest // 100) if up else percent * rest // 100)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows, shorter ones filled with 0, in the smallest floats that hold them exactly."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out.astype(np.float32) if np.abs(out).max(initial=0) <= 2**24 else out


def _windows(scores: pa.Array, percent: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of every anchor's windows; without ``percent`` one window that holds all."""
    if percent is None:
        return np.full((len(scores), 1), _LEAST), np.full((len(scores), 1), _MOST)
    sizes = pc.list_value_length(scores).to_numpy(zero_copy_only=False)
    low = np.full((len(sizes), sizes.max(initial=0)), 1)
    high, known = np.zeros_like(low), np.arange(low.shape[1]) < sizes[:, None]
    positive = scores.flatten().to_numpy(zero_copy_only=False)
    low[known], high[known] = _percent(positive, percent[0], up=True), _percent(positive, percent[1], up=False)
    return low, high


def _taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors of a task as one batch, then its vectors, about ``TAKEN`` at once."""
    held, anchors = [], True
    for batch in batches:
        ahead = pc.sum(pc.invert(batch.column("passes"))).as_py() or 0
        if anchors:
            held.append(batch.slice(0, ahead))
            if ahead == len(batch):
                continue
            yield pa.concat_batches(held)
            held, anchors = [], False
        held.append(batch.slice(ahead))
        if sum(map(len, held)) >= TAKEN:
            yield pa.concat_batches(held)
            held = []
    if held and not anchors:
        yield pa.concat_batches(held)


def _meet(
    batches: Iterator[pa.RecordBatch], count: int, percent: tuple[int, int] | None, together: int
) -> Iterator[pa.RecordBatch]:
    """The best vectors of a task's anchors: of their own label or, with ``percent``, of others in their windows."""
    taken = _taken(batches)
    anchors = next(taken, None)
    if not anchors:
        return
    numbers = lambda batch, name: batch.column(name).to_numpy(zero_copy_only=False)
    anchor_ids, anchor_labels, own = numbers(anchors, "vec_id"), numbers(anchors, "label"), _matrix(anchors.column("vector"))
    low, high = _windows(anchors.column("scores"), percent)
    # Anchors come by label: without percent, those scored together share theirs.
    edges = np.flatnonzero(np.diff(anchor_labels)) + 1 if percent is None else []
    groups = [part[i : i + together] for part in np.split(np.arange(len(own)), edges) for i in range(0, len(part), together)]
    best = [np.zeros((0, 4), np.int64)] * len(groups)
    for batch in taken:
        all_ids, all_labels, all_rows = numbers(batch, "vec_id"), numbers(batch, "label"), _matrix(batch.column("vector"))
        width = min(own.shape[1], all_rows.shape[1])
        for i, group in enumerate(groups):
            part = slice(None)
            if percent is None:
                part = slice(*(np.searchsorted(all_labels, anchor_labels[group[0]], side) for side in ("left", "right")))
            ids, labels, rows = all_ids[part], all_labels[part], all_rows[part, :width]
            allowed = anchor_ids[group, None] != ids if percent is None else anchor_labels[group, None] != labels
            found = best_in_windows(rows, own[group, :width], allowed, low[group], high[group], count)
            if len(found):
                found[:, 2] = ids[found[:, 2]]
                best[i], last = _first(np.concatenate([best[i], found]), count)
                full = best[i][last]
                low[group[full[:, 0]], full[:, 1]] = np.minimum(full[:, 3], _MOST - 1) + 1  # later ids lose ties
    for group, rows in zip(groups, best, strict=True):
        columns = [anchor_ids[group][rows[:, 0]], rows[:, 1].astype(np.int32), rows[:, 2], rows[:, 3]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in _FOUND.split(", ")])


def blocks_and_parts(vectors: int, anchors: int, cores: int) -> tuple[int, int]:
    """How many blocks of vectors and parts of anchors meet, each pair in a task of its own.

    Every vector is sent once for each part and every block returns rows for
    each anchor, so there are no more of either than cores and memory ask for.
    """
    blocks = max(1, -(-vectors // BLOCK_VECTORS), min(cores, -(-vectors // LEAST_VECTORS)))
    return blocks, max(1, -(-anchors // BLOCK_ANCHORS))


def _best(
    vectors: DataFrame, anchors: DataFrame, sizes: tuple[int, int], count: int, percent: tuple[int, int] | None = None
) -> DataFrame:
    """The ``count`` best of all blocks for each anchor and window, with their ``rank``."""
    blocks, parts = blocks_and_parts(*sizes, vectors.sparkSession.sparkContext.defaultParallelism)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = (F.col("block") * parts + F.col("part")).alias("place")
    columns = ("vec_id", "label", "vector", "scores")
    holds = anchors.withColumns({"part": dealt(parts), "block": every(blocks)}).select(place, F.lit(False).alias("passes"), *columns)
    passes = vectors.withColumns({"block": dealt(blocks), "part": every(parts), "scores": F.lit(None).cast("array<bigint>")})
    met = (
        holds.unionAll(passes.select(place, F.lit(True).alias("passes"), *columns))
        .repartitionById(blocks * parts, "place")
        .sortWithinPartitions("passes", *(["label"] if percent is None else []), "vec_id")
        .mapInArrow(partial(_meet, count=count, percent=percent, together=TOGETHER), _FOUND)
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps, of the rows that take part."""
    kept = vectors.select(
        column(vectors, id_col).cast("long").alias("vec_id"), column(vectors, label_col).cast("long").alias("label"),
        column(vectors, vector_col).cast("array<double>").alias("vector"),
    )
    finite: Column = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    row = F.min(F.struct("label", F.transform("vector", lambda x: F.floor(x * STEPS).cast("double")).alias("vector")))
    return kept.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).groupBy("vec_id").agg(
        row.alias("row")
    ).select("vec_id", "row.label", "row.vector")


def hard_negatives(
    vectors: DataFrame,
    anchor_every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and positive, the best vectors of other labels that score clearly less.

    Anchors are the rows whose id ``anchor_every`` divides; an anchor's
    positives are the ``positives`` best other rows of its label.  A negative's
    score is between the two ``percent`` of the positive's.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score;
    higher scores come first, then smaller ids.

    Rows without an id, a label or a vector, or with a component that is null
    or not finite, take no part.  Rows that share an id count as one, the least
    by label and vector.  Components that a shorter vector lacks are 0.  An
    empty table gives an empty result.
    """
    rows = written(_whole_vectors(vectors, id_col, vector_col, label_col), "whole-vectors")
    anchors = written(rows.where(F.col("vec_id") % anchor_every == 0), "anchors")
    sizes = rows.count(), anchors.count()
    near = written(
        _best(rows, anchors.withColumn("scores", F.lit(None).cast("array<bigint>")), sizes, positives).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
            (F.col("rank") - 1).cast("long").alias("window"),
        ),
        "positives",
    )
    pairs = F.array_sort(F.collect_list(F.struct("window", "positive_score")))
    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(pairs["positive_score"].alias("scores"))
    return _best(rows, anchors.join(asked, "vec_id"), sizes, negatives, percent).join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
