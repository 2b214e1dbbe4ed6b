"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of consecutive words in which words one period apart are
equal, four periods long or longer.  Recompression turns the words of a text
into a run-length grammar: blocks of one symbol become a symbol, then pairs of
neighbouring symbols do, until no symbol occurs twice.  The grammar tells how
far two places of the text agree by climbing and descending its levels.  A run
of period q covers four places of the grid 0, q, 2q, ... that hold one word, so
extending those places to both sides finds every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.work import id_and_text, slices, text_bytes

#: Words and whole periods that a run has at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Places of the grid that are looked at together, and bytes of short texts that share a grammar.
_CHUNK, _TEXT_BYTES = 1 << 19, 1 << 19

_RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Level(NamedTuple):
    """One level of a grammar; each symbol of the next level stands for one or more of this one.

    ``symbols`` ends with a mark that equals nothing else.  ``left`` counts the
    symbols from a place to the end of its block, or is 1 where pairs are
    joined.  ``up`` is a place's number at the next level, -1 inside a symbol;
    ``down`` is where each symbol of the next level begins.
    """

    symbols: np.ndarray
    left: np.ndarray
    up: np.ndarray
    down: np.ndarray


def _level(symbols: np.ndarray, left: np.ndarray, begins: np.ndarray) -> Level:
    down = np.append(np.flatnonzero(begins), len(symbols)).astype(np.int32)
    up = np.full(len(symbols) + 1, -1, np.int32)
    up[down] = np.arange(len(down), dtype=np.int32)
    return Level(np.append(symbols, -1).astype(np.int32), left, up, down)


def _block_lengths(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of one symbol begin, and the symbols left in its block from each place on."""
    begins = np.append(True, symbols[1:] != symbols[:-1])
    ends = np.append(np.flatnonzero(begins)[1:], len(symbols))
    return begins, (np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(symbols))).astype(np.int32)


def _pair_begins(symbols: np.ndarray, turn: int) -> np.ndarray:
    """Where symbols begin after joining each left symbol with a right one that follows it.

    A hash of symbol and turn says which symbols are left ones; the sides are
    swapped where that joins more.
    """
    mixed = (symbols.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
    side = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(63) == 1
    one, other = side[:-1] & ~side[1:], ~side[:-1] & side[1:]
    return np.append(True, ~(one if one.sum() >= other.sum() else other))


def grammar(words: np.ndarray) -> list[Level]:
    """The levels of a run-length grammar of ``words``, by block and pair compression in turn."""
    symbols, levels, turn = pd.factorize(words)[0].astype(np.int64), [], 0
    while len(symbols) and symbols.max() + 1 < len(symbols):
        begins, left = _block_lengths(symbols)
        if turn % 2:
            begins, left = _pair_begins(symbols, turn), np.ones(len(symbols), np.int32)
        turn += 1
        if begins.all():
            continue
        levels.append(_level(symbols, left, begins))
        first = np.flatnonzero(begins)
        sizes = np.diff(first, append=len(symbols))
        second = sizes if turn % 2 else np.where(sizes == 2, symbols[first + sizes - 1] + 1, 0)
        symbols = pd.factorize(symbols[first] * (len(symbols) + 2) + second)[0].astype(np.int64)
    nothing = np.zeros(len(symbols), np.int32)
    return [*levels, _level(symbols, nothing, np.ones(len(symbols), bool))]


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    out = []
    for level in levels:
        symbols = level.symbols[-2::-1]
        begins = np.zeros(len(symbols), bool)
        begins[len(symbols) - level.down[1:]] = True
        pairs = len(level.left) and level.left.max() <= 1
        out.append(_level(symbols, level.left if pairs else _block_lengths(symbols)[1], begins))
    return out


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` on equal those from ``b`` on, for pairs of different places.

    A pair climbs while its symbols agree.  Where a place lies inside a symbol
    of the next level, the pair first moves past the rest of it.  The first
    difference is then followed down to the words.
    """
    x, y = a.astype(np.int64), b.astype(np.int64)
    climbing, stopped = np.arange(len(a)), []
    for level in levels:
        at, to = x[climbing], y[climbing]
        same = level.symbols[at] == level.symbols[to]
        inside = same & ((level.up[at] < 0) | (level.up[to] < 0))
        step = np.minimum(level.left[at[inside]], level.left[to[inside]])
        at[inside] += step
        to[inside] += step
        on = same & (level.up[at] >= 0) & (level.up[to] >= 0)
        x[climbing], y[climbing] = np.where(on, level.up[at], at), np.where(on, level.up[to], to)
        stopped.append(climbing[~on])
        climbing = climbing[on]
    falling = stopped.pop()
    for level, joining in zip(levels[-2::-1], stopped[::-1], strict=True):
        at, to = level.down[x[falling]], level.down[y[falling]]
        same = np.flatnonzero(level.symbols[at] == level.symbols[to])
        step = np.minimum(level.left[at[same]], level.left[to[same]])
        at[same] += step
        to[same] += step
        x[falling], y[falling] = at, to
        falling = np.concatenate([falling, joining])
    return x - a


def _grid(words: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of four equal words in a row on a grid.

    ``reach[q - 1]`` is the number of leading words in which period q can occur.
    """
    periods = np.arange(1, len(reach) + 1)
    counts = np.maximum((reach - 1) // periods - 2, 0)
    ends = np.cumsum(counts)
    cuts = np.searchsorted(ends, np.arange(_CHUNK, ends[-1] if len(ends) else 0, _CHUNK), "right")
    for part in np.split(np.arange(len(periods)), np.unique(cuts)):
        if not len(part) or not counts[part].sum():
            continue
        q = np.repeat(periods[part], counts[part])
        at = (np.arange(len(q)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])) * q
        for times in (1, 2, 3):
            same = words[at] == words[at + times * q]
            at, q = at[same], q[same]
        yield at, q


def runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and period of every run of each text, by start and then period.

    ``texts`` holds the words of each text as numbers from 0 on.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    sizes, ends = sizes[order], np.cumsum(sizes[order])
    own = np.cumsum([0, *(int(texts[i].max()) + 1 if len(texts[i]) else 0 for i in order)])[:-1]
    words = np.concatenate([np.zeros(0, np.int64), *(texts[i] + shift for i, shift in zip(order, own, strict=True))])
    longest = int(sizes[0]) if len(sizes) else 0
    periods = np.arange(1, longest // LEAST_PERIODS + 1)
    long_enough = np.searchsorted(-sizes, -np.maximum(LEAST_PERIODS * periods, LEAST_WORDS), "right")
    found = [np.zeros((0, 3), np.int64)]
    candidates = [(at, q) for at, q in _grid(words, np.append(0, ends)[long_enough]) if len(at)]
    if candidates:
        forward = grammar(words)
        backward = mirrored(forward)
        for at, q in candidates:
            start = at - common_extension(backward, len(words) - at, len(words) - at - q)
            length = at + q + common_extension(forward, at, at + q) - start
            kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
            found.append(np.stack([start, length, q], axis=1)[kept])
    every = np.concatenate(found)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # The smallest period of a stretch comes first; its multiples are not runs of their own.
    every = every[np.append(True, (every[1:, :2] != every[:-1, :2]).any(axis=1))[: len(every)]]
    every = every[np.lexsort((every[:, 2], every[:, 0]))]
    text = np.searchsorted(ends, every[:, 0], "right")
    every[:, 0] -= (ends - sizes)[text]
    parts = np.split(every, np.searchsorted(text, np.arange(1, len(texts)))) if texts else []
    out: list[np.ndarray] = [every[:0]] * len(texts)
    for i, part in zip(order, parts, strict=True):
        out[i] = part
    return out


def kept_words(size: int, found: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` words stays when runs shrink to their first period."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def _numbers(words: list[bytes]) -> np.ndarray:
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 10_000, _TEXT_BYTES):
        texts = [text.split() for text in text_bytes(batch.column("text"))]
        found = runs([_numbers(words) for words in texts])
        collapsed = [
            b" ".join([w for w, kept in zip(words, kept_words(len(words), own), strict=True) if kept] if len(own) else words)
            for words, own in zip(texts, found, strict=True)
        ]
        starts = np.cumsum([0, *map(len, found)], dtype=np.int32)
        columns = np.concatenate(found).T
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN_TYPE.value_type))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(words) for words in texts], pa.int64()),
                pa.ListArray.from_arrays(pa.array(starts), spans),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists each run's first word (from 0), length and smallest period
    in words, by start and then period.  ``collapsed`` joins the words by one
    space and leaves out those that follow the first period of a run.  Words
    are parted by ASCII white space and compared as they are.  A null or empty
    text has no words and no runs; an empty table gives an empty result; rows
    that repeat are answered each.  A very long text is searched whole, in
    memory that grows with its number of words.
    """
    rows = id_and_text(docs, id_col, text_col).drop("row")
    return rows.mapInArrow(_find, f"doc_id long, n_words long, runs {_RUNS}, collapsed string")
