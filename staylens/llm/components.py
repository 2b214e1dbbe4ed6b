"""Connected components of a link table, and links within one small group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.work import written


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect items 0..n-1 exactly as all near pairs would, at most n - 1 of them.

    ``near(i, others)`` tells which of ``others`` are near item ``i``.  An item
    is compared only with items not reached yet, so a tight group costs about
    one pass and never yields all its pairs.
    """
    links: list[tuple[int, int]] = []
    left, reached = np.arange(n), []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            continue
        i = reached.pop()
        hit = near(i, left)
        if hit.any():
            found = left[hit].tolist()
            links += [(i, j) for j in found]
            reached += found
            left = left[~hit]
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.join(least, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (
        moved.unionAll(least.select("a", F.col("least").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` holds two columns of one orderable type; order, repeats and
    self-links do not matter.  Large-star and small-star rounds alternate until
    every node is linked to its smallest alone: a number of rounds about the
    logarithm of the longest chain, each a few joins over the remaining links.
    Nothing but one row of counts per round reaches the driver.
    """
    a, b = links.columns
    state = written(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct(),
        "links",
    )
    mark = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = state.agg(*mark).first()
    while before[0]:
        state = written(_small_star(_large_star(state)), "links")
        after = state.agg(*mark).first()
        if after == before:
            break
        before = after
    stars = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionAll(roots)
