"""Mergeable numeric summaries: count, mean, population deviation, min, max.

A summary is a row of ``n, mean, m2, min, max`` where ``m2`` is the sum of
squared deviations from the mean.  Two summaries of disjoint inputs merge
with the pairwise update of Chan, Golub and LeVeque (1979):

    n    = na + nb
    d    = mean_b - mean_a
    mean = mean_a + d * nb / n
    m2   = m2a + m2b + d^2 * na * nb / n

so a stream can carry its own running summary and merge in a history
summary computed elsewhere, with the result equal to the summary of the
union however the rows were split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_FIELDS = ("n", "mean", "m2", "min", "max")


def summarize(df: DataFrame, keys, value: Column | str) -> DataFrame:
    """Per-key summary of ``value`` (nulls ignored) as ``n, mean, m2, min, max``."""
    v = F.col(value) if isinstance(value, str) else value
    v = v.cast("double")
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        (F.var_pop(v) * F.count(v)).alias("m2"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def constant_summary(count: Column | str, value: float) -> dict[str, Column]:
    """The summary of ``count`` observations all equal to ``value``."""
    n = F.col(count) if isinstance(count, str) else count
    v = F.lit(float(value))
    return {"n": n.cast("long"), "mean": v, "m2": F.lit(0.0), "min": v, "max": v}


def merge_summaries(a: str, b: str) -> dict[str, Column]:
    """Columns of the merged summary of struct columns ``a`` and ``b``.

    Either side may be null (no observations); the other side is returned.
    """
    na = F.coalesce(F.col(f"{a}.n"), F.lit(0)).cast("double")
    nb = F.coalesce(F.col(f"{b}.n"), F.lit(0)).cast("double")
    n = na + nb
    ma = F.coalesce(F.col(f"{a}.mean"), F.lit(0.0))
    mb = F.coalesce(F.col(f"{b}.mean"), F.lit(0.0))
    d = mb - ma
    mean = F.when(n > 0, ma + d * nb / n)
    m2 = F.when(
        n > 0,
        F.coalesce(F.col(f"{a}.m2"), F.lit(0.0))
        + F.coalesce(F.col(f"{b}.m2"), F.lit(0.0))
        + d * d * na * nb / n,
    )
    return {
        "n": n.cast("long"),
        "mean": mean,
        "m2": m2,
        "min": F.least(F.col(f"{a}.min"), F.col(f"{b}.min")),
        "max": F.greatest(F.col(f"{a}.max"), F.col(f"{b}.max")),
    }


def finish_summary(m: dict[str, Column]) -> list[Column]:
    """Public columns of a summary: ``n, mean, stdev, min, max``."""
    n = m["n"]
    stdev = F.when(n > 0, F.sqrt(F.greatest(m["m2"], F.lit(0.0)) / n))
    return [
        n.alias("n"),
        m["mean"].alias("mean"),
        stdev.alias("stdev"),
        m["min"].cast("double").alias("min"),
        m["max"].cast("double").alias("max"),
    ]
