"""Mergeable summaries, approximate quantiles and distinct counts against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from staylens.jobs import approx_distinct_guests_per_key, approx_stay_length_quantiles
from staylens.operators.summaries import finish_summary, merge_summaries, summarize


def brute(values):
    n = len(values)
    mean = sum(values) / n
    var = sum((v - mean) ** 2 for v in values) / n
    return n, mean, math.sqrt(var), min(values), max(values)


def test_merged_summaries_equal_the_summary_of_the_union(spark):
    rng = random.Random(7)
    rows = [(k, rng.choice("ab"), float(rng.randint(-5, 40))) for k in range(6) for _ in range(rng.randint(1, 30))]
    # one key only on side a, one only on side b
    rows += [(100, "a", 3.0), (101, "b", 4.0), (101, "b", 9.0)]
    df = spark.createDataFrame(rows, "k int, side string, v double")
    parts = {s: summarize(df.where(F.col("side") == s), ["k"], "v") for s in "ab"}
    def pack(d, name):
        return d.select("k", F.struct("n", "mean", "m2", "min", "max").alias(name))

    merged = pack(parts["a"], "a").join(pack(parts["b"], "b"), "k", "full_outer")
    got = {r["k"]: r for r in merged.select("k", *finish_summary(merge_summaries("a", "b"))).collect()}
    for k in {r[0] for r in rows}:
        n, mean, sd, lo, hi = brute([r[2] for r in rows if r[0] == k])
        g = got[k]
        assert g["n"] == n
        assert g["mean"] == pytest.approx(mean)
        assert g["stdev"] == pytest.approx(sd, abs=1e-9)
        assert (g["min"], g["max"]) == (lo, hi)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stay_length_quantiles_are_within_rank_error(spark, sf):
    root = data_dir(sf)
    from staylens.operators.classify import with_nights
    from staylens.sources.tables import read_table

    exact = (
        with_nights(read_table(spark, root, "bookings"))
        .where(F.col("hotel_id").isNotNull() & F.col("nights").isNotNull())
        .groupBy("hotel_id")
        .agg(F.sort_array(F.collect_list("nights")).alias("xs"))
    )
    values = {r["hotel_id"]: r["xs"] for r in exact.collect()}
    got = approx_stay_length_quantiles(spark, root).collect()
    assert len(got) == len(values)
    for r in got:
        xs = values[r["hotel_id"]]
        n = len(xs)
        assert r["rows"] == n
        for q, est in ((0.5, r["p50_nights"]), (0.9, r["p90_nights"])):
            ok = [i for i, x in enumerate(xs, start=1) if x == est and abs(i - q * n) <= 0.01 * n + 1]
            assert ok, (r["hotel_id"], q, est)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_distinct_guests_within_five_percent(spark, sf):
    root = data_dir(sf)
    from staylens.operators.classify import with_stay_class
    from staylens.sources.tables import read_table

    exact = (
        with_stay_class(read_table(spark, root, "bookings"))
        .groupBy("hotel_id", "stay_code", "children_flag")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_distinct("user_id").alias("guests"))
    )
    want = {(r[0], r[1], r[2]): (r[3], r[4]) for r in exact.collect()}
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in approx_distinct_guests_per_key(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (b, g) in got.items():
        wb, wg = want[k]
        assert b == wb
        assert abs(g - wg) <= 0.05 * wg, (k, g, wg)
