"""Booking counts per visit key and per stay class, exact and approximate.

Every aggregate here is decomposable, so Spark combines map-side before the
shuffle: a hot hotel with a large share of all bookings sends one partial
row per task and key, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.stays import VISIT_KEY_COLUMNS, stay_label
from staylens.operators.classify import with_nights, with_stay_class

# Size of the distinct-guest sketch (Apache DataSketches theta, 2^14 hashes):
# exact up to that many guests of a key, about 1% standard error beyond.
DISTINCT_GUESTS_LG_K = 14

# Rank accuracy of the stay-length quantile sketch: the rank error is at
# most n / accuracy.
QUANTILE_ACCURACY = 10_000


def visit_counts(bookings: DataFrame, name: str = "bookings") -> DataFrame:
    """Rows per (hotel_id, stay_code, children_flag); each row weighs one.

    A null hotel id forms its own group; nothing is de-duplicated.
    """
    classified = with_stay_class(bookings.select("hotel_id", "srch_ci", "srch_co", "srch_children_cnt"))
    return classified.groupBy(*VISIT_KEY_COLUMNS).agg(F.count(F.lit(1)).alias(name))


def stay_class_totals(bookings: DataFrame) -> DataFrame:
    """Rows per history year and stay class, with the class label."""
    classified = with_stay_class(bookings.select("year_in", "srch_ci", "srch_co", "srch_children_cnt"))
    return (
        classified.groupBy("year_in", "stay_code")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .select("year_in", "stay_code", stay_label("stay_code").alias("stay_type"), "bookings")
    )


def approx_distinct_guests(bookings: DataFrame, lg_k: int = DISTINCT_GUESTS_LG_K) -> DataFrame:
    """Exact bookings and estimated distinct non-null ``user_id`` per visit key.

    One aggregate over one scan: sketches are merged map-side, so a hot key
    sends one sketch per task.
    """
    classified = with_stay_class(
        bookings.select("hotel_id", "user_id", "srch_ci", "srch_co", "srch_children_cnt")
    )
    return classified.groupBy(*VISIT_KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k)), F.lit(0)).cast("long").alias("guests"),
    )


def approx_stay_length_quantiles(
    bookings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per hotel: exact rows with known nights, and sketched median and 90th percentile nights."""
    nights = with_nights(bookings.select("hotel_id", "srch_ci", "srch_co")).where(
        F.col("hotel_id").isNotNull() & F.col("nights").isNotNull()
    )
    q = F.percentile_approx("nights", [0.5, 0.9], accuracy)
    return (
        nights.groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "hotel_id",
            "rows",
            F.col("q")[0].cast("int").alias("p50_nights"),
            F.col("q")[1].cast("int").alias("p90_nights"),
        )
    )
