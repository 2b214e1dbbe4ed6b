"""Typical length of stay on the booking stream: median and 90th percentile nights.

Quantiles cannot be merged, but their sketches can.  The stream keeps one KLL
sketch of nights per hotel and children flag; each micro-batch merges the
sketches that changed with those of the history and publishes the quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.stays import INCORRECT_STAY_CODE
from staylens.operators.classify import with_stay_class
from staylens.streaming.sinks import ParquetLogSink
from staylens.streaming.visits import start_updates

# Size of a sketch.  A quantile's rank is within 1.7% of the stays (99% confidence);
# up to this many stays it is exact.
SKETCH_SIZE = 200

GROUP = ("hotel_id", "children_flag")


def nights_sketches(bookings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """A mergeable ``sketch`` of nights per hotel and children flag, incorrect stays left out.

    Works on the history and, as a stateful aggregation, on a stream.
    """
    stays = with_stay_class(bookings.select("hotel_id", "srch_ci", "srch_co", "srch_children_cnt"))
    known = stays.where((F.col("stay_code") != INCORRECT_STAY_CODE) & F.col("hotel_id").isNotNull())
    return known.groupBy(*GROUP).agg(F.kll_sketch_agg_bigint(F.col("nights").cast("long"), size).alias("sketch"))


class MedianPublisher:
    """``foreachBatch`` handler: writes the quantiles of changed groups, history included."""

    def __init__(self, history: DataFrame | None, sink):
        self.history = history
        self.sink = sink

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        merged = updates
        if self.history is not None:
            # A merge join: else every micro-batch would collect and broadcast the whole history.
            before = self.history.select(*GROUP, F.col("sketch").alias("before")).hint("merge")
            both = F.when(F.col("before").isNull(), F.col("sketch")).otherwise(F.kll_sketch_merge_bigint("sketch", "before"))
            merged = updates.join(before, list(GROUP), "left").select(*GROUP, both.alias("sketch"))
        self.sink(
            merged.select(
                *GROUP, F.kll_sketch_get_n_bigint("sketch").alias("stays"),
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).alias("median_nights"),
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.9)).alias("p90_nights"),
            ),
            batch_id,
        )


def start_median_nights(
    bookings: DataFrame,
    log: str,
    checkpoint: str,
    history: DataFrame | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Starts publishing nights quantiles per hotel and children flag to the Parquet log ``log``.

    ``history`` holds the sketches of earlier bookings, as
    :func:`nights_sketches` makes them; store it, so that each micro-batch
    reads it instead of scanning the history.
    """
    handler = MedianPublisher(history, ParquetLogSink(log))
    return start_updates(nights_sketches(bookings), handler, checkpoint, trigger, None, state_partitions)


def latest_medians(log: DataFrame) -> DataFrame:
    """Each group's quantiles from its latest micro-batch."""
    fields = ("stays", "median_nights", "p90_nights")
    return log.groupBy(*GROUP).agg(F.max_by(F.struct(*fields), "batch_id").alias("latest")).select(*GROUP, "latest.*")
