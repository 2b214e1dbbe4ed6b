"""Trip-planning spells: each guest's streamed searches, grouped where they follow each other closely.

The stream keeps one summary per guest and day: its first and last search,
their number and the hotels seen.  Searches of one day never lie a whole gap
apart, so spells are joined from days exactly, whatever order the searches
landed in: a late one changes its own day, and the next reading of the log joins
or extends spells accordingly.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.streaming.sinks import ParquetLogSink
from staylens.streaming.visits import start_updates

# Searches this far apart or farther belong to different spells.
DEFAULT_GAP = timedelta(days=7)


def searches_by_day(bookings: DataFrame) -> DataFrame:
    """Per guest and day of ``date_time``: first and last search, number and distinct hotels (stateful)."""
    return (
        bookings.where("user_id is not null and date_time is not null")
        .groupBy("user_id", F.to_date("date_time").alias("day"))
        .agg(
            F.min("date_time").alias("first_search"), F.max("date_time").alias("last_search"),
            F.count("*").alias("searches"), F.collect_set("hotel_id").alias("seen"),
        )
    )


def start_search_days(
    bookings: DataFrame, log: str, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Starts keeping :func:`searches_by_day` of a booking stream in the Parquet log ``log``.

    ``bookings`` needs ``date_time`` and each record once, as
    :func:`staylens.streaming.first_landings.first_landings` gives them.
    """
    return start_updates(searches_by_day(bookings), ParquetLogSink(log), checkpoint, trigger, None, state_partitions)


def search_spells(log: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """One row per spell: user_id, first_search, last_search, searches and distinct hotels.

    A search ``gap`` or more after the guest's previous one starts a new spell.
    The gap must be a day or longer.
    """
    if gap < timedelta(days=1):
        raise ValueError("searches are kept by day, so the gap must be a day or longer")
    fields = ("first_search", "last_search", "searches", "seen")
    days = log.groupBy("user_id", "day").agg(F.max_by(F.struct(*fields), "batch_id").alias("latest")).select("user_id", "latest.*")
    in_order = Window.partitionBy("user_id").orderBy("first_search")
    starts = F.col("first_search") - F.lag("last_search").over(in_order) >= F.lit(gap)
    spell = F.sum(F.coalesce(starts, F.lit(True)).cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.withColumn("spell", spell).groupBy("user_id", "spell")
        .agg(
            F.min("first_search").alias("first_search"), F.max("last_search").alias("last_search"),
            F.sum("searches").alias("searches"), F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).cast("long").alias("hotels"),
        )
        .drop("spell")
    )
