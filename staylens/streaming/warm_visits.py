"""Landed bookings held to the warm-day rule as the weather of their check-in day arrives.

Bookings and weather are both streams.  A booking waits in the join's state for
weather of its hotel and check-in day, and weather waits for bookings, however
long the other side takes.  Every warm pair is written once to a folder that
the visit-count stream reads in place of the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.operators.weather import DEFAULT_THRESHOLD_C, warm_days
from staylens.schemas import BOOKING_SCHEMA
from staylens.streaming.visits import landed_bookings

# What the visit key of a pair is made from, and all that the join keeps of a booking.
PAIR_SCHEMA = StructType([f for f in BOOKING_SCHEMA if f.name in ("hotel_id", "srch_ci", "srch_co", "srch_children_cnt")])


def warm_pairs(bookings: DataFrame, weather: DataFrame, threshold: float = DEFAULT_THRESHOLD_C) -> DataFrame:
    """Each booking once per weather row of its hotel and check-in day above ``threshold``.

    ``wthr_date`` must equal ``srch_ci`` as text.  Neither side expires: the
    state grows with both streams, so keep it in the RocksDB state store.
    Write the pairs with :func:`staylens.streaming.visits.start_append_stream`.
    """
    stays = bookings.select(*PAIR_SCHEMA.names).where(F.col("hotel_id").isNotNull() & F.col("srch_ci").isNotNull())
    warm = warm_days(weather, threshold).select(F.col("hotel_id").alias("warm_hotel"), F.col("wthr_date").alias("warm_day"))
    met = (F.col("hotel_id") == F.col("warm_hotel")) & (F.col("srch_ci") == F.col("warm_day"))
    return stays.join(warm, met).select(*PAIR_SCHEMA.names)


def written_pairs(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The pairs in ``folder`` as a stream for :func:`staylens.streaming.visits.start_visit_counts`."""
    return landed_bookings(spark, folder, "*.parquet", schema=PAIR_SCHEMA, **options)
