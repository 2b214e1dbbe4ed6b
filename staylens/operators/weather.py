"""Hotel weather: the warm-day filter, the booking-weather join and duplicate days.

Weather grows with hotels times days, so it is never broadcast by force;
adaptive execution picks the join strategy from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import parse_booking_date

# Hotel-days strictly above this mean temperature (degrees C) are warm.
DEFAULT_THRESHOLD_C = 0.0


def warm_days(weather: DataFrame, threshold: float = DEFAULT_THRESHOLD_C) -> DataFrame:
    """Weather rows with ``avg_tmpr_c`` strictly above ``threshold``; 0.0 and null drop out.

    The comparison is pushed into the Parquet scan.
    """
    return weather.where(F.col("avg_tmpr_c") > F.lit(float(threshold)))


def join_weather_on_check_in(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner pairing of bookings with weather rows of the same hotel on the check-in day.

    ``wthr_date`` must equal ``srch_ci`` as text.  A booking with k matching
    weather rows yields k rows; null hotel ids or check-ins never match.
    """
    b = bookings.alias("b")
    w = weather.alias("w")
    return b.join(
        w,
        (F.col("b.hotel_id") == F.col("w.hotel_id")) & (F.col("b.srch_ci") == F.col("w.wthr_date")),
        "inner",
    )


def booking_weather_pairs(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Booking fields next to the matching weather day and temperature, one row per pair."""
    joined = join_weather_on_check_in(
        bookings.select("id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt"),
        weather.select("hotel_id", "wthr_date", "avg_tmpr_c"),
    )
    return joined.select(
        "b.id", "b.hotel_id", "b.srch_ci", "b.srch_co", "b.srch_children_cnt", "w.wthr_date", "w.avg_tmpr_c"
    )


def duplicate_weather_days(weather: DataFrame) -> DataFrame:
    """Hotel-days with more than one weather row, with their distinct readings and range."""
    t = F.col("avg_tmpr_c")
    return (
        weather.groupBy("hotel_id", "wthr_date")
        .agg(
            F.count(F.lit(1)).alias("weather_rows"),
            F.count_distinct(t).alias("readings"),
            F.min(t).alias("min_tmpr_c"),
            F.max(t).alias("max_tmpr_c"),
        )
        .where(F.col("weather_rows") > 1)
    )


def last_known_weather(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Every booking with the latest reading of its hotel on or before the check-in day.

    Returns id, hotel_id, srch_ci, ``weather_day``, ``avg_tmpr_c`` (the day's
    highest reading) and ``days_old``; the last three are null without such a
    reading.  Readings and the distinct check-in days are put in order per hotel
    and each day takes the reading before it; only then do bookings join their
    day.  So a hotel's window holds days, not bookings.
    """
    readings = (
        weather.select("hotel_id", parse_booking_date("wthr_date").alias("day"), "avg_tmpr_c")
        .where("hotel_id is not null and day is not null and avg_tmpr_c is not null")
        .groupBy("hotel_id", "day").agg(F.max("avg_tmpr_c").alias("avg_tmpr_c"))
        .select("hotel_id", "day", F.struct(F.col("day").alias("weather_day"), "avg_tmpr_c").alias("reading"), F.lit(False).alias("asked"))
    )
    stays = bookings.select("id", "hotel_id", "srch_ci", parse_booking_date("srch_ci").alias("day"))
    asked = stays.select("hotel_id", "day").where("hotel_id is not null and day is not null").distinct()
    days = readings.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("hotel_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    known = days.withColumn("reading", F.last("reading", ignorenulls=True).over(before)).where("asked")
    return stays.join(known.select("hotel_id", "day", "reading"), ["hotel_id", "day"], "left").select(
        "id", "hotel_id", "srch_ci", "reading.weather_day", "reading.avg_tmpr_c",
        F.datediff("day", "reading.weather_day").alias("days_old"),
    )
