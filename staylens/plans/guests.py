"""Guests who come back: last year's guests of a hotel, followed into this year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.seed import DEFAULT_SEED_YEAR
from staylens.sources.tables import DEFAULT_FILE_SUFFIX, accepted_feed_rows, bookings_of_year


def returning_guests(bookings: DataFrame, feed: DataFrame, year: int = DEFAULT_SEED_YEAR) -> DataFrame:
    """Per hotel: guests of the history year and of the streamed year, those who returned and those who moved.

    ``moved`` counts guests of the history year who in the streamed year book
    other hotels only.  Bookings are reduced to one row per hotel and guest
    first, map-side, so neither a busy hotel nor a busy guest weighs on a task.
    """
    visits = (
        bookings_of_year(bookings, year).select("hotel_id", "user_id", F.lit(True).alias("before"), F.lit(False).alias("after"))
        .unionAll(accepted_feed_rows(feed).select("hotel_id", "user_id", F.lit(False), F.lit(True)))
        .where(F.col("hotel_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("hotel_id", "user_id").agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    )
    active = visits.where("after").select("user_id").distinct().withColumn("active", F.lit(True))
    left = F.col("before") & ~F.col("after") & F.col("active").isNotNull()
    return visits.join(active, "user_id", "left").groupBy("hotel_id").agg(
        F.count_if("before").alias("guests_2016"),
        F.count_if("after").alias("guests_2017"),
        F.count_if(F.col("before") & F.col("after")).alias("returning"),
        F.count_if(left).alias("moved"),
    )


RETURNING_GUESTS_SQL = f"""
WITH g16 AS (SELECT DISTINCT hotel_id, user_id FROM bookings
             WHERE year_in = {DEFAULT_SEED_YEAR} AND hotel_id IS NOT NULL AND user_id IS NOT NULL),
     g17 AS (SELECT DISTINCT hotel_id, user_id FROM booking_feed
             WHERE file_name LIKE '%{DEFAULT_FILE_SUFFIX}' AND hotel_id IS NOT NULL AND user_id IS NOT NULL)
SELECT coalesce(a.hotel_id, b.hotel_id) AS hotel_id, count(a.user_id) AS guests_2016, count(b.user_id) AS guests_2017,
       count(*) FILTER (a.user_id IS NOT NULL AND b.user_id IS NOT NULL) AS returning,
       count(*) FILTER (b.user_id IS NULL AND a.user_id IN (SELECT user_id FROM g17)) AS moved
FROM g16 a FULL JOIN g17 b ON a.hotel_id = b.hotel_id AND a.user_id = b.user_id
GROUP BY ALL
"""
