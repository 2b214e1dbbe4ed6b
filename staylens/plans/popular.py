"""Which stay type is most popular at each hotel, with and without children.

The batch form of the whole flow: the warm-day history seed plus the
accepted landed bookings give each visit key's total, which is labelled
and ranked within its hotel and children group.  Once the booking stream
has drained, the streaming job, the results job and the ranking report
produce the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.stays import (
    children_label,
    children_label_sql,
    hotel_text,
    hotel_text_sql,
    stay_label,
    stay_label_sql,
)
from staylens.operators.counts import visit_counts
from staylens.operators.ranking import rank_stay_types, sort_report
from staylens.plans.seed import (
    CLASS_COLUMNS,
    HISTORICAL_SEED_SQL,
    classified_sql,
    hotel_class_counts,
)
from staylens.sources.tables import DEFAULT_FILE_SUFFIX, accepted_feed_rows


def streamed_counts(feed: DataFrame, suffix: str = DEFAULT_FILE_SUFFIX) -> DataFrame:
    """Accepted landed bookings per visit key, as ``bookings``."""
    return visit_counts(accepted_feed_rows(feed, suffix))


def popular_stay_types(
    seed_by_hotel: DataFrame,
    feed: DataFrame,
    include_seed_only: bool = False,
    suffix: str = DEFAULT_FILE_SUFFIX,
) -> DataFrame:
    """Ranked, sorted stay types per hotel and children group from seed plus stream.

    ``seed_by_hotel`` holds the seed as per-hotel class counters (as stored,
    or from :func:`staylens.plans.seed.pivot_by_hotel` for per-key rows).

    Both sides are counted per hotel with one counter per stay class and
    children flag (a hotel has at most ten visit keys), so the stream counts
    are combined map-side into one partial row per task and hotel, the seed
    joins them on the hotel alone, and the ranking window, which groups by
    hotel and children flag, reuses that hash partitioning instead of
    shuffling again.  Only the final display sort adds an exchange.  Keys
    come from the stream alone unless ``include_seed_only``; a null hotel
    id is a key of its own that no seed row matches.
    """
    stream = hotel_class_counts(accepted_feed_rows(feed, suffix))
    stream = stream.select("hotel_id", *[F.col(c).alias(f"s_{c}") for c in CLASS_COLUMNS])
    seeded = seed_by_hotel.select("hotel_id", *[F.col(c).alias(f"h_{c}") for c in CLASS_COLUMNS])
    joined = stream.join(seeded, "hotel_id", "full_outer" if include_seed_only else "left_outer")
    entries = F.array(
        *[
            F.struct(
                F.lit(c.split("_")[1]).alias("stay_code"),
                F.lit(c.split("_")[2]).alias("children_flag"),
                F.coalesce(F.col(f"s_{c}"), F.lit(0)).alias("stream_n"),
                F.coalesce(F.col(f"h_{c}"), F.lit(0)).alias("seed_n"),
            )
            for c in CLASS_COLUMNS
        ]
    )
    keys = joined.select("hotel_id", F.inline(entries))
    keep = (F.col("stream_n") + F.col("seed_n") > 0) if include_seed_only else (F.col("stream_n") > 0)
    totals = keys.where(keep).select(
        "hotel_id",
        "children_flag",
        stay_label("stay_code").alias("visit_type"),
        children_label("children_flag").alias("children"),
        (F.col("stream_n") + F.col("seed_n")).cast("long").alias("vCounts"),
    )
    ranked = rank_stay_types(totals, group=("hotel_id", "children_flag"))
    return sort_report(
        ranked.select(hotel_text("hotel_id").alias("hotel_id"), "visit_type", "children", "vCounts", "rn")
    )


# The same results as DuckDB SQL (used by the tests).

STREAMED_COUNTS_SQL = f"""
SELECT hotel_id, stay_code, children_flag, count(*) AS bookings
FROM ({classified_sql('booking_feed')}) f
WHERE f.file_name LIKE '%c000'
GROUP BY hotel_id, stay_code, children_flag
"""


def _popular_sql(join: str) -> str:
    return f"""
WITH seed AS ({HISTORICAL_SEED_SQL}),
     stream AS ({STREAMED_COUNTS_SQL}),
     totals AS (
       SELECT coalesce(t.hotel_id, s.hotel_id) AS hotel_id,
              coalesce(t.stay_code, s.stay_code) AS stay_code,
              coalesce(t.children_flag, s.children_flag) AS children_flag,
              coalesce(t.bookings, 0) + coalesce(s.bookings, 0) AS vCounts
       FROM stream t {join} seed s
         ON t.hotel_id = s.hotel_id AND t.stay_code = s.stay_code AND t.children_flag = s.children_flag),
     labelled AS (
       SELECT {hotel_text_sql('hotel_id')} AS hotel_id, {stay_label_sql('stay_code')} AS visit_type,
              {children_label_sql('children_flag')} AS children, vCounts::BIGINT AS vCounts
       FROM totals)
SELECT *, CAST(row_number() OVER (PARTITION BY hotel_id, children
                                  ORDER BY vCounts DESC NULLS LAST, visit_type ASC) AS INTEGER) AS rn
FROM labelled
ORDER BY hotel_id, children, vCounts NULLS FIRST, rn DESC
"""


POPULAR_STAY_TYPES_SQL = _popular_sql("LEFT JOIN")
POPULAR_STAY_TYPES_WITH_SEED_ONLY_SQL = _popular_sql("FULL OUTER JOIN")

HISTORY_ONLY_KEYS_SQL = f"""
WITH seed AS ({HISTORICAL_SEED_SQL}),
     stream AS ({STREAMED_COUNTS_SQL})
SELECT s.hotel_id, s.stay_code, s.children_flag, s.bookings AS seed_count
FROM seed s
WHERE NOT EXISTS (SELECT 1 FROM stream t WHERE t.hotel_id = s.hotel_id
                  AND t.stay_code = s.stay_code AND t.children_flag = s.children_flag)
"""
