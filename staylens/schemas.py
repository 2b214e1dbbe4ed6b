"""Declared schemas at the edges: landed booking files, JSON lines, messages, results."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a landed booking record.
BOOKING_FIELDS = (
    ("id", T.LongType()),
    ("user_id", T.IntegerType()),
    ("srch_ci", T.StringType()),
    ("srch_co", T.StringType()),
    ("srch_adults_cnt", T.IntegerType()),
    ("srch_children_cnt", T.IntegerType()),
    ("hotel_id", T.LongType()),
)
BOOKING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BOOKING_FIELDS])

# A count message as written to the count topic: null key, JSON text value.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType(), True), T.StructField("value", T.StringType(), True)]
)

# The labelled visit results table, in its column order.
RESULTS_COLUMNS = ("hotel_id", "visit_type", "children", "vCounts")
RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("hotel_id", T.StringType(), True),
        T.StructField("visit_type", T.StringType(), True),
        T.StructField("children", T.StringType(), True),
        T.StructField("vCounts", T.LongType(), True),
    ]
)
