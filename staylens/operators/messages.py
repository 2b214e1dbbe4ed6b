"""Count messages: encoding, decoding, quarantine and the latest count per key.

A count message has a null key and a JSON value such as
``{"count":"9", "hotelKey":"1103709701456_0_0"}``: the count is a quoted
whole number and the key packs hotel, stay code and children flag.  The log
is delivered at least once and a key's counts never fall, so the numeric
maximum per key is its latest count and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.jsonfields import (
    parse_json_object,
    present,
    text_field,
    whole_number_field,
)
from staylens.functions.stays import decode_children, decode_hotel_id, decode_stay_type

# Quarantine reasons, checked in this order.
NOT_JSON = "not_json"
NO_KEY = "no_key"
BAD_COUNT = "bad_count"


def encode_count_messages(counts: DataFrame, count_col: str = "count", key_col: str = "hotelKey") -> DataFrame:
    """``key, value`` rows ready for the count topic: null key, JSON value with a quoted count."""
    value = F.to_json(
        F.struct(
            F.col(count_col).cast("string").alias("count"),
            F.col(key_col).alias("hotelKey"),
        )
    )
    return counts.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def _objects(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, with that object as ``_doc``."""
    return messages.select("*", present(parse_json_object("value"), "_doc"))


def decode_count_messages(messages: DataFrame) -> DataFrame:
    """One row per message whose value is a JSON object: log position, count and key.

    ``count`` is null unless the field is a string of decimal digits or a
    JSON integer; ``hotelKey`` is null unless it is a JSON string.
    """
    doc = F.col("_doc")
    return (
        _objects(messages.select("log_partition", "log_offset", "value"))
        .select(
            "log_partition",
            "log_offset",
            whole_number_field(doc, "count", "bigint", signed=False).alias("count"),
            text_field(doc, "hotelKey").alias("hotelKey"),
        )
    )


def non_object_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object (truncated, empty, ``null``...), for quarantine."""
    return messages.where(parse_json_object("value").isNull()).select("log_partition", "log_offset", "value")


def malformed_count_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, each with the first reason that applies."""
    doc = F.col("_doc")
    reason = (
        F.when(doc.isNull(), F.lit(NOT_JSON))
        .when(text_field(doc, "hotelKey").isNull(), F.lit(NO_KEY))
        .when(whole_number_field(doc, "count", "bigint", signed=False).isNull(), F.lit(BAD_COUNT))
    )
    return (
        messages.select("log_partition", "log_offset", "value", parse_json_object("value").alias("_doc"))
        .select("log_partition", "log_offset", "value", present(reason, "reason"))
    )


def usable_counts(messages: DataFrame) -> DataFrame:
    """``hotelKey, count`` of messages with a string key and a whole-number count."""
    doc = F.col("_doc")
    return (
        _objects(messages.select("value"))
        .select(
            text_field(doc, "hotelKey").alias("hotelKey"),
            whole_number_field(doc, "count", "bigint", signed=False).alias("count"),
        )
        .where(F.col("hotelKey").isNotNull() & F.col("count").isNotNull())
    )


def latest_count_per_key(messages: DataFrame, name: str = "vCount") -> DataFrame:
    """One row per hotelKey (exact text) with the numeric maximum of its counts."""
    return usable_counts(messages).groupBy("hotelKey").agg(F.max("count").alias(name))


def message_keys(messages: DataFrame) -> DataFrame:
    """Distinct hotelKey strings of messages that are JSON objects with a string key."""
    doc = F.col("_doc")
    return (
        _objects(messages.select("value"))
        .select(text_field(doc, "hotelKey").alias("hotelKey"))
        .where(F.col("hotelKey").isNotNull())
        .distinct()
    )


def decode_visit_keys(keys: DataFrame, key_col: str = "hotelKey") -> DataFrame:
    """Adds ``hotel_id``, ``visit_type`` and ``children`` decoded by position from the key."""
    k = F.col(key_col)
    return keys.withColumns(
        {
            "hotel_id": decode_hotel_id(k),
            "visit_type": decode_stay_type(k),
            "children": decode_children(k),
        }
    )

