"""Per-booking transforms: projection, nights, stay class, children flag, visit key.

All are narrow ``DataFrame -> DataFrame`` projections made of built-in
expressions, so they fuse into the scan's whole-stage codegen and work the
same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import nights_between
from staylens.functions.stays import (
    children_flag,
    encode_visit_key,
    stay_code,
    stay_label,
)

# Columns the stay logic needs, found by name in any booking layout.
BOOKING_KEY_COLUMNS = ("id", "hotel_id", "srch_children_cnt", "srch_ci", "srch_co")


def project_bookings(bookings: DataFrame, columns=BOOKING_KEY_COLUMNS) -> DataFrame:
    """Hotel, child count and dates (plus id) taken by name from a booking table.

    Works on the wide history layout and on the narrower landed-file layout
    alike; values are unchanged.
    """
    return bookings.select(*columns)


def with_nights(bookings: DataFrame, name: str = "nights", strict: bool = False) -> DataFrame:
    """Adds check-out minus check-in in days; null if either date is null or invalid.

    ``strict`` fails the job on a booking whose two present dates are not both valid.
    """
    return bookings.withColumn(name, nights_between("srch_ci", "srch_co", strict))


def with_children_flag(bookings: DataFrame) -> DataFrame:
    """Adds ``children_flag``: ``"1"`` when the child count is above zero, else ``"0"``."""
    return bookings.withColumn("children_flag", children_flag("srch_children_cnt"))


def with_stay_class(bookings: DataFrame, nights: str = "nights", strict: bool = False) -> DataFrame:
    """Adds ``stay_code`` and ``children_flag`` (adds ``nights`` first if absent).

    Without ``strict`` an invalid date makes an incorrect stay; with it the job fails.
    """
    if nights not in bookings.columns:
        bookings = with_nights(bookings, nights, strict)
    return bookings.withColumns(
        {"stay_code": stay_code(nights), "children_flag": children_flag("srch_children_cnt")}
    )


def classify_stays(bookings: DataFrame) -> DataFrame:
    """Each booking's stay code, stay label and children flag."""
    return with_stay_class(bookings).select(
        "id", "stay_code", stay_label("stay_code").alias("stay_type"), "children_flag"
    )


def with_visit_key(bookings: DataFrame, name: str = "hotelKey") -> DataFrame:
    """Adds the packed visit key ``<hotel>_<stay code>_<children flag>``."""
    classified = with_stay_class(bookings)
    return classified.withColumn(
        name, encode_visit_key("hotel_id", "stay_code", "children_flag")
    )


def visit_keys(bookings: DataFrame) -> DataFrame:
    """Each booking's id and packed visit key."""
    return with_visit_key(bookings).select("id", "hotelKey")


def stay_lengths(bookings: DataFrame) -> DataFrame:
    """Each booking's id, dates as stored and nights."""
    return with_nights(bookings).select("id", "srch_ci", "srch_co", F.col("nights").cast("int"))


def children_flags(bookings: DataFrame) -> DataFrame:
    """Each booking's id and children flag."""
    return with_children_flag(bookings).select("id", "children_flag")
