"""Data checks on the booking sources: invalid dates and repeated booking ids.

Findings are ordinary DataFrames, so a job can write them to a quarantine
or validation table (see :mod:`staylens.sources.results`) and keep the
main path running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import is_invalid_date_text

DATE_COLUMNS = ("srch_ci", "srch_co")


def invalid_booking_dates(bookings: DataFrame, source_table: str) -> DataFrame:
    """One row per booking and date column holding a present but invalid date.

    Columns: ``source_table, id, column_name, value`` (the value as stored).
    A single scan serves both columns: rows with any bad date are kept,
    then unpacked into one row per bad column.
    """
    flagged = bookings.select("id", *DATE_COLUMNS).where(
        is_invalid_date_text("srch_ci") | is_invalid_date_text("srch_co")
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("value"),
                is_invalid_date_text(c).alias("bad"),
            )
            for c in DATE_COLUMNS
        ]
    )
    return (
        flagged.select("id", F.inline(entries))
        .where(F.col("bad"))
        .select(F.lit(source_table).alias("source_table"), "id", "column_name", "value")
    )


def repeated_ids(
    records: DataFrame,
    source_table: str,
    file_col: str | None = None,
    ignore: tuple[str, ...] = (),
) -> DataFrame:
    """Ids occurring in more than one row, with copies, files and whether the copies agree.

    ``identical`` compares every column except ``file_col`` and ``ignore``
    (nulls equal).  The ids are counted first with an 8-byte shuffle; only
    the rows of repeated ids go on to the full-row comparison, joined back
    with a semi join that adaptive execution broadcasts when the repeated
    set is small.
    """
    compared = [c for c in records.columns if c != file_col and c not in ignore]
    repeated = (
        records.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    rows = records.join(repeated.select("id"), "id", "left_semi")
    row = F.struct(*[F.col(c) for c in compared])
    files = F.count_distinct(file_col) if file_col else F.lit(None).cast("long")
    return (
        rows.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            files.alias("files"),
            F.min(row).eqNullSafe(F.max(row)).alias("identical"),
        )
        .select(F.lit(source_table).alias("source_table"), "id", "copies", "files", "identical")
    )


# Columns that describe a landed file rather than its records.
FILE_COLUMNS = ("file_name", "landed_at")

# A landed file is late when it arrives this long after its newest booking.
DEFAULT_MAX_DELAY_HOURS = 12.0


def _file_summaries(feed: DataFrame) -> DataFrame:
    columns = [F.col(c) for c in feed.columns if c not in FILE_COLUMNS]
    # A hash skips nulls, so each column also says whether it is null.
    record = F.struct(*columns, *(c.isNull() for c in columns))
    as_number = "decimal(38,0)"
    return feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("landed_at"),
        F.max("date_time").alias("newest_booking"),
        F.sum(F.xxhash64(record).cast(as_number)).alias("_fp1"),
        F.sum(F.xxhash64(F.lit("second"), record).cast(as_number)).alias("_fp2"),
    )


def relanded_files(feed: DataFrame) -> DataFrame:
    """Landed files whose records repeat a file that landed earlier under another name.

    Files are grouped by content: the row count and two order-independent
    sums of 64-bit record hashes (file name and landing time excluded).  In
    each group of two or more files, every file but the first landed (by
    landing time, then name) is listed with the file it repeats.  Groups are
    found by aggregation and joined back to the files, so even a file landed
    very many times never puts its copies into one window.
    """
    content = ["rows", "_fp1", "_fp2"]
    files = _file_summaries(feed)
    groups = (
        files.groupBy(*content)
        .agg(F.count(F.lit(1)).alias("_copies"), F.min(F.struct("landed_at", "file_name")).alias("_first"))
        .where(F.col("_copies") > 1)
    )
    return (
        files.join(groups, content, "inner")
        .where(F.col("file_name") != F.col("_first.file_name"))
        .select(
            "file_name",
            "landed_at",
            "rows",
            F.col("_first.file_name").alias("first_file_name"),
            F.col("_first.landed_at").alias("first_landed_at"),
        )
    )


def late_files(feed: DataFrame, max_delay_hours: float = DEFAULT_MAX_DELAY_HOURS) -> DataFrame:
    """Landed files that arrived more than ``max_delay_hours`` after their newest booking."""
    delay = F.timestamp_diff("MICROSECOND", F.col("newest_booking"), F.col("landed_at")) / F.lit(3.6e9)
    return (
        _file_summaries(feed)
        .select("file_name", "rows", "newest_booking", "landed_at", delay.alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(float(max_delay_hours)))
    )
