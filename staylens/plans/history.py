"""A finished year of landed bookings and raw JSON lines as one partition of the history.

Once a year is over, its records come from two places: the files that the
stream has read and the raw lines of the JSON source.  Loaded once per booking
id, they are the next year's history, from which its visit counts are seeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.schemas import BOOKING_SCHEMA
from staylens.sources.tables import DEFAULT_FILE_SUFFIX, accepted_feed_rows


def year_records(feed: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """One row per booking id of both sources, the seven booking fields and ``year_in``.

    ``lines`` are JSON lines with their typed fields and ``line_id``.  The feed's record
    stands where both have an id: the first to land, at the same time the first
    by file name; else that of the first line.  All fields come from one record.
    One shuffle by id over both sources.
    """
    fields = BOOKING_SCHEMA.names
    place = lambda source, landed, name, line: F.struct(
        F.lit(source).alias("source"), landed.alias("landed_at"), name.alias("file_name"), line.alias("line_id")
    )
    landed = accepted_feed_rows(feed).select(
        *fields, place(0, F.col("landed_at"), F.col("file_name"), F.lit(None).cast("long")).alias("place")
    )
    nothing = F.lit(None).cast(feed.schema["landed_at"].dataType), F.lit(None).cast("string")
    read = lines.select(*fields, place(1, *nothing, F.col("line_id")).alias("place"))
    return (
        landed.unionByName(read).where(F.col("id").isNotNull())
        .groupBy("id").agg(F.min_by(F.struct(*fields), "place").alias("record"))
        .select("record.*", F.lit(year).alias("year_in"))
    )


def load_year(records: DataFrame, history: str) -> None:
    """Replaces the partitions of ``records``' years in the history folder; other years stay as they are."""
    (
        records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_in").parquet(history)
    )


HISTORY_YEAR_LOAD_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(BOOKING_SCHEMA.names)}, 2017 AS year_in FROM (
    SELECT *, 0 AS source, landed_at AS landed, file_name AS name, 0 AS line FROM booking_feed
    WHERE file_name LIKE '%%{DEFAULT_FILE_SUFFIX}'
    UNION ALL BY NAME SELECT *, 1 AS source, NULL AS landed, NULL AS name, line_id AS line FROM (%s) l) r
  WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY source, landed, name, line) = 1) o
"""
