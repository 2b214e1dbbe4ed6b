"""Reading the Parquet tables a deployment keeps under one root folder.

Each table is ``<root>/<name>.parquet`` (a file or a partitioned folder).
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
(the history year, the temperature threshold, the landed-file suffix) into
the Parquet scan, and prunes ``year_in=`` folders when the history is
partitioned by year.  A root of the form ``catalog:<schema>`` names a schema
of the session catalog instead of a folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.workspace import slug

BOOKINGS = "bookings"
BOOKING_FEED = "booking_feed"
BOOKING_JSON_LINES = "booking_json_lines"
HOTEL_WEATHER = "hotel_weather"
COUNT_MESSAGES = "count_messages"
VISIT_RESULTS = "visit_results"

# Landed booking files whose name ends like this are accepted by default.
DEFAULT_FILE_SUFFIX = "c000"


# Start of a root that names a catalog schema, such as ``catalog:hotels``.
CATALOG_ROOT = "catalog:"


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table by name, under the folder or in the catalog schema that ``root`` names."""
    if root.startswith(CATALOG_ROOT):
        return read_catalog_table(spark, f"{root.removeprefix(CATALOG_ROOT)}.{name}")
    return spark.read.parquet(table_path(root, name))


def registered(spark: SparkSession, root: str, *names: str) -> str:
    """The root of a catalog schema that holds the named tables of the folder ``root``.

    The tables stay where they are; the catalog only knows them by name.  A
    root that names a schema already is returned as it is.
    """
    if root.startswith(CATALOG_ROOT):
        return root
    schema = f"tables_of_{slug(root).rpartition('-')[2]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for name in names:
        if not spark.catalog.tableExists(f"{schema}.{name}"):
            spark.catalog.createTable(f"{schema}.{name}", table_path(root, name), "parquet")
        spark.catalog.refreshTable(f"{schema}.{name}")
    return CATALOG_ROOT + schema


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """:func:`read_table` as a stream of the table's present and later files."""
    if root.startswith(CATALOG_ROOT):
        return spark.readStream.table(f"{root.removeprefix(CATALOG_ROOT)}.{name}")
    # A stream reads a folder or a pattern: written as a pattern, the path can also be a single file.
    pattern = posixpath.join(root, f"{name}.[p]arquet")
    return spark.readStream.schema(read_table(spark, root, name).schema).parquet(pattern)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog (or a temporary view) by name."""
    return spark.table(name)


def bookings_of_year(bookings: DataFrame, year: int) -> DataFrame:
    """One history year of bookings; prunes the ``year_in`` partition when there is one."""
    return bookings.where(F.col("year_in") == F.lit(year))


def accepted_feed_rows(feed: DataFrame, suffix: str = DEFAULT_FILE_SUFFIX) -> DataFrame:
    """Rows of the landed booking feed whose file name ends in ``suffix`` (case-sensitive)."""
    return feed.where(F.col("file_name").endswith(suffix))
