"""Ranking stay types within each hotel and children group.

Groups hold at most one row per stay type and results run, so the window
partitions stay small however the data grows; the global sort uses range
partitioning.  The tie-break (``visit_type`` ascending, by code point) makes
the numbering deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many rows a report head shows by default.
DEFAULT_HEAD_ROWS = 20

GROUP_COLUMNS = ("hotel_id", "children")


def stay_rank_window(count_col: str = "vCounts", group=GROUP_COLUMNS) -> Window:
    return Window.partitionBy(*group).orderBy(
        F.col(count_col).desc_nulls_last(), F.col("visit_type").asc_nulls_last()
    )


def rank_stay_types(results: DataFrame, count_col: str = "vCounts", group=GROUP_COLUMNS) -> DataFrame:
    """Adds ``rn``: 1 for the most visited stay type of each (hotel_id, children) group.

    Every row is kept, repeated rows included.  ``group`` may name other
    columns that identify the same groups (such as the typed hotel id and
    children flag), so the window can reuse an existing partitioning.
    """
    return results.withColumn("rn", F.row_number().over(stay_rank_window(count_col, group)))


def sort_report(ranked: DataFrame, count_col: str = "vCounts") -> DataFrame:
    """Display order: hotel, children, count ascending (nulls first), then rank descending.

    The most popular type of a group therefore comes last within it.
    """
    return ranked.orderBy(
        F.col("hotel_id").asc_nulls_first(),
        F.col("children").asc_nulls_first(),
        F.col(count_col).asc_nulls_first(),
        F.col("rn").desc(),
    )


def stay_ranking_report(results: DataFrame, view_name: str | None = None) -> DataFrame:
    """Ranked, sorted report; registered as a temporary view when ``view_name`` is given."""
    report = sort_report(rank_stay_types(results))
    if view_name:
        report.createOrReplaceTempView(view_name)
    return report


def report_head(results: DataFrame, n: int = DEFAULT_HEAD_ROWS) -> DataFrame:
    """The first ``n`` rows of the sorted report (a top-n sort, not a full sort)."""
    return stay_ranking_report(results).limit(n)


def most_popular_stay_type(results: DataFrame) -> DataFrame:
    """The first-ranked stay type per (hotel_id, children) group.

    ``rn = 1`` over a window lets Spark keep only each group's top row per
    task before the shuffle.
    """
    return (
        rank_stay_types(results)
        .where(F.col("rn") == 1)
        .select("hotel_id", "children", "visit_type", "vCounts")
    )
