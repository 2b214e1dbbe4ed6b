"""The results table kept current from a stream of count messages.

The table is split into parts by a hash of the group.  Each micro-batch merges
its largest counts into the parts that hold its groups and rewrites only those
in which a count rose.  Only new messages are read, and since a group keeps the
largest count it has ever had, replayed, stale or reordered messages change
nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.plans.results import GROUP_COLUMNS, visit_result_rows
from staylens.schemas import RESULTS_COLUMNS
from staylens.workspace import remove_made, write_once

# Parts of a table: about 10 MB each for a million hotels, and as many folders.
RESULTS_PARTS = 64
# The table property that holds a table's number of parts.
_PARTS = "staylens.parts"


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64(*GROUP_COLUMNS), F.lit(parts)).cast("int").alias("part")


def create_current_results(
    spark: SparkSession, name: str, location: str, rows: DataFrame, parts: int = RESULTS_PARTS
) -> None:
    """Creates a results table in parts at ``location``, with the largest count of each group in ``rows``."""
    spark.sql(
        f"CREATE TABLE {name} (hotel_id STRING, visit_type STRING, children STRING, vCounts BIGINT, part INT) "
        f"USING parquet OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY (part) "
        f"LOCATION '{location}' TBLPROPERTIES ('{_PARTS}' = '{parts}')"
    )
    largest = rows.groupBy(*GROUP_COLUMNS).agg(F.max("vCounts").alias("vCounts"))
    largest.select(*RESULTS_COLUMNS, _part(parts)).repartition("part").write.insertInto(name, overwrite=True)


def current_results(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table made by :func:`create_current_results`, as they are now."""
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*RESULTS_COLUMNS)


class ResultsMerger:
    """``foreachBatch`` handler that merges count messages into a results table in parts.

    The merged parts are first written to a folder of the micro-batch under
    ``work``.  Should the run stop while parts are being replaced, the repeated
    micro-batch finds that folder and puts all of them in place.
    """

    def __init__(self, table: str, work: str):
        self.table = table
        self.work = work

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        merged = posixpath.join(self.work, f"merged-{batch_id:09d}")
        new = visit_result_rows(messages).persist()
        try:
            made = write_once(self._merged(new), merged)
        finally:
            new.unpersist()
        rows = spark.read.parquet(merged)
        risen = [r.part for r in rows.where("risen").select("part").distinct().collect()]
        if risen:
            kept = rows.where(F.col("part").isin(risen)).select(*RESULTS_COLUMNS, "part")
            kept.repartition("part").write.insertInto(self.table, overwrite=True)
            spark.catalog.refreshTable(self.table)
        if made:
            remove_made(spark, merged)

    def _merged(self, new: DataFrame) -> DataFrame:
        """All rows of the parts that ``new`` falls in, and whether each group's count has risen."""
        spark = new.sparkSession
        found = spark.sql(f"SHOW TBLPROPERTIES {self.table}").where(F.col("key") == _PARTS).first()
        if found is None:
            raise ValueError(f"{self.table} is not a results table in parts")
        parts = int(found.value)
        new = new.select(*RESULTS_COLUMNS, _part(parts))
        touched = [r.part for r in new.select("part").distinct().collect()]
        both = spark.table(self.table).where(F.col("part").isin(touched)).withColumn("old", F.lit(True)).unionByName(
            new.withColumn("old", F.lit(False))
        )
        largest = lambda old: F.max(F.when(F.col("old") == old, F.col("vCounts")))
        rises = F.coalesce(largest(False) > largest(True), largest(False).isNotNull()) | ~F.bool_or("old")
        return both.groupBy(*GROUP_COLUMNS, "part").agg(F.max("vCounts").alias("vCounts"), rises.alias("risen"))


def start_results(
    messages: DataFrame, table: str, work: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Starts merging a stream of count messages into a table made by :func:`create_current_results`.

    A restart with the same ``checkpoint`` and ``work`` folder reads only
    messages that are new.  ``trigger`` takes ``DataStreamWriter.trigger``
    arguments (every 10 s by default).
    """
    return (
        messages.writeStream.foreachBatch(ResultsMerger(table, work))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
