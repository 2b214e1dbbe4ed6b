"""Helpers that the corpus operators share: written intermediate tables and text access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.workspace import WorkspaceNotConfigured, fresh_path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, or in the warehouse where that is unset."""
    try:
        return fresh_path(spark, "llm", name)
    except WorkspaceNotConfigured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_work")
        return fresh_path(spark, "llm", name)


#: Tables that the open pipeline stage has made, and those of the stage before it.
_stage: dict[str, list[str] | None] = {"open": None, "before": None}


@contextmanager
def pipeline_stage(spark: SparkSession) -> Iterator[None]:
    """Remove the tables :func:`written` inside once the stage after this one has run.

    By then the later stage has stored its own input, so nothing reads them.
    """
    _stage["open"] = []
    try:
        yield
    finally:
        made, _stage["open"] = _stage["open"], None
    for path in _stage["before"] or []:
        old = spark._jvm.org.apache.hadoop.fs.Path(path)
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
    _stage["before"] = made


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, read by any later job."""
    path = scratch_path(df.sparkSession, name)
    if _stage["open"] is not None:
        _stage["open"].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(df: DataFrame, name: str) -> Column:
    """The column of that exact name, whatever dots or backticks it holds."""
    return df["`" + name.replace("`", "``") + "`"]


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number for each row (written), and the new column's name."""
    name = "row"
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def id_and_text(docs: DataFrame, id_col: str, text_col: str, row_col: str | None = None) -> DataFrame:
    """``row`` (unique), ``doc_id`` and ``text`` of every document; other columns are left out.

    ``row_col`` names a column that numbers the rows already.
    """
    return docs.select(
        (column(docs, row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        column(docs, id_col).cast("long").alias("doc_id"),
        column(docs, text_col).cast("string").alias("text"),
    )


def text_bytes(values: pa.Array) -> list[bytes]:
    """UTF-8 bytes of an Arrow text column; null is empty."""
    return [text or b"" for text in values.cast(pa.binary()).to_pylist()]


def slices(
    batches: Iterator[pa.RecordBatch], text_col: str, rows: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``rows`` rows and about ``size`` bytes of text."""
    for batch in batches:
        start = used = 0
        lengths = pc.binary_length(batch.column(text_col)).to_pylist()
        for i, length in enumerate(lengths):
            if i > start and (i - start >= rows or used + (length or 0) > size):
                yield batch.slice(start, i - start)
                start, used = i, 0
            used += length or 0
        if len(lengths) > start:
            yield batch.slice(start)
