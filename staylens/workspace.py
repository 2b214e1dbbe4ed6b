"""Where jobs keep state, checkpoints and tables they write.

Everything a job writes for later runs (stream checkpoints, the history
seed, message logs, results and quarantine tables) lives under one shared
folder.  By default that is the folder the cluster names in
``spark.checkpoint.dir``, which must be reachable from every executor; a
machine-local temporary folder would be lost with its executor.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when no shared folder is configured for job state."""


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def slug(text: str) -> str:
    """A folder-safe name for a path or label; different texts have different names."""
    readable = re.sub(r"[^A-Za-z0-9_.-]+", "_", text.strip("/"))[-60:]
    return f"{readable}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return posixpath.join(work_root(spark), "staylens", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it has no folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_path(spark, "rdd-checkpoints"))


def write_once(rows: DataFrame, path: str) -> bool:
    """Writes ``rows`` as the Parquet folder ``path`` unless it exists, whole or not at all.

    Returns whether this call made the folder.  The rows go to a private
    folder beside it, which is renamed into place in one step: a crashed or
    concurrent writer never leaves a partial table.
    """
    spark = rows.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    final = hadoop_path(path)
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(final):
        return False
    staging = posixpath.join(posixpath.dirname(path), f"_writing-{uuid.uuid4().hex}")
    rows.write.parquet(staging)
    made = fs.rename(hadoop_path(staging), final)
    if not made and not fs.exists(final):
        raise RuntimeError(f"could not write {path}")
    return made


def remove_made(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
