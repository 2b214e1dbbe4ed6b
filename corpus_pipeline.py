"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the columns of ``documents``; the last returns the pieces
of documents in each training sequence.  Every stage's result is written as
Parquet and read again for the next; a stage's working tables go once the
stage after it has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import exact_dedup, jobs, packing, paragraphs, quality, simhash
from staylens.llm.work import pipeline_stage, written
from staylens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    with pipeline_stage(spark):
        return quality.good_documents(docs, jobs.quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    with pipeline_stage(spark):
        return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    with pipeline_stage(spark):
        return simhash.one_of_each_group(docs, shingle=3, distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already."""
    with pipeline_stage(spark):
        return paragraphs.without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens, similar documents side by side."""
    with pipeline_stage(spark):
        return packing.packed_sequences(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
