"""Ready-to-run corpus jobs over the tables kept under one root folder.

Each takes a ``SparkSession`` and the folder holding ``documents.parquet`` and
the other tables, runs one operator over the whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import bpe, exact_dedup, katz, language_id, packing, paragraphs, quality, repeated_lines, simhash
from staylens.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """crc32 of ``doc_id`` as text modulo ``divisor``: a fixed split of documents into folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def quality_model(spark: SparkSession, root: str) -> tuple:
    """A model of ``labels.quality`` that leaves the held-out third of the documents aside."""
    labels = read_table(spark, root, "labels").where(id_remainder(3) != 1)
    return quality.train(read_table(spark, root, "documents"), labels)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those that no training used."""
    scores = quality.scored(read_table(spark, root, "documents"), quality_model(spark, root))
    return scores.select(
        "doc_id",
        (id_remainder(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of byte-level BPE ids of every document, with digests of ids and decoded text."""
    return bpe.round_trips(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays of each document's equal texts."""
    return exact_dedup.exact_copies(read_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_copies(read_table(spark, root, "documents"), shingle=3, distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of a passage that other documents, or other lines, hold too."""
    found = paragraphs.repeated_passages(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "paragraph",
        "start",
        "end",
        "words",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("keep.paragraph").alias("keep_paragraph"),
        "kept",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of a document in the sequences of 4096 tokens, with a checksum of its ids."""
    return packing.packed_sequences(
        read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2
    ).drop("ids")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a Katz model of all but the held-out documents."""
    docs = read_table(spark, root, "documents")
    scores = katz.scored(docs, katz.train(docs.where(id_remainder(7) != 2)))
    return scores.select(
        "doc_id",
        (id_remainder(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, by a text model fitted on labelled documents."""
    model = language_id.train(read_table(spark, root, "documents"))
    return language_id.identified(read_table(spark, root, "pages"), model)


def first_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, those that an earlier one holds already, and a digest of the rest."""
    found = repeated_lines.keep_bitmaps(read_table(spark, root, "documents"))
    left = F.coalesce(repeated_lines.kept_text("text", "keep"), F.lit(""))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(left, 256).alias("kept_sha256"))
