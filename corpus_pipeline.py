"""From stored documents to packed training sequences in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before it kept; ``folder`` holds the tables a stage learns from.
:func:`run` writes every stage's result as Parquet and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import jaccard, lines, packing, privacy, toxicity
from crease.session import stage

_REJECTED_FROM = 0.7


def _with_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` following a changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.7 or more."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_toxicity_model(docs, labels)
    return toxicity.score_toxicity(docs, model, score="__toxicity").where(F.col("__toxicity") < _REJECTED_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out long lines that five or more documents hold, but for one."""
    return _with_lengths(lines.drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the most distinct text of each group of near duplicates.

    A repeated line is left in one document only, which may be any of its group;
    the one that still has it has more text.  Ties go to the smallest ``doc_id``.
    """
    groups = stage(jaccard.near_duplicate_groups(docs), "groups")
    fullest = F.max(F.struct("n_shingles", F.bitwise_not("doc_id").alias("last")))
    kept = groups.groupBy("component_id").agg(fullest.alias("best")).select(F.bitwise_not("best.last").alias("doc_id"))
    repeats = stage(groups.join(kept, "doc_id", "left_anti").select("doc_id"), "repeats")
    return jaccard.drop_documents(docs, repeats)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and the words that give it away."""
    return _with_lengths(privacy.remove_personal_data(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
