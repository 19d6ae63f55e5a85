"""The operators applied to a folder of stored tables.

Every function takes a session and the folder that holds the tables as
Parquet, runs one operator over its whole table and returns one row per
document, page, query or piece.  Tokenizer files are taken from the folder in
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import bpe, jaccard, language, lines, neighbours, packing, pages, privacy, quality, search, toxicity


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A fixed part of the documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = _read(spark, folder, "documents")
    model = language.train_language_model(docs.where(_fold(5) != 0))
    return language.identify_language(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labels."""
    docs = _read(spark, folder, "documents")
    model = toxicity.train_toxicity_model(docs, _read(spark, folder, "labels").where(_fold(3) != 1))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return jaccard.near_duplicate_groups(_read(spark, folder, "documents"), words_per_shingle=3, percent=90)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.quality_verdicts(_read(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, by kind and position."""
    docs = _read(spark, folder, "documents")
    found = docs.select("doc_id").join(privacy.find_personal_data(docs), F.col("doc_id") == F.col("doc"), "left")
    spans = F.coalesce("spans", F.expr("array()").cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>"))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda x: x["kind"] != "term")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    packed = packing.pack_documents(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of their decoded text."""
    file = _tokenizer("word_bpe_49k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(_read(spark, folder, "documents"), file), file)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    texts = pages.extract_main_text(_read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses, and a checksum of the rest."""
    kept = lines.drop_repeated_lines(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to every benchmark item."""
    return search.search_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
