"""Training-data jobs over the documents, embeddings, labels and pages tables of an input folder.

Every job is ``job(spark, input_folder) -> DataFrame`` and works on all rows of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import (bit_sliced, byte_bpe, html_text, language_id, language_model, lexical_search, multi_index, near_duplicates,
                             packing, quality, sharding, simhash)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the input folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def rank_file() -> str:
    """The byte-level BPE vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, from its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def integer_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest integer inner product with every twentieth vector, exactly."""
    return bit_sliced.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, steps=64)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return multi_index.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from those outside fold 2 of 4."""
    documents = read(spark, folder, "documents")
    held_out = fold(4) == 2
    dictionaries = language_id.learn(documents.where(~held_out))
    return language_id.identify(documents, dictionaries, "doc_id", held_out.alias("held_out"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from labels outside fold 0 of 5; 1 is predicted from a score of 0.3."""
    documents, held_out = read(spark, folder, "documents"), fold(5) == 0
    model = quality.learn(documents, read(spark, folder, "labels").where(~held_out))
    scored = quality.classify(documents, model, "doc_id", held_out.alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 85 % alike."""
    return near_duplicates.components(read(spark, folder, "documents"), width=3, percent=85)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(read(spark, folder, "documents"), 16)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens that keep to the mixture of sources."""
    return packing.pack(read(spark, folder, "documents"), rank_file())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of all documents, learned from those outside fold 0 of 10."""
    return language_model.score(read(spark, folder, "documents"), fold(10) == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    pages = read(spark, folder, "pages")
    return html_text.extract(pages, html_text.learn(pages))


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(read(spark, folder, "documents"), rank_file())


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that each benchmark item's words rank highest."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in at most 3 bits."""
    return simhash.components(read(spark, folder, "documents"), width=3, distance=3)
