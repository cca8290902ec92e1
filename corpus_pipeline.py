"""Training corpus from raw documents: good quality, known language, no near-duplicates, packed.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns what the next one
reads; ``run`` stores every step's result and reads it back, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import language_id, near_duplicates, packing, quality
from transitlake.llm.jobs import rank_file, read
from transitlake.storage import scratch_table

LEAST_QUALITY = 0.3


def _set_aside(docs: DataFrame) -> list[Column]:
    """All columns of the documents under numbers, so that none can clash with what a stage adds."""
    return [F.col(f"`{name}`").alias(f"kept_{i}") for i, name in enumerate(docs.columns)]


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' own columns again."""
    return found.select(*(F.col(f"kept_{i}").alias(name) for i, name in enumerate(docs.columns)))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model, fitted on the folder's labels, doesn't reject.

    A null text is scored like an empty one.  Columns return as they came, whatever their names.
    """
    model = quality.learn(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return _restored(quality.classify(docs, model, *_set_aside(docs)).where(f"score >= {LEAST_QUALITY}"), docs)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told, by dictionaries learned from the documents themselves.

    A text that is null or has no letter has no language.  Columns return as they came, whatever their names.
    """
    return _restored(language_id.identify(docs, language_id.learn(docs), *_set_aside(docs)).where("accepted"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest doc_id.

    Rows are told apart by numbers of their own, so a doc_id may be null or repeated: different texts are
    all kept, whatever their doc_id.  A doc_id that is null comes after all others.  Texts without a word have
    no duplicates.  Columns return as they came, whatever their names.
    """
    # Stored, so that every later read sees the same numbers.
    rows = scratch_table(docs.select(F.monotonically_increasing_id().alias("row_number"), *_set_aside(docs)), "numbered")
    key, text = (f"kept_{docs.columns.index(name)}" for name in ("doc_id", "text"))
    groups = near_duplicates.components(rows.select(F.col("row_number").alias("doc_id"), F.col(text).alias("text")), width=5, percent=80)
    members = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(
        rows.select("row_number", F.col(key).alias("doc_id")), "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_number")
    return _restored(rows.join(kept, "row_number", "left_semi"), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of tokens that keep to the mixture of sources.

    A null text is packed as an empty one.  Columns other than doc_id, text and source are not read.
    """
    return packing.pack(docs, rank_file())


STAGES = [("quality", good_quality), ("language", known_language), ("near-duplicates", one_of_each), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, folder), name)
    return docs
