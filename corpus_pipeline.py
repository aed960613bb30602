"""From raw documents to packed training sequences.

``run`` applies the stages in order. The result of each is written as Parquet and read again as
the documents of the next one, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.llm.decontamination import find_contamination
from encore.llm.language import UNKNOWN, identify_language
from encore.llm.near_duplicates import near_duplicates
from encore.llm.packing import pack_documents
from encore.llm.queries import fold
from encore.llm.repeated_passages import remove_repeated_passages
from encore.llm.tables import materialise, original_rows, read_table


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those without letters."""
    found = identify_language(docs, fold("doc_id", 4) != 2, carry=True)
    return original_rows(found.where(F.col("lang_pred") != UNKNOWN), docs, "text")


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate class, once if it is repeated."""
    key = "kept"
    while key in docs.columns:
        key += "_"
    kept = materialise(near_duplicates(docs).where("doc_id <=> class_id")
                       .select(F.struct("doc_id", "text_hash").alias(key)).distinct(), "kept")
    own = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return own.join(kept, key).dropDuplicates([key]).select([F.col(f"`{c}`") for c in docs.columns])


def with_length(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document holds; drop documents of which nothing is left."""
    found = remove_repeated_passages(docs, carry=True).where("n_removed = 0 OR n_removed < n_words")
    return with_length(original_rows(found, docs, "kept_text"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more; cut long passages from the others."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), carry=True)
    return with_length(original_rows(found.where("NOT contaminated"), docs, "clean_text"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training."""
    return pack_documents(docs)


STAGES = [
    ("language", with_known_language),
    ("near_duplicates", one_of_each_class),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
