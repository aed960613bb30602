"""The text operators over a folder of tables, each over its whole table.

Every function takes a session and the folder that holds ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from encore.llm.archives import read_archives, write_archives
from encore.llm.decontamination import find_contamination
from encore.llm.fill_in_middle import fill_in_middle, restore_texts
from encore.llm.language import identify_language
from encore.llm.main_text import extract_main_text
from encore.llm.near_duplicates import near_duplicates
from encore.llm.neighbours import nearest_neighbours
from encore.llm.packing import pack_documents
from encore.llm.quality import score_quality
from encore.llm.repeated_passages import remove_repeated_passages
from encore.llm.sharding import assign_shards
from encore.llm.tables import read_table
from encore.llm.token_ids import decode_ids, encode_texts
from encore.session import scratch_path


def fold(id_col: str, folds: int) -> Column:
    """A stable fold of each id, from the checksum of its decimal text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three of four folds; the third fold is held out."""
    held_out = fold("doc_id", 4) == 2
    found = identify_language(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records that the archives then hold."""
    archives = write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "warc"))
    return read_archives(archives).drop("url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of each document lie in training sequences, without the tokens."""
    return pack_documents(read_table(spark, folder, "documents"), with_tokens=False)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_hash")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from four of five folds of the labels."""
    held_out = fold("doc_id", 5) == 0
    found = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                          ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document."""
    return assign_shards(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")


def middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of each document's fill-in-the-middle text, with checksums of it and of the restored text."""
    found = fill_in_middle(read_table(spark, folder, "documents")).withColumn("output_sha256", F.sha2("output", 256))
    return restore_texts(found).withColumn("restored_sha256", F.sha2("text", 256)).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with checksums of its ids and of the text decoded from them."""
    found = decode_ids(encode_texts(read_table(spark, folder, "documents")))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
