"""Each operator applied to its whole table, with a digest of what it made.

Functions take the session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm import (collocations, decontaminate, html_text, licenses, near_dedup, packing, quality, repeats,
                           sharding, token_alignment, url_filter, vector_search)

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """Rank file of the tokenizer, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold a benchmark item, and where?"""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one stays?"""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each part of each document lie in the training sequences?"""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is the main text of each web page?"""
    return html_text.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which shard does each document lie, and where with one more shard?"""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules?"""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, going by their url?"""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones?"""
    return repeats.find_repeats(_table(spark, data_dir, "documents")).drop("rest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Under which licences do documents say they are published?"""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words belong together, language by language?"""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors are closest to every hundredth one?"""
    return vector_search.top_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How do the tokens of two vocabularies line up in each document?"""
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
