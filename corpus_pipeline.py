"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables. Its result is written as Parquet and read again, so a lost
executor never repeats an earlier stage.

Documents have ``doc_id``, ``text``, ``source`` and ``n_chars``; any further
columns, whatever their names, are passed on. Stages treat a null text as
empty. A row without ``doc_id`` counts as a document of its own in the near
duplicates, and otherwise rows that share an id, or lack one, share their
fate. Without documents, every stage gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm import decontaminate, near_dedup, packing, quality, repeats
from editpulse.llm.queries import vocabulary_path
from editpulse.llm.words import saved

# Documents with at least this share of their shingles in common are near copies.
NEAR_PERCENT = 80


def _packed(docs: DataFrame, *names: str) -> DataFrame:
    """Each document as one struct ``row``, so that no column's name can clash; ``names`` also stand alone."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *names)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but those with one of ``ids``; a null id among them counts too."""
    ids = ids.select(F.col("doc_id").alias("gone")).distinct()
    return _packed(docs).join(ids, F.col("row.doc_id").eqNullSafe(F.col("gone")), "left_anti").select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.with_verdict(_packed(docs, "text"), docs, labels).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_dedup.near_duplicates(docs, NEAR_PERCENT).where("not kept"))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of earlier documents; documents with nothing left go."""
    found = (repeats.find_repeats(docs).where("rest is not null")
             .select("doc_id", "rest").dropDuplicates(["doc_id"]))
    changed = {"text": F.col("rest"), "n_chars": F.length("rest").cast(docs.schema["n_chars"].dataType)}
    row = F.col("row")
    return (_packed(docs).join(found, F.col("row.doc_id") == F.col("doc_id"), "left")
            .where(F.col("rest").isNull() | F.col("rest").rlike(r"[^ \t-\r]"))
            .select(*[(F.when(F.col("rest").isNotNull(), changed[c]).otherwise(row[c]) if c in changed else row[c]).alias(c)
                      for c in docs.columns]))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def packing_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the training sequences, with their token ids."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
