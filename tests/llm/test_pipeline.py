"""Every stage of the corpus pipeline on made-up documents with odd rows and column names that operators use themselves."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline
from editpulse.llm import packing
from editpulse.llm.queries import vocabulary_path

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, kept string, "
          "rest string, _id string, row string, gone string, missing string")
EXTRA = ("s", "n", "k", "r", "i", "w", "g", "m")
rng = random.Random(9)


def prose(n: int) -> list[str]:
    return ["".join(rng.choices(["ta", "ri", "mo", "ne", "su", "ka"], k=rng.randint(2, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Clean documents 0 to 29; 40 near 0, 41 with a passage of 1, 42 with benchmark item 7; the rest is odd."""
    texts = {i: prose(120) for i in range(30)}
    item = prose(40)
    texts[40] = texts[0][:60] + ["other"] + texts[0][61:]
    texts[41] = prose(70) + texts[1][10:75] + prose(70)
    texts[42] = prose(80) + item + prose(80)
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(50, None), (51, ""), (52, "short"), (52, "short"), (None, " ".join(prose(120)))]
    root = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(i, t, "en", "web", len(t or ""), *EXTRA) for i, t in rows], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("stage, gone", [
    (corpus_pipeline.quality_rules, {50, 51, 52}), (corpus_pipeline.near_duplicates, {40, 52}),
    (corpus_pipeline.repeated_passages, set()), (corpus_pipeline.benchmark_decontamination, {42})])
def test_stage_drops_only_what_it_should(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0
    rows = left.collect()
    before = {r.doc_id for r in docs.collect()}
    assert before - {r.doc_id for r in rows} <= gone and not {40, 42, 50, 51} & gone & {r.doc_id for r in rows}
    assert {tuple(r)[5:] for r in rows} == {EXTRA}
    if stage is corpus_pipeline.repeated_passages:
        cut = {r.doc_id: r for r in rows}
        assert len(cut[41].text.split()) == 140 and cut[41].n_chars == len(cut[41].text) and len(cut[1].text.split()) == 120


def test_whole_pipeline_packs_clean_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {*range(30), 41, None}


def test_large_ids_survive_next_to_a_missing_one(spark):
    large = (1 << 53) + 1
    docs = spark.createDataFrame([(large, "a b", "x"), (None, "c", "x")], "doc_id long, text string, source string")
    assert {r.doc_id for r in packing.pack_documents(docs, vocabulary_path()).collect()} == {large, None}
