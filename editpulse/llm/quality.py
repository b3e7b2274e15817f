"""Quality rules: fixed checks on repetition and length, then a language-model
style score of how much a text resembles trusted documents.

The score compares two multinomials over hashed n-grams, one of trusted documents
and one of the whole corpus. The n-grams are single whole words: longer ones are
too rare in trusted texts to tell unusual documents from new ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.words import computed, constant_array, positions, words

BUCKETS = 1 << 14
TRUSTED_SAMPLE = 20_000
MIN_SCORE = -0.2
MIN_WORDS = 50
# Strength of the belief, in n-grams, that trusted texts are like all others.
PRIOR = 10_000


def repeated_word_count(w: Column) -> Column:
    """Words lying in a three-word window that the text holds twice or more.

    The window hashes are sorted with their places. Equal neighbours are
    repeats, and each repeat adds the words its predecessor did not cover.
    """
    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = F.transform(F.array(placed), lambda s: F.filter(
            s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))[0]
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda acc, p: F.struct(p.alias("last"), (acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    windows = F.transform(positions(F.size(w) - 2),
                          lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.transform(F.array(windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(count(h)))[0]


def base_rules(text: Column, w: Column) -> dict[str, Column]:
    """Counts that describe a text, and whether it fails on length or repetition."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_word_count(w).cast("long"),
    }


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def fit_weights(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket: trusted texts against all.

    Counts cover every document. The trusted side is a sample of at most
    ``TRUSTED_SAMPLE`` documents labelled as good, the same on every run. One
    row per bucket reaches the driver. Without trusted documents all are 0.
    """
    trusted = (labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull())
               .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_SAMPLE)
               .withColumn("trusted", F.lit(1)))
    texts = (docs.select("doc_id", words(F.col("text")).alias("w"))
             .join(F.broadcast(trusted), "doc_id", "left"))
    grams = (texts.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode("w").alias("word"))
             .select("trusted", _bucket(F.col("word")).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("trusted").alias("good")).collect()
    n, good = sum(r["n"] for r in counts), sum(r["good"] for r in counts)
    weights = [0.0] * BUCKETS
    if good:
        for r in counts:
            usual = r["n"] / n
            weights[r["bucket"]] = math.log((r["good"] + PRIOR * usual) / (good + PRIOR) / usual)
    return weights


def likeness(w: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio per n-gram; 0 for a text without words."""
    table = constant_array(weights, "double")
    total = F.aggregate(w, F.lit(0.0), lambda acc, word: acc + F.get(table, _bucket(word)))
    return F.when(F.size(w) > 0, total / F.size(w)).otherwise(F.lit(0.0))


def judge_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Every document with its counts, score and verdict.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (1: trusted). Result: one row per input row with ``doc_id``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``. A document
    fails the fixed rules with fewer than 50 words, or with more than half of
    its words in repeated windows; it is kept when it passes them and scores at
    least ``min_score``. A null text counts as empty and fails.
    """
    return with_verdict(docs.select("doc_id", "text"), docs, labels, min_score).drop("text")


def with_verdict(rows: DataFrame, docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``rows`` (with ``text``) and the columns of :func:`judge_quality`, judged by weights of ``docs``."""
    weights = fit_weights(docs, labels)
    w = F.col("_words")
    out = computed(rows, {"_words": words(F.col("text"))})
    out = computed(out, base_rules(F.col("text"), w) | {"score": likeness(w, weights)}).drop("_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (out.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))
