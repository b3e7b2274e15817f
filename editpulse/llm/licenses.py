"""Find licence notices in texts by diagonal voting.

Every run of four words of a text is joined with the runs of known notices. A
match votes for the diagonal (place in the text minus place in the notice) on
which it lies. Votes on neighbouring diagonals belong to one copy with small
edits, and a copy counts when it covers enough of its notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.words import ascii_lower, computed, constant_rows, positions, words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 4
MAX_DRIFT = 3
MIN_COVER = 0.8

# Licence names whose mere mention labels a text.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening notices of common licences, as their publishers word them.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def phrase_places(w: Column, phrases: list[str]) -> Column:
    """Places where a phrase's words stand together: their number, first and last start.

    Words are joined with a space on either side of each, so matches of one
    phrase never share a character and can be counted by removing them.
    """
    joined = F.concat(F.lit(" "), F.array_join(w, "  "), F.lit(" "))
    spaces = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    found = []
    for phrase in phrases:
        mark = " " + phrase.replace(" ", "  ") + " "
        n = ((F.length(joined) - F.length(F.replace(joined, F.lit(mark), F.lit("")))) / len(mark)).cast("long")
        first = (spaces(F.substring_index(joined, mark, 1)) / 2).cast("long")
        after = (spaces(F.substring_index(joined, mark, -1)) / 2).cast("long")
        last = F.size(w) - after - len(phrase.split())
        found.append(F.struct(n.alias("n"), F.when(n > 0, first).alias("first"), F.when(n > 0, last).alias("last")))
    return F.array(*found)


def _gram(w: Column, i: Column) -> Column:
    return F.array_join(F.slice(w, i + 1, GRAM), " ")


def _gram_hash(w: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(w, i + k) for k in range(GRAM)])


def notice_votes(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Copies of notices in ``docs`` (``_key``, ``_words``), one row per copy.

    Result: ``_key``, ``notice``, ``label``, ``start`` (word in the text) and
    ``cover``, the share of the notice's words on the copy's diagonals. The
    notices are a fixed list of some hundred words and are broadcast.
    """
    spark = docs.sparkSession
    known = constant_rows(spark, [(i, label, text) for i, (label, text) in enumerate(notices)],
                          ["notice", "label", "text"])
    known = (known.select("notice", "label", words(ascii_lower(F.col("text")), SEPARATORS).alias("v"))
             .select("notice", "label", "v", F.size("v").alias("size"),
                     F.explode(positions(F.size("v") - (GRAM - 1))).alias("at"))
             .select("notice", "label", "size", "at", _gram_hash(F.col("v"), F.col("at")).alias("h"),
                     _gram(F.col("v"), F.col("at")).alias("known")))
    grams = (docs.select("_key", "_words", F.explode(positions(F.size("_words") - (GRAM - 1))).alias("place"))
             .withColumn("h", _gram_hash(F.col("_words"), F.col("place"))))
    hits = (grams.join(F.broadcast(known), "h")
            .where(_gram(F.col("_words"), F.col("place")) == F.col("known"))
            .select("_key", "notice", "label", "size", "at", (F.col("place") - F.col("at")).alias("diagonal")))
    diagonals = (hits.groupBy("_key", "notice", "label", "size", "diagonal")
                 .agg(F.collect_set("at").alias("ats")))
    drift = "diagonal - lag(diagonal) over (partition by _key, notice order by diagonal)"
    merged = (diagonals.selectExpr("*", f"cast(coalesce({drift} > {MAX_DRIFT}, true) as int) as fresh")
              .selectExpr("*", "sum(fresh) over (partition by _key, notice order by diagonal) as copy"))
    covered = F.array_distinct(F.flatten(F.transform(
        F.flatten(F.collect_list("ats")), lambda a: F.sequence(a, a + GRAM - 1))))
    return (merged.groupBy("_key", "notice", "label", "size", "copy")
            .agg(F.min("diagonal").alias("start"), F.size(covered).alias("n"))
            .select("_key", "notice", "label", "start", (F.col("n") / F.col("size")).alias("cover")))


def scan_licenses(docs: DataFrame, min_cover: float = MIN_COVER) -> DataFrame:
    """Licence labels of every document (``doc_id``, ``text``).

    Result: one row per input row with ``doc_id``, ``n_words``, ``n_base``
    (mentions of licence names), ``first_word`` and ``last_word`` (their
    smallest and largest start, null without any), ``base_labels`` and
    ``labels`` (sorted, comma-joined, empty if none) and ``score``: 1 with a
    mention, else the largest share of a notice that the text holds. A null
    text counts as empty; equal rows get equal results.
    """
    folded = ascii_lower(F.col("text"))
    texts = computed(docs.select("doc_id", "text"), {
        "_key": F.xxhash64("doc_id", "text"), "_words": words(folded, SEPARATORS),
        "_named": folded.contains("license")}).drop("text")
    copies = notice_votes(texts)
    votes = copies.groupBy("_key").agg(
        F.max("cover").alias("_cover"),
        F.collect_set(F.when(F.col("cover") >= min_cover, F.col("label"))).alias("_found"))
    none = F.array(*[F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"),
                              F.lit(None).cast("long").alias("last")) for _ in PHRASES])
    based = computed(texts, {
        "n_words": F.size("_words").cast("long"),
        "_places": F.when(F.col("_named"), phrase_places(F.col("_words"), list(PHRASES))).otherwise(none)}).drop("_words")
    place = F.col("_places")
    labels = F.array_compact(F.array(*[F.when(place[i]["n"] > 0, F.lit(label))
                                       for i, label in enumerate(PHRASES.values())]))
    found = F.coalesce("_found", F.array().cast("array<string>"))
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    return based.join(votes, "_key", "left").select(
        "doc_id", "n_words",
        F.aggregate(place, F.lit(0).cast("long"), lambda acc, p: acc + p["n"]).alias("n_base"),
        F.array_min(F.transform(place, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(place, lambda p: p["last"])).alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, found)).alias("labels"),
        F.when(F.size(labels) > 0, F.lit(1.0)).otherwise(
            F.least(F.lit(1.0), F.coalesce("_cover", F.lit(0.0)))).alias("score"))
