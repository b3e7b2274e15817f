"""Page titles that are nearly the same."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from editpulse.functions import text as T
from editpulse.session import checkpointed

SHORTEST = 5


@F.pandas_udf(StringType())
def composed(titles: pd.Series) -> pd.Series:
    """Unicode normal form C, which Spark has no function for."""
    return titles.map(lambda title: unicodedata.normalize("NFC", title), na_action="ignore")


def near_identical_titles(edits: DataFrame) -> DataFrame:
    """Pairs of titles of one edition that differ in at most one character.

    Titles that are equal, or one replaced, added or missing character apart,
    share a form with at most one character left out. Titles meet on those
    forms (a title of 20 characters has 21), so no edition is compared with
    itself. Titles count in normal form C, from ``SHORTEST`` characters on;
    special pages don't count. Result: ``channel, topic_a, topic_b, distance,
    n_a, n_b`` with the edits of each, copies of a receipt once.
    """
    pages = edits.where((F.col("topic") != "") & ~T.is_special(F.col("topic"))).dropDuplicates(["recv_id"])
    titles = (pages.groupBy("channel", "topic").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("form", composed("topic")).where(F.length("form") >= SHORTEST))
    titles = checkpointed(titles.withColumn("id", F.monotonically_increasing_id()))
    shorter = F.transform(F.sequence(F.lit(1), F.length("form")), lambda i: F.concat(
        F.substring(F.col("form"), F.lit(1), i - 1), F.substring(F.col("form"), i + 1, F.length("form"))))
    forms = F.transform(F.array_append(shorter, F.col("form")), lambda form: F.xxhash64("channel", form))
    keys = titles.select("id", F.explode(F.array_distinct(forms)).alias("key"))
    a, b = (keys.select("key", F.col("id").alias(name)) for name in ("id_a", "id_b"))
    pairs = a.join(b, "key").where("id_a < id_b").select("id_a", "id_b").distinct()

    def side(name: str) -> DataFrame:
        return titles.select(F.col("id").alias(f"id_{name}"), F.struct("topic", "form", "n", "channel").alias(name))

    joined = pairs.join(side("a"), "id_a").join(side("b"), "id_b").where("a.channel = b.channel")
    first, second = F.least("a", "b"), F.greatest("a", "b")  # ordered by topic
    return (joined.select(F.col("a.channel"), first.alias("a"), second.alias("b"),
                          F.levenshtein("a.form", "b.form", 1).alias("distance"))
            .where("distance >= 0")
            .select("channel", F.col("a.topic").alias("topic_a"), F.col("b.topic").alias("topic_b"), "distance",
                    F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")))
