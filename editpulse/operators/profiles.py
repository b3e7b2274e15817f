"""Whole-input profiles of editions, editors and titles.

These reports group the full edit history by a business key instead of by a
short window. Keys with heavy skew (one bot account, the largest edition) are
handled by partial aggregation before the shuffle, and top-N lists by a
partial group limit in each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import text as T
from editpulse.functions.sums import exact_sum, wide
from editpulse.functions.time import utc_date
from editpulse.operators.windows import top_n

SESSION_GAP = "30 minutes"


def _ranked(df: DataFrame, partition: list[str], count: str, key: str, n: int) -> DataFrame:
    ranked = top_n(df, partition, [F.desc(count), F.asc(key)], n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_editors_per_channel(edits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active editors of each edition."""
    counts = edits.groupBy("channel", "editor").agg(F.count(F.lit(1)).alias("n"))
    return _ranked(counts, ["channel"], "n", "editor", n) \
        .select("channel", "rank", "editor", "n")


def top_topics_per_channel(edits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most edited titles of each edition, with their editor counts."""
    counts = edits.groupBy("channel", "topic").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("editor").alias("n_editors"))
    return _ranked(counts, ["channel"], "n", "topic", n) \
        .select("channel", "rank", "topic", "n", "n_editors")


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent space-separated tokens of a text stream."""
    words = lines.select(F.explode(T.tokens(F.col("line"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _ranked(counts, [], "n", "word", n).select("rank", "word", "n")


def flag_breakdown(edits: DataFrame) -> DataFrame:
    """Edits carrying each flag letter per edition; ``MB`` counts for both."""
    flags = list(T.FLAG_LETTERS)
    per_flag = F.array(*[F.when(T.has_flag(F.col("flags"), f), F.lit(f)) for f in flags])
    exploded = edits.select("channel", F.explode(per_flag).alias("flag")) \
        .filter(F.col("flag").isNotNull())
    return exploded.groupBy("channel", "flag").agg(F.count(F.lit(1)).alias("n"))


def log_event_counts(edits: DataFrame) -> DataFrame:
    """Log events (``Special:Log/<type>`` titles) per edition and log type."""
    prefix = len(T.LOG_EVENT_PREFIX)
    logs = edits.filter(T.is_log_event(F.col("topic"))).select(
        "channel", F.expr(f"substring(topic, {prefix + 1})").alias("log_type"), "editor")
    return logs.groupBy("channel", "log_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("editor").alias("n_editors"))


def anonymous_edit_share(edits: DataFrame) -> DataFrame:
    """Share of edits per edition made from IP addresses or temporary accounts."""
    agg = edits.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(T.is_anonymous(F.col("editor"))).alias("n_anonymous"))
    return agg.withColumn("share", F.col("n_anonymous") / F.col("n"))


def daily_channel_summary(edits: DataFrame) -> DataFrame:
    """Per edition and UTC day: edits, editors, size change and flag counts."""
    f = F.col("flags")
    agg = edits.groupBy(utc_date("ts").alias("date"), "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("editor").alias("n_editors"),
        exact_sum("delta").alias("net_delta"),
        exact_sum(F.abs(wide("delta"))).alias("abs_delta"),
        F.count_if(T.has_flag(f, "M")).alias("n_minor"),
        F.count_if(T.has_flag(f, "B")).alias("n_bot"),
        F.count_if(T.has_flag(f, "N")).alias("n_new"),
        F.count_if(T.has_flag(f, "!")).alias("n_unpatrolled"))
    return agg


def edit_size_histogram(edits: DataFrame) -> DataFrame:
    """Edits per edition by direction and power-of-two size class.

    The class is the bit length of ``|delta|`` minus one, computed exactly on
    integers (``floor(log2)`` in floating point can be off near powers of two).
    """
    d = F.col("delta")
    direction = F.when(d > 0, "added").when(d < 0, "removed").otherwise("none")
    # As decimal digits, since the size of the smallest 64-bit number needs one bit more.
    magnitude = F.abs(wide("delta")).cast("string")
    bit_len = F.length(F.conv(magnitude, 10, 2))
    bucket = F.when(d == 0, 0).otherwise(bit_len - 1).cast("int")
    return edits.groupBy("channel", direction.alias("direction"), bucket.alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("n"))


def editor_activity_profile(edits: DataFrame) -> DataFrame:
    """Per editor: edits, editions, titles, active span, size change, minor share."""
    return edits.groupBy("editor").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("channel").alias("n_channels"),
        F.count_distinct("channel", "topic").alias("n_topics"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        exact_sum("delta").alias("net_delta"), exact_sum(F.abs(wide("delta"))).alias("abs_delta"),
        F.count_if(T.has_flag(F.col("flags"), "M")).alias("n_minor"))


def topic_activity(edits: DataFrame) -> DataFrame:
    """Per edition and title: edits, editors, size change, first and last edit."""
    return edits.groupBy("channel", "topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("editor").alias("n_editors"),
        exact_sum("delta").alias("net_delta"), exact_sum(F.abs(wide("delta"))).alias("abs_delta"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def retention_cohorts(edits: DataFrame) -> DataFrame:
    """How many editors come back in later hours, by the hour they first edited.

    ``edits`` needs ``ts`` and ``editor``; editors without a name do not count.
    An editor's hours are a set, bounded by the time span of the history.
    """
    hours = (edits.filter(F.col("editor") != "").groupBy("editor")
             .agg(F.collect_set(F.window("ts", "1 hour").start).alias("hours")))
    active = hours.select(F.array_min("hours").alias("cohort_start"), F.explode("hours").alias("hour"))
    since = F.floor((F.unix_seconds("hour") - F.unix_seconds("cohort_start")) / 3600)
    counts = active.groupBy("cohort_start", since.alias("hours_since")).agg(F.count(F.lit(1)).alias("n_editors"))
    size = F.max(F.when(F.col("hours_since") == 0, F.col("n_editors"))).over(Window.partitionBy("cohort_start"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_start", "hours_since", "cohort_size", "n_editors",
                    (F.col("n_editors") / F.col("cohort_size")).alias("share")))


def cross_channel_editors(edits: DataFrame) -> DataFrame:
    """Editors active in two or more editions, with the sorted list of them.

    The set per editor is bounded by the number of editions, not by the
    editor's number of edits.
    """
    known = edits.filter((F.col("channel") != "") & (F.col("editor") != ""))
    agg = known.groupBy("editor").agg(
        F.sort_array(F.collect_set("channel")).alias("channels"),
        F.count(F.lit(1)).alias("n"))
    agg = agg.withColumn("n_channels", F.size("channels").cast("bigint"))
    return agg.filter(F.col("n_channels") >= 2).select("editor", "n_channels", "channels", "n")


def editor_sessions(edits: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of each editor: runs of edits at most ``gap`` apart.

    A gap of exactly ``gap`` stays inside a session (Spark's session windows
    merge touching intervals). On a table the work is split in two so that a
    single busy account is never sorted in one task:

    1. edits of one editor in one ``gap``-long stretch of time always share a
       session, so they are aggregated, before the shuffle already;
    2. these fragments, one per editor and stretch, are merged per editor with
       a session window of dynamic gap: a fragment covers
       ``[first edit, last edit + gap)``, and overlapping or touching
       intervals join, exactly as the edits themselves would.

    The editions of a session are a set (bounded by the number of editions).
    On a stream one stateful session window does it all, merging sessions
    inside each task before the shuffle.
    """
    named = edits.filter(F.col("editor") != "")
    if edits.isStreaming:
        agg = named.groupBy("editor", F.session_window("ts", gap).alias("session")).agg(
            F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("n_edits"), F.collect_set("channel").alias("channels"))
    else:
        gap_us = F.expr(f"unix_micros(timestamp_seconds(0) + INTERVAL {gap})")
        frag = named.groupBy("editor", F.floor(F.unix_micros("ts") / gap_us).alias("stretch")).agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("n"), F.collect_set("channel").alias("chs"))
        reach_us = F.unix_micros("last_ts") - F.unix_micros("first_ts") + gap_us
        reach = F.make_interval(secs=(reach_us / F.lit(1_000_000)).cast("decimal(18,6)"))
        agg = frag.groupBy("editor", F.session_window("first_ts", reach).alias("session")).agg(
            F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
            F.sum("n").alias("n_edits"),
            F.array_distinct(F.flatten(F.collect_list("chs"))).alias("channels"))
    return agg.select("editor", "session_start", "session_end", "n_edits",
                      F.size("channels").cast("bigint").alias("n_channels"))
