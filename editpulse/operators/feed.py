"""Operators on raw relay lines: filtering, cleaning, parsing and repair.

All of them are row-wise projections and filters, except the receipt reports
(replays, lateness, deduplication) which group by ``recv_id``.
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import text as T
from editpulse.functions.time import BATCH, flatten_window, window_col


def keep_messages(lines: DataFrame) -> DataFrame:
    """Keep lines that contain ``PRIV`` (case-sensitive); drop chatter and nulls."""
    return lines.filter(T.keeps_message("line"))


def clean_feed(lines: DataFrame) -> DataFrame:
    """Remove IRC colour and style codes from every line; nulls become ``''``."""
    return lines.withColumn("line", T.clean_line("line"))


def parse_edits(lines: DataFrame, keep=("recv_id", "ts")) -> DataFrame:
    """One six-field edit record per input line, no line rejected.

    The line is cleaned once in its own projection, so the six extractors
    share it. ``keep`` names input columns copied to the output.
    """
    kept = [c for c in keep if c in lines.columns]
    cleaned = lines.select(*kept, T.clean_line("line").alias("_clean"))
    return parsed_once(cleaned.select(*kept, *T.edit_fields("_clean")))


def parsed_once(edits: DataFrame) -> DataFrame:
    """Count the parsed edits (an observed metric) and keep them parsed once.

    Catalyst pushes a filter through projections by copying the projected
    expressions into it, so ``channel == 'en'`` would clean and parse every
    line once for the filter and again for the output. Filters are not
    pushed through an observation, so tests on parsed fields run on the
    parsed values; column pruning still passes, so a query parses only the
    fields it reads. The metric ``edits_parsed_<id>`` reports the rows.
    """
    name = f"edits_parsed_{uuid.uuid4().hex[:8]}"
    return edits.observe(name, F.count(F.lit(1)).alias("edits"))


def edits_with_comments(lines: DataFrame, keep=("recv_id", "ts")) -> DataFrame:
    """Parsed edits of the ``PRIV`` lines plus each edit's summary ``comment``."""
    kept = [c for c in keep if c in lines.columns]
    cleaned = keep_messages(lines).select(*kept, T.clean_line("line").alias("_clean"))
    return parsed_once(cleaned.select(*kept, *T.edit_fields("_clean"),
                                      T.comment_of("_clean").alias("comment")))


def edits_with_reverted_editor(lines: DataFrame) -> DataFrame:
    """Parsed edits of the ``PRIV`` lines plus the account a revert names, else ``''``."""
    cleaned = keep_messages(lines).select("recv_id", "ts", T.clean_line("line").alias("_clean"))
    return parsed_once(cleaned.select("recv_id", "ts", *T.edit_fields("_clean"),
                                      T.reverted_editor_of("_clean").alias("reverted_editor")))


def edits_with_irc_channel(lines: DataFrame) -> DataFrame:
    """Parsed edits of the ``PRIV`` lines plus the IRC channel they were sent to, ``#`` included, else ``''``."""
    sent_to = F.regexp_extract("line", "#[^ ]*", 0).alias("irc_channel")
    cleaned = keep_messages(lines).select("recv_id", "ts", sent_to, T.clean_line("line").alias("_clean"))
    return parsed_once(cleaned.select("recv_id", "ts", "irc_channel", *T.edit_fields("_clean")))


def feed_edits(lines: DataFrame, keep=("recv_id", "ts")) -> DataFrame:
    """The edits of a raw feed: protocol messages only, each parsed."""
    return parse_edits(keep_messages(lines), keep=keep)


def repair_feed(lines: DataFrame) -> DataFrame:
    """Restore stripped log lines so they parse like live lines."""
    return lines.withColumn("line", T.repair_line("line"))


def keep_channels(edits: DataFrame, followed: DataFrame) -> DataFrame:
    """Keep edits of the editions in ``followed`` (``channel``).

    Spark broadcasts the editions while they are few, so edits stay in place.
    """
    return edits.join(followed.select("channel"), "channel", "left_semi").select(*edits.columns)


def quarantine_unparsed(lines: DataFrame) -> DataFrame:
    """Messages that give no edition or no title, once per receipt, with why.

    Receipts are made unique first. The test on the parsed fields then sits
    above that aggregation, where Catalyst cannot push it down into the scan,
    so each line is cleaned and parsed once, after the shuffle.
    """
    receipts = keep_messages(lines).groupBy("recv_id").agg(
        F.any_value("ts").alias("ts"), F.any_value("line").alias("line"))
    parsed = receipts.select("recv_id", "ts", "line", T.clean_line("line").alias("_clean"))
    fields = parsed.select("recv_id", "ts", "line",
                           T.channel_of("_clean").alias("channel"),
                           T.topic_of("_clean").alias("topic"))
    bad = fields.filter((F.col("channel") == "") | (F.col("topic") == ""))
    reason = F.when(F.col("channel") == "", "no_channel").otherwise("no_topic")
    return bad.select("recv_id", "ts", "line", reason.alias("reason"))


def _id_after(url, key: str):
    """ASCII digits right after the first ``key=``; null when absent, empty
    or above 2^63-1. ``[0-9]*`` may match nothing, so the first ``key=`` is
    always the one read."""
    digits = F.regexp_extract(url, key + r"=([0-9]*)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def revision_of(url) -> Column:
    """The revision that an edit's URL names, null without one."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(_id_after(url, "diff"), _id_after(url, "oldid"))


def edited_revisions(edits: DataFrame) -> DataFrame:
    """``recv_id, ts, revision_id`` of each receipt whose URL names a revision."""
    receipts = edits.groupBy("recv_id").agg(F.any_value("ts").alias("ts"), F.any_value("url").alias("url"))
    return receipts.select("recv_id", "ts", revision_of("url").alias("revision_id")).filter(F.col("revision_id").isNotNull())


def missed_revisions(revisions: DataFrame, edits: DataFrame) -> DataFrame:
    """Revisions that no edit of the feed delivered."""
    return revisions.join(edited_revisions(edits).select("revision_id"), "revision_id", "left_anti")


def extract_revision_ids(edits: DataFrame) -> DataFrame:
    """Revision, parent revision and recent-change ids from each diff URL.

    Receipts are made unique before the ids are read, which also keeps the
    test on ``revision_id`` above the aggregation instead of letting it be
    pushed (with the whole parse) into the scan.
    """
    receipts = edits.groupBy("recv_id").agg(F.any_value("url").alias("url"),
                                            F.any_value("channel").alias("channel"))
    d, o, r = (_id_after(F.col("url"), k) for k in ("diff", "oldid", "rcid"))
    out = receipts.select(
        "recv_id", "channel",
        F.coalesce(d, o).alias("revision_id"),
        F.when(d.isNotNull(), o).alias("parent_revision_id"),
        r.alias("rcid"))
    return out.filter(F.col("revision_id").isNotNull())


def feed_health(lines: DataFrame, size: str = BATCH) -> DataFrame:
    """Volume and dirt of the raw feed per window."""
    line = F.col("line")
    is_msg = T.keeps_message(line)
    no_channel = is_msg & (T.channel_of(T.clean_line(line)) == "")
    empty = line.isNull() | (line == "") | (line == "\r")
    agg = lines.groupBy(window_col("ts", size).alias("window")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("recv_id").alias("n_distinct_ids"),
        F.count_if(F.coalesce(is_msg, F.lit(False))).alias("n_messages"),
        F.count_if(F.coalesce(line.startswith("PING "), F.lit(False))).alias("n_pings"),
        F.count_if(empty).alias("n_empty"),
        F.count_if(F.coalesce(no_channel, F.lit(False))).alias("n_no_channel"))
    return flatten_window(agg)


def replayed_receipts(lines: DataFrame) -> DataFrame:
    """Receipts delivered more than once, with their number of copies."""
    return (lines.groupBy("recv_id")
            .agg(F.any_value("ts").alias("ts"), F.any_value("line").alias("line"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def distinct_receipts(lines: DataFrame) -> DataFrame:
    """One row per receipt; copies of a receipt are identical."""
    return lines.dropDuplicates(["recv_id"]).select("recv_id", "ts", "line")


def late_receipts(lines: DataFrame, threshold_ms: int = 10_000,
                  buckets: int | None = None) -> DataFrame:
    """Receipts whose ts is more than ``threshold_ms`` behind earlier receipts.

    For receipt r, M is the largest ts among rows with a smaller recv_id. A
    global running maximum would pass every row through one task, so the
    receipt numbers are cut into ``buckets`` ranges of similar size (from
    approximate quantiles; by default one per shuffle partition): the maximum before a row is the larger of the
    running maximum inside its range and the maxima of all earlier ranges,
    a table of ``buckets`` rows that is broadcast.
    """
    buckets = buckets or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_id = lines.groupBy("recv_id").agg(F.max("ts").alias("ts"))
    # Bucket bounds only need to be roughly balanced: take them from a scan of
    # the receipt column alone (no shuffle), not from the grouped receipts.
    bounds = lines.select("recv_id").approxQuantile(
        "recv_id", [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))
    # Binary search in the JVM. Receipt numbers are compared as doubles, a
    # monotone mapping, so every bucket is still a contiguous range of ids;
    # order inside a bucket uses the exact numbers.
    splits = [float("-inf"), *sorted(set(float(b) for b in bounds)), float("inf")]
    if len(splits) < 3:                    # empty input: one bucket
        splits.insert(1, 0.0)
    bucketizer = Bucketizer(splits=splits, inputCol="_id", outputCol="bucket")
    with_b = bucketizer.transform(per_id.withColumn("_id", F.col("recv_id").cast("double"))) \
        .drop("_id")
    in_bucket = Window.partitionBy("bucket").orderBy("recv_id").rowsBetween(
        Window.unboundedPreceding, -1)
    local = with_b.withColumn("local_max", F.max("ts").over(in_bucket))
    bucket_max = with_b.groupBy("bucket").agg(F.max("ts").alias("bmax"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select("bucket", F.max("bmax").over(before).alias("prior_max"))
    joined = local.join(F.broadcast(prefix), "bucket", "left")
    m = F.greatest(F.col("local_max"), F.col("prior_max"))
    lateness = F.floor((F.unix_micros(m) - F.unix_micros(F.col("ts"))) / F.lit(1000)).cast("long")
    late = (joined.withColumn("lateness_ms", lateness)
            .filter(F.unix_micros(m) - F.unix_micros(F.col("ts")) > F.lit(threshold_ms * 1000))
            .select("recv_id", "ts", "lateness_ms"))
    # Only now fetch the lines, of the late receipts alone.
    return (lines.select("recv_id", "line").join(late, "recv_id").dropDuplicates(["recv_id"])
            .select("recv_id", "ts", "line", "lateness_ms"))
