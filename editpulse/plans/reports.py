"""Ready-made reports over a folder of feed tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet``, and returns the report as a DataFrame without running
it. They are thin: read the tables, take the edits, apply one operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.operators import activity
from editpulse.operators import analytics as A
from editpulse.operators import disputes
from editpulse.operators import feed as FD
from editpulse.operators import moves as M
from editpulse.operators import profiles as P
from editpulse.operators import titles
from editpulse.operators.windows import assign_windows as assign
from editpulse.session import fresh_folder
from editpulse.sources.sinks import print_rows, with_time_partitions, write_results
from editpulse.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's edits: lines containing ``PRIV``, each parsed."""
    return FD.feed_edits(feed(spark, data_dir))


def followed_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editions the analyses follow (``channel``), from the editions table."""
    return read_table(spark, data_dir, "editions").filter(F.col("subscribed")).select("channel")


# Feed-level ----------------------------------------------------------------

def keep_messages(spark, data_dir):
    return FD.keep_messages(feed(spark, data_dir))


def clean_feed(spark, data_dir):
    return FD.clean_feed(feed(spark, data_dir))


def parse_edits(spark, data_dir):
    return FD.parse_edits(feed(spark, data_dir))


def repair_feed(spark, data_dir):
    archive = read_table(spark, data_dir, "archive_lines")
    return FD.repair_feed(archive).select("file_path", "line_no", "line")


def keep_channels(spark, data_dir):
    return FD.keep_channels(edits(spark, data_dir), followed_editions(spark, data_dir))


def quarantine_unparsed_lines(spark, data_dir):
    """Set aside messages without an edition or title in a quarantine table."""
    out = fresh_folder(spark, "quarantine")
    quarantined = FD.quarantine_unparsed(feed(spark, data_dir))
    write_results(with_time_partitions(quarantined, "ts"), out)
    return spark.read.schema(quarantined.schema).parquet(out).select(*quarantined.columns)


def extract_revision_ids(spark, data_dir):
    return FD.extract_revision_ids(edits(spark, data_dir))


def feed_health_per_window(spark, data_dir):
    return FD.feed_health(feed(spark, data_dir))


def replayed_lines_report(spark, data_dir):
    return FD.replayed_receipts(feed(spark, data_dir))


def late_rows_report(spark, data_dir):
    return FD.late_receipts(feed(spark, data_dir))


def assign_windows(spark, data_dir):
    e = edits(spark, data_dir).select("recv_id", "ts", "channel", "topic", "editor", "delta")
    w = assign(e, A.SLIDING_SIZE, A.SLIDING_SLIDE)
    return w.select("recv_id", "ts", "channel", "topic", "editor", "delta",
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"))


def preview_batches(spark, data_dir):
    """Up to ten edits of every 10-second window, saved and also printed to the console."""
    out = fresh_folder(spark, "preview")
    picked = A.preview_batches(edits(spark, data_dir))
    picked.write.parquet(out)
    saved = spark.read.schema(picked.schema).parquet(out)
    print_rows(saved.orderBy("window_start", "ts"))
    return saved


# Windowed ---------------------------------------------------------------------

def word_counts(spark, data_dir):
    return A.word_counts(read_table(spark, data_dir, "typed_lines"))


def edits_per_channel(spark, data_dir):
    return A.edits_per_channel(edits(spark, data_dir))


def edits_per_topic(spark, data_dir):
    return A.edits_per_topic(edits(spark, data_dir))


def edit_size_range(spark, data_dir):
    return A.edit_size_range(edits(spark, data_dir))


def heavy_editor_count(spark, data_dir):
    return A.heavy_editor_count(edits(spark, data_dir))


def heavy_editor_count_per_edit(spark, data_dir):
    return A.heavy_editor_count(edits(spark, data_dir), per="edit")


def heavy_editors(spark, data_dir):
    return A.heavy_editors(edits(spark, data_dir))


def quietest_channel(spark, data_dir):
    return A.quietest_channel(edits(spark, data_dir))


def busiest_channel(spark, data_dir):
    return A.busiest_channel(edits(spark, data_dir))


def hottest_word(spark, data_dir):
    return A.hottest_word(edits(spark, data_dir))


def sliding_edits_per_channel(spark, data_dir):
    return A.sliding_edits_per_channel(edits(spark, data_dir))


def sliding_quietest_channel(spark, data_dir):
    return A.sliding_quietest_channel(edits(spark, data_dir))


def sliding_change_volume(spark, data_dir):
    return A.sliding_change_volume(edits(spark, data_dir))


def sliding_hottest_topic(spark, data_dir):
    return A.sliding_hottest_topic(edits(spark, data_dir))


def silent_channels(spark, data_dir):
    return A.silent_channels(edits(spark, data_dir), followed_editions(spark, data_dir))


def hourly_edits_per_channel(spark, data_dir):
    return A.hourly_edits_per_channel(edits(spark, data_dir))


def hourly_change_volume_per_channel(spark, data_dir):
    return A.hourly_change_volume_per_channel(edits(spark, data_dir))


def channel_rank_per_hour(spark, data_dir):
    return A.channel_rank_per_hour(edits(spark, data_dir)) \
        .withColumn("rank", F.col("rank").cast("int"))


def running_edit_totals(spark, data_dir):
    return A.running_edit_totals(edits(spark, data_dir))


def new_pages_per_channel_hour(spark, data_dir):
    return A.new_pages_per_channel_hour(edits(spark, data_dir))


def new_topics_per_hour(spark, data_dir):
    return A.new_topics_per_hour(edits(spark, data_dir))


def edit_rate_anomalies(spark, data_dir):
    return A.edit_rate_anomalies(edits(spark, data_dir))


# Whole-input profiles -------------------------------------------------------

def top_editors_per_channel(spark, data_dir):
    return P.top_editors_per_channel(edits(spark, data_dir))


def top_topics_per_channel(spark, data_dir):
    return P.top_topics_per_channel(edits(spark, data_dir))


def top_words_typed(spark, data_dir):
    return P.top_words(read_table(spark, data_dir, "typed_lines"))


def flag_breakdown(spark, data_dir):
    return P.flag_breakdown(edits(spark, data_dir))


def log_event_counts(spark, data_dir):
    return P.log_event_counts(edits(spark, data_dir))


def anonymous_edit_share(spark, data_dir):
    return P.anonymous_edit_share(edits(spark, data_dir))


def daily_channel_summary(spark, data_dir):
    return P.daily_channel_summary(edits(spark, data_dir))


def edit_size_histogram(spark, data_dir):
    return P.edit_size_histogram(edits(spark, data_dir))


def editor_activity_profile(spark, data_dir):
    return P.editor_activity_profile(edits(spark, data_dir))


def topic_activity(spark, data_dir):
    return P.topic_activity(edits(spark, data_dir))


def cross_channel_editors(spark, data_dir):
    return P.cross_channel_editors(edits(spark, data_dir))


def editor_sessions(spark, data_dir):
    return P.editor_sessions(edits(spark, data_dir))


def revert_activity_per_channel_hour(spark, data_dir):
    return A.revert_activity(FD.edits_with_comments(feed(spark, data_dir)))


def contested_topics_per_hour(spark, data_dir):
    return A.contested_topics(edits(spark, data_dir))


def bot_share_per_channel_hour(spark, data_dir):
    return A.bot_share_per_hour(edits(spark, data_dir))


def reverted_editors(spark, data_dir):
    return A.reverted_editors(FD.edits_with_reverted_editor(feed(spark, data_dir)))


def missed_revisions(spark, data_dir):
    return FD.missed_revisions(read_table(spark, data_dir, "revisions"), edits(spark, data_dir))


def edit_latency_per_relay(spark, data_dir):
    return A.edit_latency(FD.edited_revisions(edits(spark, data_dir)), read_table(spark, data_dir, "relay_receipts"),
                          read_table(spark, data_dir, "revisions"))


def page_histories_across_moves(spark, data_dir):
    return M.page_histories(feed(spark, data_dir))


def activity_cube(spark, data_dir):
    return activity.activity_cube(FD.edits_with_irc_channel(feed(spark, data_dir)), read_table(spark, data_dir, "editions"),
                                  read_table(spark, data_dir, "wikis"))


def peak_concurrent_editors(spark, data_dir):
    return activity.peak_concurrent_editors(P.editor_sessions(edits(spark, data_dir)))


def edit_rate_change_points(spark, data_dir):
    return activity.edit_rate_change_points(edits(spark, data_dir))


def edit_review_sample(spark, data_dir):
    return activity.edit_review_sample(edits(spark, data_dir))


def influential_editors(spark, data_dir):
    return disputes.influential_editors(FD.edits_with_reverted_editor(feed(spark, data_dir)))


def near_identical_titles(spark, data_dir):
    return titles.near_identical_titles(edits(spark, data_dir))
