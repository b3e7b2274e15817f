"""Jobs over a folder of feed tables that write tables and read them back.

Each function takes ``(spark, data_dir)``, runs the job into fresh folders
under the session's shared root (``spark.checkpoint.dir``) and returns what
the job wrote, read back as a DataFrame. Streams read the table's file as a
file source and stop once it is consumed (``availableNow``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from editpulse.operators import analytics as A
from editpulse.operators.feed import feed_edits, repair_feed, parse_edits
from editpulse.operators.profiles import retention_cohorts
from editpulse.operators.sql import TOPIC_TOTALS_SQL, sql_over_edits as run_sql
from editpulse.functions.sums import exact_sum, wide
from editpulse.functions.time import utc_date
from editpulse.session import fresh_folder
from editpulse.sources import dumps as D
from editpulse.sources.fs import file_glob
from editpulse.sources.sinks import with_time_partitions, write_results
from editpulse.sources.tables import read_table, table_path
from editpulse.streaming import feed_jobs as FJ
from editpulse.streaming.page_state import read_page_state, stream_page_state
from editpulse.streaming.per_batch import transform_batches as run_per_batch

ARCHIVE_EDIT_COLUMNS = ["file_path", "line_no", "ts", "url", "topic", "channel",
                        "flags", "editor", "delta"]
DUMP_EDIT_COLUMNS = ["batch_end", "part_file", "url", "topic", "channel", "flags",
                     "editor", "delta"]


def _feed_source(data_dir: str) -> str:
    return file_glob(table_path(data_dir, "feed_lines"))


# Batch jobs -----------------------------------------------------------------------

def sql_over_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits per title over the whole feed, asked in SQL on the ``edits`` view."""
    edits = feed_edits(read_table(spark, data_dir, "feed_lines"))
    return run_sql(edits, TOPIC_TOTALS_SQL.format(view="edits"), view="edits")


def dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a fresh clean table twice; the second merge adds nothing."""
    table = fresh_folder(spark, "clean-feed")
    lines = read_table(spark, data_dir, "feed_lines")
    FJ.merge_receipts(lines, table, "initial")
    FJ.merge_receipts(lines, table, "rerun")
    return FJ.read_clean_feed(spark, table).select("recv_id", "ts", "line")


def _window_job(spark, data_dir, analytic, name) -> DataFrame:
    out = fresh_folder(spark, name)
    result = analytic(feed_edits(read_table(spark, data_dir, "feed_lines")))
    write_results(with_time_partitions(result, "window_start"), out)
    return spark.read.schema(result.schema).parquet(out).select(*result.columns)


def quietest_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the raw feed, save the quietest edition of each window."""
    return _window_job(spark, data_dir, A.quietest_channel, "quietest-channel")


def sliding_quietest_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same over 30-second windows sliding by 10 seconds."""
    return _window_job(spark, data_dir, A.sliding_quietest_channel, "sliding-quietest-channel")


def archive_edits(archive: DataFrame) -> DataFrame:
    """Typed edits from relay log lines: keep ``PRIV`` lines, repair, parse.

    A log has no per-line time, so ``ts`` is the file's modification time.
    Every kept line gives one edit; lines logged twice stay twice.
    """
    kept = archive.filter(F.col("line").contains("PRIV"))
    repaired = repair_feed(kept).withColumnRenamed("file_mtime", "ts")
    return parse_edits(repaired, keep=("file_path", "line_no", "ts")).select(*ARCHIVE_EDIT_COLUMNS)


def replay_archive_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the relay logs back into edits and append them to an edits table by date."""
    out = fresh_folder(spark, "archive-edits")
    edits = archive_edits(read_table(spark, data_dir, "archive_lines"))
    write_results(with_time_partitions(edits, "ts"), out, mode="append")
    return spark.read.schema(edits.schema).parquet(out).select(*ARCHIVE_EDIT_COLUMNS)


def import_dumps(decoded: DataFrame, out_dir: str) -> None:
    """Write parsed dump records by date and unparsable ones to a quarantine,
    in one pass over the decoded rows."""
    outcome = F.when(F.col("error").isNull() & F.col("batch_end").isNotNull(), "parsed") \
        .otherwise("quarantined")
    decoded.withColumn("outcome", outcome).withColumn("date", utc_date("batch_end")) \
        .write.partitionBy("outcome", "date").parquet(out_dir)


def import_record_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the old job's record dumps as typed edits; bad records are quarantined."""
    out = fresh_folder(spark, "dump-import")
    decoded = D.decode_dumps(read_table(spark, data_dir, "record_dumps"))
    import_dumps(decoded, out)
    return _read_outcome(spark, out, decoded.schema, "parsed").select(*DUMP_EDIT_COLUMNS)


def _read_outcome(spark: SparkSession, out_dir: str, schema: StructType, outcome: str) -> DataFrame:
    """Rows of one outcome; none when the import gave none."""
    schema = StructType([*schema.fields, StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(out_dir).where(F.col("outcome") == outcome)


def read_dump_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in ("batch_dir", "part_file", "record", "error")])
    return _read_outcome(spark, out_dir, schema, "quarantined") \
        .select("batch_dir", "part_file", "record", "error")


def daily_history(dump_edits: DataFrame, archive: DataFrame, feed: DataFrame) -> DataFrame:
    """One daily edit history per edition and source from the three sources."""
    parts = [dump_edits.select(F.col("batch_end").alias("ts"), "channel", "delta",
                               F.lit("dumps").alias("source")),
             archive.select("ts", "channel", "delta", F.lit("archive").alias("source")),
             feed.select("ts", "channel", "delta", F.lit("feed").alias("source"))]
    edits = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return with_time_partitions(edits, "ts").groupBy("date", "channel", "source").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("delta").alias("net_delta"),
        exact_sum(F.abs(wide("delta"))).alias("abs_delta"))


def backfill_daily_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dumps, replay the archive, ingest the feed, and write the
    combined daily history partitioned by date."""
    work = fresh_folder(spark, "backfill")
    dump_edits = import_record_dumps(spark, data_dir)
    archive = archive_edits(read_table(spark, data_dir, "archive_lines"))
    FJ.ingest_feed_edits_batch(read_table(spark, data_dir, "feed_lines"), f"{work}/feed-edits")
    feed = FJ.read_edits_table(spark, f"{work}/feed-edits")
    history = daily_history(dump_edits, archive, feed)
    write_results(history, f"{work}/history")
    return spark.read.schema(history.schema).parquet(f"{work}/history").select(
        "date", "channel", "source", "n", "net_delta", "abs_delta")


def editor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of new editors comes back, hour by hour, over all three sources."""
    dumps = D.decode_dumps(read_table(spark, data_dir, "record_dumps")).filter(
        F.col("error").isNull() & F.col("batch_end").isNotNull())
    edits = (dumps.select(F.col("batch_end").alias("ts"), "editor")
             .union(archive_edits(read_table(spark, data_dir, "archive_lines")).select("ts", "editor"))
             .union(feed_edits(read_table(spark, data_dir, "feed_lines")).select("ts", "editor")))
    return retention_cohorts(edits)


# Streaming jobs --------------------------------------------------------------------

def ingest_feed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the edits table partitioned by date and hour."""
    out, ck = fresh_folder(spark, "edits"), fresh_folder(spark, "edits-checkpoint")
    FJ.ingest_feed_edits(spark, _feed_source(data_dir), out, ck).awaitTermination()
    return FJ.read_edits_table(spark, out)


def archive_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every raw line into the archive partitioned by UTC date."""
    out, ck = fresh_folder(spark, "archive"), fresh_folder(spark, "archive-checkpoint")
    FJ.archive_raw_feed(spark, _feed_source(data_dir), out, ck).awaitTermination()
    return FJ.read_archive(spark, out)


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the clean table, writing each receipt once."""
    table, ck = fresh_folder(spark, "clean-feed"), fresh_folder(spark, "clean-feed-checkpoint")
    FJ.stream_dedup_feed(spark, _feed_source(data_dir), table, ck).awaitTermination()
    return FJ.read_clean_feed(spark, table).select("recv_id", "ts", "line")


def _channel_counts(batch: DataFrame) -> DataFrame:
    edits = feed_edits(batch)
    return run_sql(edits, "select channel, count(*) as n from edits group by channel")


def transform_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the streamed feed: edits per edition, saved per batch."""
    sink, ck = fresh_folder(spark, "per-batch"), fresh_folder(spark, "per-batch-checkpoint")
    stream = FJ.feed_stream(spark, _feed_source(data_dir))
    run_per_batch(stream, _channel_counts, sink, ck, on_error="record").awaitTermination()
    return spark.read.parquet(f"{sink}/part=*").select("batch_id", "channel", "n")


def stream_page_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest edit of every page, kept up to date while the feed streams in."""
    table = fresh_folder(spark, "page-state")
    stream_page_state(spark, _feed_source(data_dir), table, fresh_folder(spark, "page-state-checkpoint")).awaitTermination()
    return read_page_state(spark, table)
