"""Jobs that move the raw feed: archive it, ingest its edits, deduplicate it.

All three run as Structured Streaming queries with a checkpoint, so a stop
and a restart neither lose nor repeat rows; the first two use Spark's file
sink, whose commit log makes every micro-batch appear exactly once.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from editpulse.operators.feed import distinct_receipts, feed_edits
from editpulse.sources import fs
from editpulse.sources.sinks import with_time_partitions
from editpulse.sources.tables import EDITS_SCHEMA, FEED_SCHEMA, read_text_files
from editpulse.streaming.batches import publish

# Receipt numbers per block of the clean feed table; a merge reads only the
# blocks its own receipts fall in.
RECEIPT_BLOCK = 1 << 24

EDIT_COLUMNS = ["recv_id", "ts", "url", "topic", "channel", "flags", "editor", "delta"]


def _start(df: DataFrame, path: str, checkpoint: str, partition_by: list[str],
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy(*partition_by))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select("recv_id", "ts", "line")


def archive_raw_feed(spark: SparkSession, source: str, archive: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append every raw line, untouched, to an archive partitioned by UTC date.

    Nothing is cleaned, filtered or deduplicated. The archive is itself a
    valid source for :func:`ingest_feed_edits`.
    """
    lines = with_time_partitions(feed_stream(spark, source), "ts")
    return _start(lines, archive, checkpoint, ["date"], available_now, processing_time)


def edits_with_time(lines: DataFrame) -> DataFrame:
    """Parsed edits of the ``PRIV`` lines with UTC ``date`` and ``hour``."""
    return with_time_partitions(feed_edits(lines), "ts", hour=True).select(
        *EDIT_COLUMNS, "date", "hour")


def ingest_feed_edits(spark: SparkSession, source: str, output: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep protocol messages, parse each into an edit, write by date and hour.

    Replayed and late rows are kept as they come; every kept line gives
    exactly one edit row.
    """
    edits = edits_with_time(feed_stream(spark, source))
    return _start(edits, output, checkpoint, ["date", "hour"], available_now, processing_time)


def save_text_edits(spark: SparkSession, source: str, output: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Save the edits in a folder of plain text lines as the files arrive.

    Text carries no time per line: ``ts`` is the time of its file.
    """
    edits = feed_edits(read_text_files(spark, source, streaming=True), keep=("ts",))
    return _start(with_time_partitions(edits, "ts"), output, checkpoint, ["date"], available_now, processing_time)


def ingest_feed_edits_batch(lines: DataFrame, output: str) -> None:
    """The same as :func:`ingest_feed_edits` for files read as a table."""
    # Rows of one hour meet in few tasks, so an hour gets few files.
    edits = edits_with_time(lines).hint("rebalance", F.col("date"), F.col("hour"))
    edits.write.mode("append").partitionBy("date", "hour").parquet(output)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    schema = StructType([*FEED_SCHEMA.fields, StructField("date", DateType())])
    return spark.read.schema(schema).parquet(archive).select("recv_id", "ts", "line", "date")


def read_edits_table(spark: SparkSession, output: str) -> DataFrame:
    schema = StructType([*EDITS_SCHEMA.fields, StructField("date", DateType()), StructField("hour", IntegerType())])
    return spark.read.schema(schema).parquet(output).select(*EDIT_COLUMNS, "date", "hour")


# Clean feed table ----------------------------------------------------------------

def _blocked(df: DataFrame) -> DataFrame:
    return df.withColumn("recv_block", F.floor(F.col("recv_id") / F.lit(RECEIPT_BLOCK)).cast("long"))


def read_clean_feed(spark: SparkSession, table: str) -> DataFrame:
    """The clean feed table: one row per receipt."""
    return (spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/part=*")
            .select("recv_id", "ts", "line", F.col("recv_block").cast("long")))


def merge_receipts(lines: DataFrame, table: str, part_name: str) -> bool:
    """Insert receipts not yet in the clean table; leave the seen ones.

    The incoming rows are reduced to one per ``recv_id``, then anti-joined
    with the table's ids in the receipt blocks they touch (partition
    pruning keeps the read small), and the new rows are published as part
    ``part_name``. Running it again on the same input inserts nothing; a
    part that was already published is not written twice.
    """
    spark = lines.sparkSession
    target = f"{table.rstrip('/')}/part={part_name}"
    if fs.exists(spark, target):
        return False
    incoming = _blocked(distinct_receipts(lines))
    fresh = incoming
    if fs.exists(spark, table):
        # One number per 16 million receipts, so even a long list is short.
        touched = [r[0] for r in _blocked(lines.select("recv_id")).select("recv_block").distinct().collect()]
        seen = (read_clean_feed(spark, table).filter(F.col("recv_block").isin(touched))
                .select("recv_block", "recv_id"))
        fresh = incoming.join(seen, ["recv_block", "recv_id"], "left_anti")
    return publish(spark, target, lambda p: fresh.write.partitionBy("recv_block").parquet(p))


class ReceiptMerger:
    """``foreachBatch`` sink that merges each micro-batch into the clean table.

    Merges must not run concurrently on one table. ``writer`` names the
    stream: batch numbers start anew with each checkpoint, so streams that
    fill one table in turn need names of their own.
    """

    def __init__(self, table: str, writer: str = "stream"):
        self.table = table
        self.writer = writer

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_receipts(batch, self.table, f"{self.writer}-{batch_id:012d}")


def stream_dedup_feed(spark: SparkSession, source: str, table: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Drop replayed receipts while the feed streams, writing each receipt once."""
    writer = (feed_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(ReceiptMerger(table, f"stream-{crc32(checkpoint.encode()):08x}")).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
