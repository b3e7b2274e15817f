"""Schemas and readers for the feed's tables, log files and text streams.

Readers take locations as arguments. Each returns a batch or a streaming
DataFrame with a declared schema, so an empty input still has its columns and a
stream never infers types from its first file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField,
                               StructType, TimestampType)

FEED_SCHEMA = StructType([
    StructField("recv_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("line", StringType()),
])

ARCHIVE_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", LongType()),
    StructField("file_mtime", TimestampType()),
    StructField("line", StringType()),
])

DUMP_SCHEMA = StructType([
    StructField("batch_dir", StringType()),
    StructField("part_file", StringType()),
    StructField("record", StringType()),
])

TEXT_SCHEMA = StructType([
    StructField("ts", TimestampType()),
    StructField("line", StringType()),
])

EDITIONS_SCHEMA = StructType([
    StructField("channel", StringType()),
    StructField("irc_channel", StringType()),
    StructField("subscribed", BooleanType()),
])

RECEIPTS_SCHEMA = StructType([
    StructField("recv_id", LongType()),
    StructField("relay", StringType()),
])

REVISIONS_SCHEMA = StructType([
    StructField("revision_id", LongType()),
    StructField("channel", StringType()),
    StructField("revised_at", TimestampType()),
])

EDITS_SCHEMA = StructType([
    StructField("recv_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("url", StringType()),
    StructField("topic", StringType()),
    StructField("channel", StringType()),
    StructField("flags", StringType()),
    StructField("editor", StringType()),
    StructField("delta", LongType()),
])

WIKIS_SCHEMA = StructType([
    StructField("channel", StringType()),
    StructField("language", StringType()),
    StructField("family", StringType()),
    StructField("revert_phrases", ArrayType(StringType())),
])

SCHEMAS = {
    "feed_lines": FEED_SCHEMA,
    "archive_lines": ARCHIVE_SCHEMA,
    "record_dumps": DUMP_SCHEMA,
    "typed_lines": TEXT_SCHEMA,
    "editions": EDITIONS_SCHEMA,
    "relay_receipts": RECEIPTS_SCHEMA,
    "revisions": REVISIONS_SCHEMA,
    "wikis": WIKIS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Session setting: number of tasks that parse a table, whatever its files.
PARSE_TASKS = "spark.editpulse.parseTasks"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema.

    Parsing a line costs far more than moving it, and one row group is one
    task. For tables of a few large row groups, set ``spark.editpulse.parseTasks``
    to deal the rows out to that many tasks. Unset, nothing is shuffled.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    tasks = spark.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_lines(spark: SparkSession, source: str, streaming: bool = False,
               fmt: str = "parquet", schema: StructType = FEED_SCHEMA,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read feed lines ``(recv_id, ts, line)`` from Parquet files or a folder.

    With ``streaming=True`` the same location is read as a file stream; new
    files are picked up as they land, in modification-time order.
    """
    if not streaming:
        return spark.read.schema(schema).format(fmt).load(source)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def read_text_files(spark: SparkSession, source: str, streaming: bool = False) -> DataFrame:
    """Read newline-delimited text files as ``(ts, line)``.

    A log file carries no per-line time, so ``ts`` is the file's modification
    time from the file-source metadata column.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.format("text").load(source)
    return df.select(F.col("_metadata.file_modification_time").alias("ts"),
                     F.col("value").alias("line"))


def read_log_files(spark: SparkSession, source: str) -> DataFrame:
    """Read relay log files as ``(file_path, line_no, file_mtime, line)``.

    Line numbers are 1-based positions in each file. Text files are read
    whole per file (``wholetext``) so that numbering needs no global order;
    a ten-minute relay log is small enough for one task.
    """
    df = spark.read.format("text").option("wholetext", True).load(source)
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
    return lines.select("file_path", (F.col("pos") + 1).cast("long").alias("line_no"),
                        "file_mtime", "line")


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Live lines from a text socket, stamped with their arrival time."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", port).option("includeTimestamp", True).load()
            .select(F.col("timestamp").alias("ts"), F.col("value").alias("line")))
