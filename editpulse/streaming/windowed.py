"""Live windowed analytics: route late rows, then aggregate in append mode.

``run_windowed`` wires a source of lines to any analytic of
``editpulse.operators`` and keeps its final rows in a results table: each
window's row is written once, when the watermark closes the window, and never
revised. Rows later than the allowed lateness land in a side table instead of
being dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from editpulse.operators.feed import feed_edits
from editpulse.sources import fs
from editpulse.sources.sinks import preview_per_window, print_rows
from editpulse.sources.tables import FEED_SCHEMA
from editpulse.streaming.router import LATENESS, admitted_glob, late_glob, start_router

# Compressed input whose open windows one task keeps. Sliding windows hold each row up to ten times.
STATE_PARTITION_BYTES = 16 << 20


@dataclass
class WindowedJob:
    """Locations of one windowed job; ``work_dir`` holds checkpoints and the
    routed input, ``results`` the final rows. Each job needs a results folder
    of its own, since Spark lists in it which files count."""
    source: str | DataFrame
    results: str
    work_dir: str
    lateness: str = LATENESS

    @property
    def routed(self) -> str:
        return f"{self.work_dir.rstrip('/')}/routed"

    def checkpoint(self, stage: str) -> str:
        return f"{self.work_dir.rstrip('/')}/checkpoints/{stage}"


def _preview_results(spark: SparkSession, job: WindowedJob, schema: StructType, rows: int) -> DataStreamWriter:
    """Print up to ``rows`` rows of each window, read from the results table as it grows."""
    return (spark.readStream.schema(schema).parquet(job.results).writeStream
            .foreachBatch(lambda batch, _: print_rows(preview_per_window(batch, rows)))
            .option("checkpointLocation", job.checkpoint("preview")))


def run_windowed(spark: SparkSession, job: WindowedJob,
                 analytic: Callable[[DataFrame], DataFrame],
                 prepare: Callable[[DataFrame], DataFrame] = feed_edits,
                 schema: StructType = FEED_SCHEMA, available_now: bool = True,
                 processing_time: str | None = None, preview_rows: int | None = None,
                 max_files_per_trigger: int | None = None,
                 state_partitions: int | None = None) -> list[StreamingQuery]:
    """Run a windowed analytic over the stream ``job.source``.

    The source is a folder of Parquet files with ``schema`` or any streaming
    DataFrame with a ``ts`` column, such as lines of text files or a socket.

    ``prepare`` turns routed lines into the analytic's input (by default the
    parsed edits of ``PRIV`` lines). With ``available_now`` the two queries
    run one after the other over what is there and then stop, as for a
    replay; otherwise both keep running and their handles are returned.

    With ``preview_rows``, a further query prints up to that many rows of each
    window once they are saved.

    ``state_partitions`` sets the number of state partitions of the
    aggregation. A stream keeps that number for its whole life (it is stored
    in the checkpoint), so choose it for the peak key volume, for example with
    :func:`state_partitions_for`; by default the
    session's ``spark.sql.shuffle.partitions`` applies.
    """
    lines = job.source
    if isinstance(lines, DataFrame):
        schema = lines.schema
    else:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.parquet(lines)
    router = start_router(lines, job.routed, job.checkpoint("route"),
                          job.lateness, available_now, processing_time)
    if available_now:
        router.awaitTermination()

    admitted = spark.readStream.schema(schema).parquet(admitted_glob(job.routed))
    watermarked = admitted.withWatermark("ts", job.lateness)
    result = analytic(prepare(watermarked))
    writer = (result.writeStream.outputMode("append").format("parquet").option("path", job.results)
              .option("checkpointLocation", job.checkpoint("analytic")))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "0 seconds"}
    queries = [router, start_with_partitions(spark, writer.trigger(**trigger), state_partitions)]
    if available_now:
        queries[-1].awaitTermination()
    if preview_rows:
        queries.append(_preview_results(spark, job, result.schema, preview_rows).trigger(**trigger).start())
        if available_now:
            queries[-1].awaitTermination()
    return queries


def state_partitions_for(spark: SparkSession, input_bytes: int) -> int:
    """State partitions for a stream that reads ``input_bytes`` at once: a task's share, and so its memory, stays the same."""
    return max(spark.sparkContext.defaultParallelism, -(-input_bytes // STATE_PARTITION_BYTES))


def start_with_partitions(spark: SparkSession, writer: DataStreamWriter, partitions: int | None) -> StreamingQuery:
    """Start a query with its own shuffle-partition count; the query copies
    the session's settings when it starts, so the session is restored after."""
    if not partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def read_results(spark: SparkSession, results: str, schema: StructType) -> DataFrame:
    """The final rows written so far."""
    if not fs.exists(spark, results):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(results)


def read_late_rows(spark: SparkSession, job: WindowedJob, schema: StructType = FEED_SCHEMA) -> DataFrame:
    """Rows that arrived behind the allowed lateness, as received."""
    if not fs.glob_matches(spark, late_glob(job.routed)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(late_glob(job.routed)).select(*schema.fieldNames())
