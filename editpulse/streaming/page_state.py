"""A live table with the newest edit of every page.

The newest of several edits is the same in any order and however often one of
them arrives. So each micro-batch just adds the newest edit of every page in
it, and a batch that runs again after a failure does no harm. Now and then the
additions are merged into one sorted part with a row per page, which keeps
reading cheap. Readers take the last merged part and what came after it, and
never see a part before it is complete.

Parts that a merged part replaces are left alone, since a reader may be using
them. Let the store expire them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions import text as T
from editpulse.operators.feed import feed_edits
from editpulse.sources import fs
from editpulse.streaming.feed_jobs import feed_stream

PAGE_STATE_SCHEMA = ("channel string, topic string, recv_id bigint, ts timestamp, url string, flags string, "
                     "editor string, delta bigint")
MERGE_EVERY = 50


def newest_edits(edits: DataFrame) -> DataFrame:
    """The newest edit of each page: largest ``ts``, then largest ``recv_id``."""
    newest = F.max(F.struct("ts", "recv_id", "url", "flags", "editor", "delta")).alias("edit")
    return edits.groupBy("channel", "topic").agg(newest).select(
        "channel", "topic", "edit.recv_id", "edit.ts", "edit.url", "edit.flags", "edit.editor", "edit.delta")


def _number(part: str) -> int:
    return int(part.rsplit("-", 1)[1])


def _current_parts(spark: SparkSession, table: str) -> list[str]:
    """The last complete merged part and all complete parts after it."""
    parts = sorted((name for name in fs.child_dirs(spark, table) if name.startswith(("merged-", "added-"))),
                   key=lambda name: (_number(name), name), reverse=True)
    current = []
    for name in parts:
        if fs.committed(spark, f"{table}/{name}"):
            current.append(f"{table}/{name}")
            if name.startswith("merged-"):
                break
    return current


def read_page_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per page with its newest edit so far.

    A filter on ``channel`` and ``topic`` reaches the files, which are sorted by them.
    """
    parts = _current_parts(spark, table.rstrip("/"))
    if not parts:
        return spark.createDataFrame([], PAGE_STATE_SCHEMA)
    return newest_edits(spark.read.schema(PAGE_STATE_SCHEMA).parquet(*parts))


class PageStateWriter:
    """``foreachBatch`` sink that brings the table up to date with each batch of lines.

    One stream at a time may write to a table; streams may follow each other.
    """

    def __init__(self, table: str, merge_every: int = MERGE_EVERY):
        self.table = table.rstrip("/")
        self.merge_every = merge_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pages = feed_edits(batch).where((F.col("topic") != "") & ~T.is_special(F.col("topic")))
        number = 1 + max(map(_number, fs.child_dirs(spark, self.table)), default=0)
        self._write(newest_edits(pages), f"added-{number:012d}")
        if len(_current_parts(spark, self.table)) > self.merge_every:
            self._write(read_page_state(spark, self.table), f"merged-{number + 1:012d}")

    def _write(self, pages: DataFrame, part: str) -> None:
        pages.sortWithinPartitions("channel", "topic").write.parquet(f"{self.table}/{part}")


def stream_page_state(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None, max_files_per_trigger: int | None = None,
                      merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the table of page states up to date while the feed streams in."""
    writer = (feed_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(PageStateWriter(table, merge_every)).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
