"""Writers: time-partitioned result tables and console previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.time import utc_date, utc_hour


def with_time_partitions(df: DataFrame, ts: str, hour: bool = False) -> DataFrame:
    """Add ``date`` (and ``hour``) in UTC from column ``ts`` for partitioning."""
    out = df.withColumn("date", utc_date(ts))
    return out.withColumn("hour", utc_hour(ts)) if hour else out


def write_results(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = ("date",), mode: str = "error") -> None:
    """Write a batch result under ``path``, partitioned by time.

    The default mode refuses to write into an existing table, so a job never
    removes data it did not make; pass ``mode='append'`` to add to one.
    """
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def preview(df: DataFrame, n: int = 10, truncate: bool = False) -> None:
    """Print up to ``n`` rows of a batch result, in no set order."""
    df.show(n, truncate=truncate)


def print_rows(df: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def preview_stream(df: DataFrame, n: int = 10, checkpoint: str | None = None,
                   processing_time: str | None = None):
    """Print up to ``n`` rows of every micro-batch of a streaming result."""
    writer = df.writeStream.format("console").option("numRows", n).option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.outputMode("append").start()


def preview_per_window(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of each window, ready for :func:`preview` or a console sink."""
    from editpulse.operators.windows import top_n
    ordered = [F.col(c) for c in df.columns if c not in ("window_start", "window_end")]
    return top_n(df, ["window_start"], ordered, n, rank="_row").drop("_row")
