"""Warn of edits that the wikis recorded but no relay delivered in time.

The feed and the wikis' own record are two streams that meet by revision
number; either may run ahead. A revision is decided once the feed's watermark
has passed its deadline, so no edit that still counts can be on its way. Edits
behind the allowed lateness go to the router's side table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from editpulse.operators.feed import feed_edits, revision_of
from editpulse.sources.tables import FEED_SCHEMA, REVISIONS_SCHEMA
from editpulse.streaming.feed_jobs import feed_stream
from editpulse.streaming.router import LATENESS, admitted_glob, interval_micros, start_router
from editpulse.streaming.windowed import start_with_partitions

MISSED_SCHEMA = "revision_id bigint, channel string, revised_at timestamp"
DEADLINE = "15 minutes"
# Revisions whose numbers agree but for the last 14 bits share one state: they are made at about the same time, and a
# call per block costs far less than one per revision.
BLOCK_BITS = 14
NEVER = 2**63 - 1


def missed_revisions(edits: DataFrame, revisions: DataFrame, lateness: str = LATENESS, deadline: str = DEADLINE) -> DataFrame:
    """Revisions that no edit delivered within ``deadline``, each once (both inputs are streams).

    Revisions may be years old when they arrive, so they take no part in the
    watermark: they have no event time, which neither moves it nor is late.
    What is known of a revision is dropped once it is decided. Edits whose revision
    is still unknown stay in the state, since the record may lag behind.
    """
    allowed = interval_micros(deadline)
    never = F.lit(NEVER).cast("bigint")
    delivered = edits.select(revision_of("url").alias("revision_id"), "ts", never.alias("revised_us"),
                             F.lit(None).cast("string").alias("channel")).where("revision_id is not null")
    recorded = (revisions.where("revised_at is not null")
                .select("revision_id", F.lit(None).cast("timestamp").alias("ts"),
                        F.unix_micros("revised_at").alias("revised_us"), "channel"))
    both = (delivered.union(recorded).withWatermark("ts", lateness)
            .withColumns({"first_us": F.coalesce(F.unix_micros("ts"), never), "block": F.shiftright("revision_id", BLOCK_BITS)}))
    columns = ["revision_id", "revised_us", "first_us", "channel"]

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        """One row per revision: when it was made, if known, and when its first edit arrived."""
        first = rows.groupby("revision_id", sort=False)["first_us"].min()
        known = rows[rows["revised_us"] != NEVER].drop_duplicates("revision_id").set_index("revision_id")
        return pd.DataFrame({
            "revision_id": first.index, "revised_us": known["revised_us"].reindex(first.index, fill_value=NEVER).to_numpy(),
            "first_us": first.to_numpy(), "channel": known["channel"].reindex(first.index, fill_value="").to_numpy()})

    def decide(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        open_ones = pd.DataFrame(dict(zip(columns, state.get))) if state.exists else None
        for frame in frames:
            if len(frame):
                open_ones = merged(pd.concat([merged(frame[columns]), open_ones]))
        known = (open_ones["revised_us"] != NEVER).to_numpy()
        due = np.where(known, open_ones["revised_us"], 0) + allowed
        in_time = known & (open_ones["first_us"].to_numpy() <= due)
        missed = known & ~in_time & (due // 1000 < state.getCurrentWatermarkMs())
        left = ~in_time & ~missed
        if left.any():
            state.update(tuple(open_ones.loc[left, name].tolist() for name in columns))
            if (left & known).any():
                state.setTimeoutTimestamp(int(due[left & known].min()) // 1000 + 1)
        elif state.exists:
            state.remove()
        if missed.any():
            yield open_ones.loc[missed, ["revision_id", "channel", "revised_us"]]

    missed = both.groupBy("block").applyInPandasWithState(
        decide, "revision_id bigint, channel string, revised_us bigint",
        "revision_id array<bigint>, revised_us array<bigint>, first_us array<bigint>, channel array<string>",
        "append", GroupStateTimeout.EventTimeTimeout)
    return missed.select("revision_id", "channel", F.timestamp_micros("revised_us").alias("revised_at"))


def stream_missed_revisions(spark: SparkSession, feed: str, revisions: str, results: str, work_dir: str,
                            lateness: str = LATENESS, deadline: str = DEADLINE, available_now: bool = True,
                            processing_time: str | None = None, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Append missed revisions to the table ``results`` while both folders fill.

    ``work_dir`` keeps the checkpoints and the routed feed, with its late rows.
    ``state_partitions`` is as for :func:`editpulse.streaming.windowed.run_windowed`.
    """
    router = start_router(feed_stream(spark, feed), f"{work_dir}/routed", f"{work_dir}/checkpoints/route", lateness,
                          available_now, processing_time)
    if available_now:
        router.awaitTermination()
    lines = spark.readStream.schema(FEED_SCHEMA).parquet(admitted_glob(f"{work_dir}/routed"))
    recorded = spark.readStream.schema(REVISIONS_SCHEMA).parquet(revisions)
    writer = (missed_revisions(feed_edits(lines), recorded, lateness, deadline).writeStream.format("parquet").outputMode("append")
              .option("path", results).option("checkpointLocation", f"{work_dir}/checkpoints/missed"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = start_with_partitions(spark, writer, state_partitions)
    if available_now:
        query.awaitTermination()
    return [router, query]
