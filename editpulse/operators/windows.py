"""Window assignment and the shared count-by-key and top-N steps.

Windows are epoch-aligned ``[start, end)`` intervals. Aggregations keep the
``window`` struct as a grouping key until the very end, so that the same plan
runs on a stream, where a chained aggregation must group by the event-time
window of the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.time import BATCH, window_col

# Neighbouring panes are compared within stretches of time this long.
STRETCH = "10 minutes"


def assign_windows(df: DataFrame, size: str = BATCH, slide: str | None = None,
                   ts: str = "ts") -> DataFrame:
    """Add the ``window`` struct; a row lands in ``size / slide`` sliding windows."""
    return df.withColumn("window", window_col(ts, size, slide))


def count_per_window(df: DataFrame, keys: list[str], size: str = BATCH,
                     slide: str | None = None, name: str = "n",
                     panes: bool = False) -> DataFrame:
    """Rows per window and key: ``window, *keys, n``.

    Spark plans it as a partial hash aggregate in each map task, then a final
    one after the shuffle on ``(window, *keys)``; with the window in the key
    a popular key is spread over many reducers.

    A sliding window copies each row into ``size / slide`` windows before
    aggregating. With ``panes=True`` rows are first counted per slide-long
    pane and only the pane counts are copied, which saves that factor of
    work per row when a key has many rows per pane (editions, not titles).
    Streams keep the direct form: there each extra chained aggregation costs
    a state-store round trip per micro-batch, more than panes save.
    """
    if panes and slide is not None and slide != size and not df.isStreaming:
        return sliding_from_panes(df, keys, size, slide, {name: F.count(F.lit(1))}, {name: F.sum})
    return (df.groupBy(window_col("ts", size, slide).alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias(name)))


def sliding_from_panes(df: DataFrame, keys: list[str], size: str, slide: str,
                       partial: dict, merge: dict) -> DataFrame:
    """Sliding-window aggregates built from per-pane partial aggregates.

    ``partial`` maps output names to aggregates over the rows of a pane
    (a tumbling window of length ``slide``); ``merge`` maps the same names to
    the function that combines pane values (``F.sum``, ``F.min``, ``F.max``).
    A pane lies in exactly the windows that contain its last instant
    (``window_time``), since panes and windows share the slide's alignment.
    The two aggregations chain on event time, so this also runs on a stream.
    """
    pane = (df.groupBy(F.window("ts", slide).alias("pane"), *keys)
            .agg(*[agg.alias(out) for out, agg in partial.items()]))
    return (pane.groupBy(F.window(F.window_time("pane"), size, slide).alias("window"), *keys)
            .agg(*[merge[out](out).alias(out) for out in partial]))


def pick_one(counts: DataFrame, group: list[str], key: str, n: str = "n",
             smallest: bool = True) -> DataFrame:
    """The key with the smallest (or largest) ``n`` per group.

    Ties go to the key smallest in binary order. ``min(struct(...))`` is an
    associative aggregate: it runs partially in each map task and needs no
    sort, and it is accepted on a stream after another aggregation.
    """
    order = F.col(n) if smallest else -F.col(n)
    best = F.min(F.struct(order.alias("o"), F.col(key).alias("k"))).alias("best")
    picked = counts.groupBy(*group).agg(best)
    value = F.col("best.o") if smallest else -F.col("best.o")
    return picked.select(*group, F.col("best.k").alias(key), value.cast("bigint").alias(n))


def leading_counts(panes: DataFrame, group: list[str], key: str, size: str, slide: str) -> DataFrame:
    """Counts per sliding window, ``window, *group, key, n``, with at least the most frequent key of each group.

    ``panes`` has the counts per slide-long window. Most keys (titles) do not
    come again within a window's length. All windows around such a key count
    it alike, so only the best of each pane can lead, and each window takes the
    best of its panes. Only keys that come again are copied into every window.

    Stretches of time spread a busy group over many tasks. Near their edges,
    keys are treated as coming again, since their neighbours may be elsewhere.
    """
    placed = panes.select(F.window_time("window").alias("ts"), *group, key, "n")
    placed = placed.withColumn("stretch", window_col("ts", STRETCH)).repartition("stretch", *group)
    length, time = F.expr(f"interval {size}"), F.col("ts")
    same = Window.partitionBy("stretch", *group, key).orderBy("ts")
    alone = ((F.coalesce(F.lag("ts").over(same), "stretch.start") <= time - length)
             & (F.coalesce(F.lead("ts").over(same), "stretch.end") >= time + length))
    placed = placed.withColumn("alone", alone)

    again = sliding_from_panes(placed.where("not alone"), [*group, key], size, slide, {"n": F.sum("n")}, {"n": F.sum})
    best = pick_one(placed.where("alone"), ["stretch", *group, "ts"], key, smallest=False)
    # A window is made once, at its first pane, from the panes up to its end.
    ahead = (f"over (partition by stretch, {', '.join(group)} order by ts "
             f"range between current row and interval {size} following)")
    windows = (best.select("ts", *group, F.expr(f"collect_list(struct(ts, -n as o, {key} as k)) {ahead}").alias("next"),
                           F.lag("ts").over(Window.partitionBy("stretch", *group).orderBy("ts")).alias("before"))
               .withColumn("window", window_col("ts", size, slide))
               .where("before is null or before < window.start"))
    leader = F.expr("array_min(transform(filter(next, p -> p.ts < window.end), p -> struct(p.o, p.k)))")
    once = windows.select("window", *group, leader.alias("leader"))
    return once.select("window", *group, F.col("leader.k").alias(key), (-F.col("leader.o")).alias("n")).unionByName(again)


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition in ``order``, numbered from 1.

    The filter on ``row_number`` lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most ``n`` rows per
    partition key even when one key holds most of the data.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
            .filter(F.col(rank) <= n))
