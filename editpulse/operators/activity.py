"""How busy the wikis are: subtotals for dashboards, peaks, shifts and samples for review."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.sums import wide
from editpulse.functions.time import BATCH, HOUR, MICROS_PER_HOUR, window_col
from editpulse.operators.analytics import rates_per_window
from editpulse.operators.windows import top_n

MICROS_PER_MINUTE = 60_000_000
# Change detection: how far a window must be off to count, and when the sum of that is a change.
SLACK = 0.5
ALARM = 5.0


def activity_cube(edits: DataFrame, editions: DataFrame, wikis: DataFrame) -> DataFrame:
    """Edits and distinct editors per hour, wiki family and edition, with all subtotals.

    ``edits`` needs ``recv_id, ts, editor, irc_channel``
    (``feed.edits_with_irc_channel``); the IRC channel also tells editions
    apart whose name the parser leaves blank. A null ``hour``, ``family`` or
    ``edition`` means all of them; ``''`` stands for unknown ones. Edits are
    counted per editor first, and only those counts are copied per subtotal.
    """
    names = editions.groupBy("irc_channel").agg(F.min("channel").alias("channel"))
    known = names.join(wikis.select("channel", "family"), "channel", "left").withColumnRenamed("channel", "edition")
    counts = (edits.dropDuplicates(["recv_id"]).join(known, "irc_channel", "left")
              .select(window_col("ts", HOUR).start.alias("hour"), F.coalesce("family", F.lit("")).alias("family"),
                      F.coalesce("edition", F.lit("")).alias("edition"), "editor")
              .groupBy("hour", "family", "edition", "editor").agg(F.count(F.lit(1)).alias("n")))
    by = [["family", "edition"], ["family"], []]
    sets = [[*hour, *rest] for hour in (["hour"], []) for rest in by]
    return (counts.groupingSets([[F.col(name) for name in group] for group in sets], "hour", "family", "edition")
            .agg(F.sum("n").alias("n"), F.count_distinct("editor").alias("n_editors")).where("n > 0"))


def peak_concurrent_editors(sessions: DataFrame) -> DataFrame:
    """The largest number of sessions open at one instant of each hour, and when that was first so.

    ``sessions`` needs ``session_start`` and ``session_end``; both instants
    belong to the session. The load changes by steps. Steps are summed per
    minute, so an instant needs only the steps of its own minute and the total
    of all minutes before: no task sorts more than a minute of steps.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    hour = lambda at: F.floor(at / F.lit(MICROS_PER_HOUR))
    change = lambda at, step: F.struct(at.alias("at"), F.lit(step).alias("step"))
    # Hours in which sessions merely go on have no step of their own.
    ongoing = F.transform(F.sequence(hour(start), hour(end)), lambda h: change(h * MICROS_PER_HOUR, 0))
    steps = (sessions.select(F.inline(F.concat(ongoing, F.array(change(start, 1), change(end + 1, -1)))))
             .groupBy("at").agg(F.sum("step").alias("step"))
             .withColumn("minute", F.floor(F.col("at") / F.lit(MICROS_PER_MINUTE))))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (steps.groupBy("minute").agg(F.sum("step").alias("step"))
               .select("minute", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before")))
    load = F.col("before") + F.sum("step").over(Window.partitionBy("minute").orderBy("at"))
    return (steps.join(minutes, "minute").select("at", load.alias("load"))
            .groupBy(hour(F.col("at")).alias("h")).agg(F.max(F.struct("load", (-F.col("at")).alias("before"))).alias("top"))
            .select(F.timestamp_micros(F.col("h") * MICROS_PER_HOUR).alias("hour"), F.col("top.load").alias("peak"),
                    F.timestamp_micros(-F.col("top.before")).alias("peak_at"))
            .where("peak > 0"))


def change_points(rates: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """Cumulative sums (CUSUM) over standardised rates: where a change was found, since when, and its direction."""
    sums, since = {"up": 0.0, "down": 0.0}, {"up": 0, "down": 0}
    for i, z in enumerate(rates.tolist()):
        for direction, excess in (("up", z - SLACK), ("down", -z - SLACK)):
            if sums[direction] == 0:
                since[direction] = i
            sums[direction] = max(0.0, sums[direction] + excess)
        for direction in sums:
            if sums[direction] > ALARM:
                yield i, since[direction], direction
                sums = dict.fromkeys(sums, 0.0)
                break


def edit_rate_change_points(edits: DataFrame, size: str = BATCH) -> DataFrame:
    """When an edition's edit rate moved up or down for a while, not just in odd windows.

    Result: ``channel, detected_at, changed_at, direction``. Editions whose rate
    never varies are left out. One task walks through the windows of an
    edition, whose number depends on the time span, not on the edits.
    """
    rates = rates_per_window(edits, size).where("sd > 0")

    def walk(frame: pd.DataFrame) -> pd.DataFrame:
        first, last, step = (int(frame[name].iloc[0]) for name in ("first_us", "last_us", "step_us"))
        counts = np.zeros((last - first) // step + 1)
        counts[(frame["at_us"].to_numpy() - first) // step] = frame["n"]
        found = list(change_points((counts - frame["mean"].iloc[0]) / frame["sd"].iloc[0]))
        return pd.DataFrame({
            "channel": [frame["channel"].iloc[0]] * len(found), "detected_us": [first + i * step for i, _, _ in found],
            "changed_us": [first + i * step for _, i, _ in found], "direction": [d for _, _, d in found]}, dtype=object)

    at = F.unix_micros("window_start")
    step = F.unix_micros("window_end") - at
    found = (rates.select("channel", "n", "mean", "sd", at.alias("at_us"), step.alias("step_us"),
                          F.unix_micros("first_window").alias("first_us"), F.unix_micros("last_window").alias("last_us"))
             .groupBy("channel").applyInPandas(walk, "channel string, detected_us long, changed_us long, direction string"))
    return found.select("channel", F.timestamp_micros("detected_us").alias("detected_at"),
                        F.timestamp_micros("changed_us").alias("changed_at"), "direction")


def edit_review_sample(edits: DataFrame, seed: int = 1, size: int = 100) -> DataFrame:
    """A random, repeatable sample of each edition's edits in which larger changes are likelier.

    Weighted sampling without replacement: an edit draws an exponential time
    that is shorter the larger its change is, and the first ``size`` are taken.
    The draw depends on the seed and the receipt alone, so the sample is the
    same however the input is split, and samples of parts can be merged. Edits
    without a url are left out; copies of a receipt count once.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("recv_id").cast("string")), 256), 1, 13)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 52)
    drawn = (edits.where(F.col("url") != "").dropDuplicates(["recv_id"])
             .withColumn("draw", -F.log(uniform) / (F.abs(wide("delta")).cast("double") + 1)))
    return (top_n(drawn, ["channel"], [F.col("draw"), F.col("recv_id")], size)
            .select("channel", "recv_id", "ts", "url", "topic", "editor", "delta", "draw"))
