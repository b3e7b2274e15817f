"""Windowed analytics over edits and text lines.

Each function takes a DataFrame of edits (``ts`` plus the six fields) or of
lines (``ts, line``) and returns one built only from Spark built-ins. All but
those on ``rates_per_window`` call no action, so each runs unchanged on a table or on a stream (in append mode,
after a watermark on ``ts``); the window struct is flattened into
``window_start, window_end`` only after the last aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import text as T
from editpulse.functions.sums import exact_sum, wide
from editpulse.functions.time import BATCH, HOUR, flatten_window, window_col
from editpulse.operators.windows import count_per_window, leading_counts, pick_one, sliding_from_panes, top_n
from editpulse.session import checkpointed

SLIDING_SIZE, SLIDING_SLIDE = "30 seconds", "10 seconds"      # last three batches
SHORT_SIZE, SHORT_SLIDE = "10 seconds", "1 second"            # last ten seconds


def word_counts(lines: DataFrame, size: str = BATCH, slide: str | None = None) -> DataFrame:
    """Occurrences of each space-separated token per window.

    Tokens come from splitting at every single space; empty tokens, case,
    punctuation and Unicode form are kept.
    """
    words = lines.select("ts", F.explode(T.tokens(F.col("line"))).alias("word"))
    return flatten_window(count_per_window(words, ["word"], size, slide))


def edits_per_channel(edits: DataFrame, size: str = BATCH, slide: str | None = None) -> DataFrame:
    """Edits per edition and window; ``''`` is an edition like any other."""
    return flatten_window(count_per_window(edits, ["channel"], size, slide, panes=True))


def edits_per_topic(edits: DataFrame, size: str = BATCH, slide: str | None = None) -> DataFrame:
    """Edits per page title and window, across all editions."""
    return flatten_window(count_per_window(edits, ["topic"], size, slide, name="total"))


def edit_size_range(edits: DataFrame, size: str = BATCH) -> DataFrame:
    """Smallest and largest signed size change per edition and window."""
    agg = edits.groupBy(window_col("ts", size).alias("window"), "channel").agg(
        F.min("delta").alias("min_delta"), F.max("delta").alias("max_delta"))
    return flatten_window(agg)


def _editor_chars(edits: DataFrame, size: str) -> DataFrame:
    return edits.groupBy(window_col("ts", size).alias("window"), "editor").agg(
        F.sum(F.abs(wide("delta"))).alias("chars"),
        F.max(F.abs(wide("delta"))).alias("largest"),
        F.count(F.lit(1)).alias("n_edits"))


def heavy_editor_count(edits: DataFrame, threshold: int = 100, per: str = "window",
                       size: str = BATCH) -> DataFrame:
    """Editors who changed more than ``threshold`` characters, per window.

    ``per='window'`` sums an editor's absolute deltas in the window;
    ``per='edit'`` asks for one single edit above the threshold. A window
    with edits but no such editor gives 0.
    """
    if per not in ("window", "edit"):
        raise ValueError("per must be 'window' or 'edit'")
    measure = "chars" if per == "window" else "largest"
    agg = _editor_chars(edits, size).groupBy("window").agg(
        F.count_if(F.col(measure) > threshold).alias("n_editors"))
    return flatten_window(agg)


def heavy_editors(edits: DataFrame, threshold: int = 100, size: str = BATCH) -> DataFrame:
    """Each editor above ``threshold`` characters per window, with the amount."""
    out = _editor_chars(edits, size).filter(F.col("chars") > threshold)
    return flatten_window(out.select("window", "editor", F.col("chars").try_cast("bigint").alias("chars"), "n_edits"))


def quietest_channel(edits: DataFrame, size: str = BATCH, slide: str | None = None) -> DataFrame:
    """The edition with the fewest edits per window; ties to the smallest code."""
    counts = count_per_window(edits, ["channel"], size, slide, panes=True)
    return flatten_window(pick_one(counts, ["window"], "channel", smallest=True))


def busiest_channel(edits: DataFrame, size: str = BATCH, slide: str | None = None) -> DataFrame:
    """The edition with the most edits per window; ties to the smallest code."""
    counts = count_per_window(edits, ["channel"], size, slide, panes=True)
    return flatten_window(pick_one(counts, ["window"], "channel", smallest=False))


def hottest_word(edits: DataFrame, size: str = BATCH, slide: str | None = None) -> DataFrame:
    """Most frequent page-title word per edition and window."""
    words = edits.select("ts", "channel", F.explode(T.tokens(F.col("topic"))).alias("word"))
    counts = count_per_window(words, ["channel", "word"], size, slide)
    return flatten_window(pick_one(counts, ["window", "channel"], "word", smallest=False))


def sliding_edits_per_channel(edits: DataFrame, size: str = SLIDING_SIZE,
                              slide: str = SLIDING_SLIDE) -> DataFrame:
    """Edits per edition over the last 30 seconds, every 10 seconds."""
    return edits_per_channel(edits, size, slide)


def sliding_quietest_channel(edits: DataFrame, size: str = SLIDING_SIZE,
                             slide: str = SLIDING_SLIDE) -> DataFrame:
    """The quietest edition of each 30-second window sliding by 10 seconds."""
    return quietest_channel(edits, size, slide)


def sliding_change_volume(edits: DataFrame, size: str = SHORT_SIZE,
                          slide: str = SHORT_SLIDE) -> DataFrame:
    """Edit count, net and absolute size change over all editions per window.

    On a table, totals are first taken per one-second pane, so each edit is
    aggregated once instead of once per window it lies in (see
    ``windows.count_per_window`` for why streams keep the direct form).
    """
    d = wide("delta")
    if edits.isStreaming:
        agg = edits.groupBy(window_col("ts", size, slide).alias("window")).agg(
            F.count(F.lit(1)).alias("n"), exact_sum(d).alias("net_delta"), exact_sum(F.abs(d)).alias("abs_delta"))
    else:
        partial = {"n": F.count(F.lit(1)), "net_delta": F.sum(d), "abs_delta": F.sum(F.abs(d))}
        agg = sliding_from_panes(edits, [], size, slide, partial,
                                 {"n": F.sum, "net_delta": exact_sum, "abs_delta": exact_sum})
    return flatten_window(agg)


def sliding_hottest_topic(edits: DataFrame, size: str = SHORT_SIZE,
                          slide: str = SHORT_SLIDE) -> DataFrame:
    """Most edited title per edition over the last 10 seconds, every second.

    On a table, only titles that can lead a window are copied into it.
    """
    if edits.isStreaming or slide in (None, size):
        counts = count_per_window(edits, ["channel", "topic"], size, slide)
    else:
        counts = leading_counts(count_per_window(edits, ["channel", "topic"], slide), ["channel"], "topic", size, slide)
    return flatten_window(pick_one(counts, ["window", "channel"], "topic", smallest=False))


def silent_channels(edits: DataFrame, followed: DataFrame, size: str = BATCH) -> DataFrame:
    """Followed editions without any edit, per window that has traffic.

    ``followed`` holds the editions the analyses follow (``channel``). Each
    window collects the editions it saw, and what it lacks of the followed ones
    is exploded, so no window is paired with every edition in a join.
    """
    wanted = followed.agg(F.collect_set("channel")).scalar()
    per_window = edits.groupBy(window_col("ts", size).alias("window")).agg(
        F.collect_set("channel").alias("seen"))
    missing = per_window.select("window", F.array_except(wanted, F.col("seen")).alias("missing"))
    out = missing.select("window", F.explode("missing").alias("channel"))
    return flatten_window(out)


def preview_batches(edits: DataFrame, n: int = 10, size: str = BATCH) -> DataFrame:
    """Up to ``n`` edits of each window, for a quick look at the feed."""
    with_w = edits.withColumn("window", window_col("ts", size))
    picked = top_n(with_w, ["window"], [F.col("ts"), F.col("recv_id")], n, rank="_pos")
    return flatten_window(picked.select("window", "recv_id", "ts", "channel", "topic",
                                        "editor", "delta"))


# Hourly reports -------------------------------------------------------------

def hourly_edits_per_channel(edits: DataFrame) -> DataFrame:
    """Edits and distinct editors per edition and UTC hour."""
    agg = edits.groupBy(window_col("ts", HOUR).alias("window"), "channel").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("editor").alias("n_editors"))
    return flatten_window(agg)


def hourly_change_volume_per_channel(edits: DataFrame) -> DataFrame:
    """Net, absolute, added and removed size change per edition and hour."""
    d = wide("delta")
    agg = edits.groupBy(window_col("ts", HOUR).alias("window"), "channel").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(d).alias("net_delta"),
        exact_sum(F.abs(d)).alias("abs_delta"),
        exact_sum(F.when(d > 0, d).otherwise(0)).alias("added"),
        exact_sum(F.when(d < 0, -d).otherwise(0)).alias("removed"))
    return flatten_window(agg)


def channel_rank_per_hour(edits: DataFrame) -> DataFrame:
    """Editions ranked by edits within each hour, 1, 2, 3 ... without gaps."""
    counts = flatten_window(count_per_window(edits, ["channel"], HOUR))
    w = Window.partitionBy("window_start").orderBy(F.desc("n"), F.asc("channel"))
    return counts.select("window_start", "window_end",
                         F.row_number().over(w).alias("rank"), "channel", "n")


def running_edit_totals(edits: DataFrame) -> DataFrame:
    """Hourly edits per edition with the running total since the first hour."""
    counts = flatten_window(count_per_window(edits, ["channel"], HOUR))
    w = (Window.partitionBy("channel").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("channel", "window_start", "window_end", "n",
                         F.sum("n").over(w).alias("running_n"))


def new_pages_per_channel_hour(edits: DataFrame) -> DataFrame:
    """Page creations (flag ``N``) and their bytes per edition and hour."""
    created = edits.filter(T.has_flag(F.col("flags"), "N"))
    agg = created.groupBy(window_col("ts", HOUR).alias("window"), "channel").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("delta").alias("bytes"))
    return flatten_window(agg)


def new_topics_per_hour(edits: DataFrame) -> DataFrame:
    """Titles seen for the first time, per edition and hour of first sight."""
    first = (edits.filter(F.col("topic") != "")
             .groupBy("channel", "topic").agg(F.min("ts").alias("ts")))
    agg = first.groupBy(window_col("ts", HOUR).alias("window"), "channel").agg(
        F.count(F.lit(1)).alias("n_new"))
    return flatten_window(agg)


def rates_per_window(edits: DataFrame, size: str = BATCH) -> DataFrame:
    """Edits per edition and window, with the edition's usual rate.

    Adds ``mean`` and ``sd`` of the edition, and the ``first_window`` and
    ``last_window`` of the whole input. Windows without an edit have no row. Mean and population deviation run over every window from the first to
    the last edit of the whole input, empty ones counting as zero. They come
    from sums of n and n squared over the non-empty windows and the number of
    windows in the range, so the empty windows are never built. The counts are
    checkpointed, since they are read three times.
    """
    counts = checkpointed(flatten_window(count_per_window(edits, ["channel"], size)))
    step = F.unix_micros("window_end") - F.unix_micros("window_start")
    span = counts.agg(
        ((F.max(F.unix_micros("window_start")) - F.min(F.unix_micros("window_start")))
         / F.max(step) + 1).cast("long").alias("n_windows"),
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window")).withColumn("_one", F.lit(1))
    stats = counts.groupBy("channel").agg(
        F.sum("n").alias("s1"), F.sum(F.col("n").cast("double") * F.col("n")).alias("s2"))
    # A global aggregate is exactly one row; attach it to every edition.
    stats = stats.withColumn("_one", F.lit(1)).join(F.broadcast(span), "_one")
    mean = F.col("s1") / F.col("n_windows")
    var = F.greatest(F.col("s2") / F.col("n_windows") - mean * mean, F.lit(0.0))
    stats = stats.select("channel", mean.alias("mean"), F.sqrt(var).alias("sd"), "first_window", "last_window")
    return counts.join(stats, "channel")


def edit_rate_anomalies(edits: DataFrame, size: str = BATCH, sigmas: float = 3.0) -> DataFrame:
    """Windows where an edition's edits exceed its mean by ``sigmas`` deviations."""
    return (rates_per_window(edits, size)
            .filter(F.col("n") > F.col("mean") + F.lit(sigmas) * F.col("sd"))
            .select("channel", "window_start", "window_end", "n", "mean", "sd"))


def revert_activity(edits: DataFrame) -> DataFrame:
    """Edits that undo others (revert, rollback, undo in the summary) per
    edition and hour, with their share of all edits: a vandalism signal.

    Needs the edits' ``comment`` column (``feed.edits_with_comments``).
    """
    agg = edits.groupBy(window_col("ts", HOUR).alias("window"), "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(T.is_revert(F.col("comment"))).alias("n_reverts"))
    return flatten_window(agg.withColumn("share", F.col("n_reverts") / F.col("n")))


def contested_topics(edits: DataFrame, min_editors: int = 3) -> DataFrame:
    """Titles that at least ``min_editors`` editors both added to and removed
    from within one hour, per edition: candidates for an edit war."""
    d = wide("delta")
    agg = edits.filter(F.col("topic") != "").groupBy(
        window_col("ts", HOUR).alias("window"), "channel", "topic").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("editor").alias("n_editors"),
        F.sum(F.when(d > 0, d).otherwise(0)).alias("added"),
        F.sum(F.when(d < 0, -d).otherwise(0)).alias("removed"))
    return flatten_window(agg.filter((F.col("n_editors") >= min_editors)
                                     & (F.col("added") > 0) & (F.col("removed") > 0))
                          .withColumns({c: F.col(c).try_cast("bigint") for c in ("added", "removed")}))


def reverted_editors(edits: DataFrame) -> DataFrame:
    """How often each editor's work was reverted, by how many, next to their edits.

    Needs the account each revert names (``feed.edits_with_reverted_editor``).
    An edit counts once for its own editor and once for the account it reverts,
    so one aggregation answers all; ``by`` is set on the second kind only.
    """
    own = F.struct(F.col("editor").alias("name"), F.lit(None).cast("string").alias("by"))
    revert = F.struct(F.col("reverted_editor").alias("name"), F.col("editor").alias("by"))
    roles = edits.select("channel", F.inline(F.array(own, revert))).filter(F.col("name") != "")
    return (roles.groupBy("channel", F.col("name").alias("reverted_editor"))
            .agg(F.count("by").alias("n_reverts"), F.count_distinct("by").alias("n_reverters"),
                 F.count_if(F.col("by").isNull()).alias("n_edits"))
            .filter(F.col("n_reverts") > 0))


def edit_latency(edits: DataFrame, relays: DataFrame, revisions: DataFrame) -> DataFrame:
    """Delay from saving a revision to its arrival, per relay and UTC hour.

    ``edits`` holds ``recv_id, ts, revision_id``, one row per receipt. Receipts
    of no known relay count under ``''``. Edits are counted per millisecond of
    delay first, so exact percentiles sort delays, not edits.
    """
    known = (edits.join(relays.select("recv_id", "relay"), "recv_id", "left")
             .join(revisions.select("revision_id", "revised_at"), "revision_id", "left"))
    delay = F.floor((F.unix_micros("ts") - F.unix_micros("revised_at")) / 1000).cast("long")
    counts = known.groupBy(window_col("ts", HOUR).alias("window"), F.coalesce("relay", F.lit("")).alias("relay"),
                           delay.alias("delay")).agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy("window", "relay")
    timed = F.when(F.col("delay").isNotNull(), F.col("c")).otherwise(0)
    ranked = (counts.withColumn("timed", timed).withColumn("total", F.sum("timed").over(group))
              .withColumn("upto", F.sum("timed").over(group.orderBy("delay"))))

    def percentile(p: int):
        return F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("delay")))

    return flatten_window(ranked.groupBy("window", "relay").agg(
        F.sum("c").alias("n"), F.sum("timed").alias("n_timed"), percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms"), F.max("delay").alias("max_ms")))


def bot_share_per_hour(edits: DataFrame) -> DataFrame:
    """Edits per edition and UTC hour with the part flagged as bot edits
    (``B`` in the flag set), to watch automated load next to human activity."""
    agg = edits.groupBy(window_col("ts", HOUR).alias("window"), "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(T.has_flag(F.col("flags"), "B")).alias("n_bot"))
    return flatten_window(agg.withColumn("bot_share", F.col("n_bot") / F.col("n")))
