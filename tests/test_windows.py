"""Window semantics, ties, empty inputs and counting laws of the analytics.

Edits here are small made-up rows with the columns of parsed edits.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from editpulse.operators import analytics as A
from editpulse.operators import feed as FD
from editpulse.operators import profiles as P
from editpulse.operators.windows import assign_windows, count_per_window, leading_counts
from editpulse.plans import reports as R
from editpulse.sources.tables import EDITS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _edits(spark, rows):
    """rows: (seconds after T0, channel, topic, editor, delta)."""
    full = [(i, T0 + dt.timedelta(seconds=s), "", topic, ch, "", ed, d)
            for i, (s, ch, topic, ed, d) in enumerate(rows)]
    return spark.createDataFrame(full, EDITS_SCHEMA)


def test_heavy_editor_count_per_window_and_per_edit(spark):
    edits = _edits(spark, [(1, "en", "a", "x", 100), (2, "en", "a", "y", -101),
                           (3, "en", "a", "z", 60), (4, "en", "a", "z", -60)])
    assert A.heavy_editor_count(edits).first().n_editors == 2
    assert A.heavy_editor_count(edits, per="edit").first().n_editors == 1


def test_window_without_heavy_editor_gives_zero(spark):
    edits = _edits(spark, [(1, "en", "a", "x", 100)])
    assert A.heavy_editor_count(edits).first().n_editors == 0


def test_ties_go_to_the_smallest_channel(spark):
    edits = _edits(spark, [(1, "fr", "a", "x", 1), (2, "de", "a", "x", 1),
                           (3, "fr", "a", "x", 1), (4, "de", "a", "x", 1)])
    assert A.quietest_channel(edits).first().channel == "de"
    assert A.busiest_channel(edits).first().channel == "de"


def test_boundary_row_belongs_to_the_window_starting_there(spark):
    edits = _edits(spark, [(10, "en", "a", "x", 1)])
    base = int(T0.timestamp())

    def starts(df):
        return sorted(r.s - base for r in df.select(
            (F.unix_micros("window_start") / 1_000_000).cast("long").alias("s")).collect())

    assert starts(A.edits_per_channel(edits)) == [10]
    assert starts(A.sliding_edits_per_channel(edits)) == [-10, 0, 10]


def test_hottest_word_counts_each_occurrence(spark):
    edits = _edits(spark, [(1, "en", "b a a", "x", 1), (2, "en", "b", "x", 1),
                           (3, "en", "", "x", 1), (4, "ja", "東京 タワー", "x", 1)])
    got = {r.channel: (r.word, r.n) for r in A.hottest_word(edits).collect()}
    assert got == {"en": ("a", 2), "ja": ("タワー", 1)}


def test_silent_channels(spark):
    edits = _edits(spark, [(1, "en", "a", "x", 1), (2, "xx", "a", "x", 1), (15, "de", "a", "x", 1)])
    followed = spark.createDataFrame([("en",), ("de",), ("fr",)], "channel string")
    got = sorted((r.window_start.second, r.channel) for r in
                 A.silent_channels(edits, followed).collect())
    assert got == [(0, "de"), (0, "fr"), (10, "en"), (10, "fr")]


ANALYTICS = [A.word_counts, A.edits_per_channel, A.edits_per_topic, A.edit_size_range,
             A.heavy_editor_count, A.heavy_editors, A.quietest_channel, A.busiest_channel,
             A.hottest_word, A.sliding_edits_per_channel, A.sliding_quietest_channel,
             A.sliding_change_volume, A.sliding_hottest_topic, A.preview_batches,
             A.hourly_edits_per_channel, A.hourly_change_volume_per_channel,
             A.channel_rank_per_hour, A.running_edit_totals, A.new_pages_per_channel_hour,
             A.new_topics_per_hour, A.edit_rate_anomalies, P.top_editors_per_channel,
             P.top_topics_per_channel, P.flag_breakdown, P.log_event_counts,
             P.anonymous_edit_share, P.daily_channel_summary, P.edit_size_histogram,
             P.editor_activity_profile, P.topic_activity, P.cross_channel_editors,
             P.editor_sessions]


@pytest.mark.parametrize("fn", ANALYTICS, ids=lambda f: f.__name__)
def test_empty_input_gives_no_rows_with_full_schema(spark, fn):
    empty = spark.createDataFrame([], EDITS_SCHEMA)
    if fn is A.word_counts:
        empty = spark.createDataFrame([], "ts timestamp, line string")
    out = fn(empty)
    assert out.count() == 0
    assert len(out.columns) >= 2


def test_counting_laws(spark, sf001):
    edits = R.edits(spark, sf001)
    n = edits.count()
    assert A.edits_per_channel(edits).agg(F.sum("n")).first()[0] == n
    assert A.sliding_edits_per_channel(edits).agg(F.sum("n")).first()[0] == 3 * n
    assert A.sliding_change_volume(edits).agg(F.sum("n")).first()[0] == 10 * n
    volume = A.sliding_change_volume(edits)
    assert volume.filter(F.col("abs_delta") < F.abs("net_delta")).count() == 0
    hourly = A.hourly_change_volume_per_channel(edits)
    assert hourly.filter((F.col("added") - F.col("removed") != F.col("net_delta"))
                         | (F.col("added") + F.col("removed") != F.col("abs_delta"))).count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    edits = R.edits(spark, sf001)
    a = A.sliding_quietest_channel(edits)
    b = A.sliding_quietest_channel(edits.repartition(3, "topic"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_heavy_editors_agree_with_their_count(spark, sf001):
    edits = R.edits(spark, sf001)
    listed = A.heavy_editors(edits).groupBy("window_start").count()
    counted = A.heavy_editor_count(edits).filter("n_editors > 0") \
        .select("window_start", F.col("n_editors").alias("count"))
    assert listed.exceptAll(counted).count() == 0 and counted.exceptAll(listed).count() == 0
    per_edit = A.heavy_editor_count(edits, per="edit").withColumnRenamed("n_editors", "e")
    joined = per_edit.join(A.heavy_editor_count(edits), ["window_start", "window_end"])
    assert joined.filter(F.col("e") > F.col("n_editors")).count() == 0


def test_preview_keeps_at_most_ten_edits_per_window(spark, sf001):
    edits = R.edits(spark, sf001)
    preview = A.preview_batches(edits)
    sizes = preview.groupBy("window_start").count()
    expected = A.edits_per_channel(edits).groupBy("window_start").agg(
        F.least(F.sum("n"), F.lit(10)).alias("count"))
    assert sizes.exceptAll(expected).count() == 0 and expected.exceptAll(sizes).count() == 0
    keyed = edits.select("recv_id", "ts", "channel", "topic", "editor", "delta")
    assert preview.drop("window_start", "window_end").exceptAll(keyed).count() == 0


def _brute_sessions(events, gap_us):
    out = []
    for editor in sorted({e for e, _, _ in events}):
        rows = sorted((t, c) for e, t, c in events if e == editor)
        cur = [rows[0]]
        for t, c in rows[1:]:
            if t - cur[-1][0] <= gap_us:
                cur.append((t, c))
            else:
                out.append((editor, cur[0][0], cur[-1][0], len(cur), len({x for _, x in cur})))
                cur = [(t, c)]
        out.append((editor, cur[0][0], cur[-1][0], len(cur), len({x for _, x in cur})))
    return sorted(out)


def test_sessions_across_bucket_edges_match_brute_force(spark):
    import random
    rnd = random.Random(4)
    minute, gap = 60_000_000, 30 * 60_000_000
    base = int(T0.timestamp()) * 1_000_000
    events = []
    for editor in ("bot", "ann", "bo"):
        t = base + rnd.randint(0, 50) * minute
        for _ in range(60):
            t += rnd.choice([0, 1, minute, 9 * minute, gap, gap + 1, 2 * gap, 45 * minute])
            events.append((editor, t, rnd.choice(["en", "de", "fr"])))
    rows = [(i, dt.datetime.fromtimestamp(t / 1e6, dt.timezone.utc), "", "t", c, "", e, 0)
            for i, (e, t, c) in enumerate(events)]
    df = spark.createDataFrame(rows, EDITS_SCHEMA)
    got = sorted((r.editor, r.s, r.e, r.n_edits, r.n_channels) for r in P.editor_sessions(df).select(
        "editor", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"),
        "n_edits", "n_channels").collect())
    assert got == _brute_sessions(events, gap)


def _by_start(df, *columns):
    """Rows as (seconds from T0 to the window's start, *columns)."""
    start = ((F.unix_micros("window_start") - F.lit(int(T0.timestamp()) * 1_000_000)) / 1_000_000).cast("int")
    return sorted(tuple(r) for r in df.select(start.alias("s"), *columns).collect())


def test_hottest_topic_of_the_last_ten_seconds(spark):
    # One edit lies in all ten windows that contain it; equal counts go to the smaller title.
    edits = _edits(spark, [(20, "en", "b", "x", 1), (20.5, "en", "a", "x", 1), (22, "en", "b", "y", 1), (20, "de", "é", "x", 1)])
    want = [(s, "de", "é", 1) for s in range(11, 21)]
    want += [(s, "en", "a", 1) if s < 13 else (s, "en", "b", 2) for s in range(11, 21)] + [(21, "en", "b", 1), (22, "en", "b", 1)]
    assert _by_start(A.sliding_hottest_topic(edits), "channel", "topic", "n") == sorted(want)


def test_hottest_topic_matches_a_count_of_every_window(spark):
    # Made-up edits around the edge of a ten-minute stretch and far from it; some titles and editions are missing.
    random = Random(7)
    rows = [(random.choice([0, 590, 1500]) + random.randrange(80) / 4, random.choice(["en", "en", "de", "", None]),
             random.choice([None, "", "a", "b", *map(str, range(40))]), "x", 1) for _ in range(250)]
    edits = _edits(spark, rows + rows[:20])
    counts = Counter((k, c, t) for s, c, t, *_ in rows + rows[:20] for k in range(int(s) - 9, int(s) + 1))
    want = {}
    for (k, c, t), n in counts.items():
        want[k, c] = min(want.get((k, c), (0,)), (-n, t is not None, t or ""))
    got = A.sliding_hottest_topic(edits).select(F.unix_seconds("window_start").alias("s"), "channel", "topic", "n").collect()
    assert len(got) == len(want)
    assert {(r.s - int(T0.timestamp()), r.channel): (-r.n, r.topic is not None, r.topic or "") for r in got} == want


def test_only_titles_that_can_lead_are_copied_into_windows(spark):
    # 50 titles of the same second, one of them again two seconds later: one other title can lead.
    edits = _edits(spark, [(100, "en", f"t{i:02}", "x", 1) for i in range(50)] + [(102, "en", "t07", "x", 1)])
    copies = leading_counts(count_per_window(edits, ["channel", "topic"], "1 second"), ["channel"], "topic", "10 seconds", "1 second")
    assert Counter(r.topic for r in copies.collect()) == {"t00": 10, "t07": 12}


def test_edit_lies_in_three_sliding_windows(spark):
    edits = _edits(spark, [(30, "en", "edge", "x", 1), (39.999, "en", "inside", "x", 1)])
    placed = assign_windows(edits, "30 seconds", "10 seconds").select(
        F.col("window.start").alias("window_start"), "topic", (F.unix_seconds("window.end") - F.unix_seconds("window.start")).alias("n"))
    assert _by_start(placed, "topic", "n") == [(s, t, 30) for s in (10, 20, 30) for t in ("edge", "inside")]


def test_edit_sizes_may_be_negative_or_missing(spark):
    # A missing size is parsed as 0.
    edits = _edits(spark, [(1, "en", "a", "x", -500), (2, "en", "a", "x", 0), (3, "en", "a", "x", 7), (4, "fr", "a", "x", -3),
                           (11, "en", "a", "x", 0)])
    got = A.edit_size_range(edits)
    sizes = [c for c in got.columns if c not in ("window_start", "window_end", "channel")]
    assert _by_start(got, "channel", *sizes) == [(0, "en", -500, 7), (0, "fr", -3, -3), (10, "en", 0, 0)]


def test_a_title_counts_across_editions(spark):
    edits = _edits(spark, [(1, "en", "Rome", "x", 1), (2, "fr", "Rome", "y", 1), (3, "en", "rome", "x", 1), (12, "en", "Rome", "x", 1)])
    assert _by_start(A.edits_per_topic(edits), "topic", "total") == [(0, "Rome", 2), (0, "rome", 1), (10, "Rome", 1)]


def test_empty_words_count(spark):
    lines = spark.createDataFrame([(T0, " a  b"), (T0, "a"), (T0, ""), (T0 + dt.timedelta(seconds=10), "a")], "ts timestamp, line string")
    assert _by_start(A.word_counts(lines), "word", "n") == [(0, "", 3), (0, "a", 2), (0, "b", 1), (10, "a", 1)]


def test_only_followed_editions_stay(spark):
    edits = _edits(spark, [(1, "en", "a", "x", 1), (2, "it", "b", "x", 1), (3, "", "c", "x", 1), (4, "ja", "d", "x", 1), (5, "fr", "e", "x", 1)])
    editions = spark.createDataFrame([("en", True), ("it", False), ("ja", None), ("fr", True)], "channel string, subscribed boolean")
    kept = FD.keep_channels(edits, editions.where("subscribed"))
    assert sorted(r.topic for r in kept.collect()) == ["a", "e"] and kept.columns == edits.columns
