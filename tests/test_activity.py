"""Disputes, similar titles, peaks, rate changes and samples against brute force on made-up edits."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from editpulse.operators.activity import (activity_cube, change_points, edit_rate_change_points, edit_review_sample,
                                          peak_concurrent_editors)
from editpulse.operators.disputes import influential_editors
from editpulse.operators.titles import near_identical_titles
from editpulse.sources.tables import EDITS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_ranks_solve_their_equation(spark):
    rng = random.Random(3)
    names = "abcdefghij"
    rows = [(i, rng.choice(names), rng.choice(names[:7] + " ").strip()) for i in range(60)] + [(100, "", "a"), (101, "p", "q")]
    reverts = spark.createDataFrame(rows + rows[:20], "recv_id long, editor string, reverted_editor string")
    got = {r.editor: r for r in influential_editors(reverts).collect()}
    w = Counter((u, v) for _, v, u in rows if u and v and u != v)
    nodes = sorted({name for pair in w for name in pair})
    suffered = {u: sum(n for (x, _), n in w.items() if x == u) for u in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        lost = sum(rank[u] for u in nodes if not suffered[u])
        rank = {v: (0.15 + 0.85 * lost) / len(nodes) + 0.85 * sum(rank[u] * n / suffered[u] for (u, x), n in w.items() if x == v)
                for v in nodes}
    assert {name: r["rank"] for name, r in got.items()} == pytest.approx(rank, abs=1e-10)
    assert all(got[v].n_suffered == suffered[v] and got[v].n_made == sum(n for (_, x), n in w.items() if x == v) for v in nodes)


def one_apart(a: str, b: str) -> int | None:
    if a == b:
        return 0
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else None


def test_similar_titles_match_all_pairs(spark):
    rng = random.Random(5)
    titles = ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(150)] + ["Special:ab", "Special:ac", "", "😀aaaa", "😁aaaa"]
    titles += [unicodedata.normalize("NFD", t) for t in titles[:60]]
    rows = [(i, T0, "", t, rng.choice(["en", ""]), "", "x", 0) for i, t in enumerate(titles)]
    got = near_identical_titles(spark.createDataFrame(rows + rows[:30], EDITS_SCHEMA)).collect()
    n = Counter((r[4], r[3]) for r in rows if r[3] and not r[3].startswith("Special:"))
    want = set()
    for channel, a in n:
        for other, b in n:
            forms = [unicodedata.normalize("NFC", t) for t in (a, b)]
            if channel == other and a.encode() < b.encode() and min(map(len, forms)) >= 5 and one_apart(*forms) is not None:
                want.add((channel, a, b, one_apart(*forms), n[channel, a], n[channel, b]))
    assert set(map(tuple, got)) == want and len(got) == len(want) > 20


def test_peaks_count_both_ends_of_a_session(spark):
    hour = 3600
    spans = [(0, 600), (600, 700), (600, 600), (650, 3 * hour + 5), (hour - 1, hour - 1), (5 * hour, 5 * hour), (5 * hour + 1, 5 * hour + 9)]
    sessions = spark.createDataFrame([(at(a), at(b)) for a, b in spans], "session_start timestamp, session_end timestamp")
    seconds = lambda name: (F.unix_seconds(name) - int(T0.timestamp())).alias(name)
    got = peak_concurrent_editors(sessions).select(seconds("hour"), "peak", seconds("peak_at")).collect()
    assert sorted(map(tuple, got)) == [(0, 3, 600), (hour, 1, hour), (2 * hour, 1, 2 * hour), (3 * hour, 1, 3 * hour), (5 * hour, 1, 5 * hour)]


def test_lasting_shift_is_dated_to_its_first_window(spark):
    # 4 edits a window, then 8 from window 60 on, and a single odd window before.
    counts = [4 + i % 2 for i in range(60)] + [8 + i % 2 for i in range(20)]
    counts[20] = 9
    rows = [(0, at(10 * w), "", "t", "en", "", "x", 0) for w, n in enumerate(counts) for _ in range(n)]
    rows += [(0, at(10 * w), "", "t", "steady", "", "x", 0) for w in range(80)]
    rows += [(0, at(10 * w), "", "t", "even", "", "x", 0) for w in range(0, 80, 2)]  # varies, but never for long
    found = edit_rate_change_points(spark.createDataFrame(rows, EDITS_SCHEMA)).orderBy("detected_at").collect()
    z = (np.array(counts) - np.mean(counts)) / np.std(counts)
    ups = [r for r in found if r.direction == "up"]
    assert {r.channel for r in found} == {"en"} and len(found) == len(list(change_points(z)))
    shown = spark.createDataFrame([(ups[0].changed_at,)], "t timestamp").select(F.unix_seconds("t")).first()[0]
    assert shown == int(T0.timestamp()) + 600


def test_change_points_by_hand():
    assert list(change_points(np.array([0, 3, 3, 0, 0, -9, 1]))) == [(5, 5, "down")]
    assert list(change_points(np.array([0, 3.5, 3, 9, 0]))) == [(2, 1, "up"), (3, 3, "up")]


def test_sample_prefers_large_changes_and_ignores_order(spark):
    rows = [(i, T0, "" if i % 10 == 9 else "u", "t", "en" if i % 50 else "fr", "", "x", 99 if i % 2 else 0) for i in range(6000)]
    edits = spark.createDataFrame(rows, EDITS_SCHEMA)
    first = {tuple(r) for r in edit_review_sample(edits).collect()}
    again = {tuple(r) for r in edit_review_sample(edits.union(edits).repartition(7)).collect()}
    assert first == again and Counter(r[0] for r in first) == {"en": 100, "fr": 100}
    large = sum(r[6] == 99 for r in first if r[0] == "en")
    assert large > 90 and {tuple(r) for r in edit_review_sample(edits, seed=2).collect()} != first


def test_subtotals_are_the_sums_of_their_parts(spark):
    editions = spark.createDataFrame([("en", "#en.w"), ("de", "#de.w"), ("commons", "#commons")], "channel string, irc_channel string")
    wikis = spark.createDataFrame([("en", "pedia"), ("de", "pedia"), ("commons", "media")], "channel string, family string")
    rows = [(1, at(0), "ann", "#en.w"), (1, at(0), "ann", "#en.w"), (2, at(1), "bo", "#de.w"), (3, at(2), "ann", "#de.w"),
            (4, at(3), "", "#odd"), (5, at(3600), "ann", "#commons")]
    cube = activity_cube(spark.createDataFrame(rows, "recv_id long, ts timestamp, editor string, irc_channel string"), editions, wikis)
    hour = ((F.unix_seconds("hour") - int(T0.timestamp())) / 3600).cast("int")
    got = {tuple(r) for r in cube.select(hour, "family", "edition", "n", "n_editors").collect()}
    by_hour = {(0, "pedia", "en", 1, 1), (0, "pedia", "de", 2, 2), (0, "", "", 1, 1), (1, "media", "commons", 1, 1),
               (0, "pedia", None, 3, 2), (0, "", None, 1, 1), (1, "media", None, 1, 1), (0, None, None, 4, 3), (1, None, None, 1, 1)}
    overall = {(None, "pedia", "en", 1, 1), (None, "pedia", "de", 2, 2), (None, "", "", 1, 1), (None, "media", "commons", 1, 1),
               (None, "pedia", None, 3, 2), (None, "", None, 1, 1), (None, "media", None, 1, 1), (None, None, None, 5, 3)}
    assert got == by_hour | overall


@pytest.mark.parametrize("report", [influential_editors, near_identical_titles, edit_rate_change_points, edit_review_sample])
def test_no_edits_give_no_rows(spark, report):
    empty = spark.createDataFrame([], EDITS_SCHEMA).withColumn("reverted_editor", F.lit(""))
    assert report(empty).collect() == []
