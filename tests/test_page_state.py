"""The table of page states stays the same however the feed arrives (made-up lines)."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from editpulse.sources.tables import FEED_SCHEMA
from editpulse.streaming import page_state as PS

from .test_streaming import T0, wire, write_file


def feed(rng: random.Random) -> list[tuple]:
    rows = [(i, T0 + dt.timedelta(seconds=rng.randint(0, 40)), wire(rng.choice(["en", "de"]), f"T{rng.randint(0, 6)}", f"E{i}", i))
            for i in range(80)]
    return rows + [(90, T0 + dt.timedelta(days=1), wire("en", "Special:Log/move", "E", 1)), (91, T0, "PING"), (92, T0, None)]


def newest(rows: list[tuple]) -> dict:
    best = {}
    for recv_id, ts, line in rows:
        if line and "PRIV" in line and "Special:" not in line:
            page = line.split("#")[1].split(".")[0], line.split("[[\x0307")[1].split("\x03")[0]
            best[page] = max(best.get(page, (T0, -1)), (ts, recv_id))
    return {page: recv_id for page, (_, recv_id) in best.items()}


@pytest.mark.parametrize("merge_every", [1, 50])
def test_order_repeats_and_restarts_change_nothing(spark, merge_every):
    rng = random.Random(7)
    rows = feed(rng)
    folder = tempfile.mkdtemp(prefix="page-state-")
    source, table = os.path.join(folder, "source"), os.path.join(folder, "table")
    arrived = rows + rng.sample(rows, 30)
    rng.shuffle(arrived)
    for part in (arrived[:40], arrived[40:]):  # the stream stops and resumes in between
        for i in range(0, len(part), 25):
            write_file(spark, source, part[i:i + 25])
        PS.stream_page_state(spark, source, table, os.path.join(folder, "checkpoint"), max_files_per_trigger=1,
                             merge_every=merge_every).awaitTermination()
    got = PS.read_page_state(spark, table).collect()
    assert {(r.channel, r.topic): r.recv_id for r in got} == newest(rows) and len(got) == len(newest(rows))
    # A batch that runs again, and a new stream that starts from the beginning, leave the same table.
    PS.PageStateWriter(table, merge_every)(spark.createDataFrame(rows[:50], FEED_SCHEMA), 0)
    PS.stream_page_state(spark, source, table, os.path.join(folder, "fresh-checkpoint")).awaitTermination()
    assert sorted(PS.read_page_state(spark, table).collect()) == sorted(got)


def test_parts_that_were_not_completed_are_ignored(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="page-state-"), "table")
    assert PS.read_page_state(spark, table).collect() == []
    writer = PS.PageStateWriter(table)
    writer(spark.createDataFrame([(1, T0, wire("en", "A", "x", 1))], FEED_SCHEMA), 0)
    os.makedirs(os.path.join(table, "merged-000000000002"))  # as a lost driver leaves it
    writer(spark.createDataFrame([(2, T0, wire("en", "B", "x", 1))], FEED_SCHEMA), 1)
    assert sorted(r.topic for r in PS.read_page_state(spark, table).collect()) == ["A", "B"]
