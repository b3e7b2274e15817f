"""Missed revisions from two streams of made-up rows that run ahead of each other, stop and resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from editpulse.sources.tables import REVISIONS_SCHEMA
from editpulse.streaming.missed import MISSED_SCHEMA, stream_missed_revisions

from .test_streaming import T0, wire, write_file


def edit(recv_id: int, minutes: float, revision: int) -> tuple:
    return recv_id, T0 + dt.timedelta(minutes=minutes), wire("en", "T", "E", 1).replace("https://x/T", f"https://x/?diff={revision}&oldid=1")


def revision(number: int, minutes: float | None) -> tuple:
    return number, "en", None if minutes is None else T0 + dt.timedelta(minutes=minutes)


FEED = [[edit(1, 0, 10), edit(2, 1, 11), edit(3, 20, 12), edit(3, 20, 12)],
        [edit(4, 15, 13), edit(5, 15.01, 14), edit(6, 40, 15)], [edit(7, 3000, 99)]]
REVISIONS = [revision(10, -1), revision(11, 2), revision(12, 0), revision(13, 0), revision(14, 0), revision(15, 39), revision(16, 5),
             revision(17, -3_000_000), revision(18, None), revision(19, 45)]


@pytest.mark.parametrize("first", ["feed", "revisions", "together"])
def test_each_missed_revision_appears_once(spark, first):
    root = tempfile.mkdtemp(prefix="missed-")
    feed, record, results, work = (os.path.join(root, name) for name in ("feed", "revisions", "results", "work"))

    def add(revisions):
        spark.createDataFrame(revisions, REVISIONS_SCHEMA).coalesce(1).write.mode("append").parquet(record)

    steps = {"feed": [(0, []), (1, []), (2, []), (None, REVISIONS)], "revisions": [(None, REVISIONS), (0, []), (1, []), (2, [])],
             "together": [(0, REVISIONS[::2]), (1, REVISIONS[1::2]), (2, [])]}[first]
    write_file(spark, feed, [])
    for part, revisions in steps:
        if part is not None:
            write_file(spark, feed, FEED[part])
        add(revisions)
        stream_missed_revisions(spark, feed, record, results, work)
    got = [r.revision_id for r in spark.read.schema(MISSED_SCHEMA).parquet(results).collect()]
    assert sorted(got) == [12, 14, 16, 17, 19]


def test_neighbouring_revisions_share_their_state(spark):
    root = tempfile.mkdtemp(prefix="missed-")
    feed, record, results, work = (os.path.join(root, name) for name in ("feed", "revisions", "results", "work"))
    write_file(spark, feed, [edit(i, 0, 1000 + i) for i in range(300)])
    spark.createDataFrame([], REVISIONS_SCHEMA).write.parquet(record)
    _, query = stream_missed_revisions(spark, feed, record, results, work)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
