"""Streaming jobs on made-up feed files: results equal the batch answer, late
rows go to the side table, restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from editpulse.operators import analytics as A
from editpulse.operators.feed import feed_edits
from editpulse.sources.tables import FEED_SCHEMA
from editpulse.streaming import feed_jobs as FJ
from editpulse.streaming.windowed import WindowedJob, read_late_rows, read_results, run_windowed, state_partitions_for

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def wire(channel: str, title: str, editor: str, size: int) -> str:
    """A made-up edit line in the relay's wire form."""
    c = "\x03"
    return (f":rc!~rc@relay.example.net PRIVMSG #{channel}.wikipedia :{c}14[[{c}07{title}{c}14]]"
            f"{c}4 M{c}10 {c}02https://x/{title}{c} {c}5*{c} {c}03{editor}{c} {c}5*{c} ({size:+d}) {c}10c{c}")


def rows_at(start_id: int, seconds: list[float], channel="en"):
    return [(start_id + i, T0 + dt.timedelta(seconds=s), wire(channel, f"T{i % 3}", f"E{i % 4}", i))
            for i, s in enumerate(seconds)]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="stream-test-")


def write_file(spark, folder, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


CLOSING = [(10**9, T0 + dt.timedelta(days=2), wire("en", "Closing", "Z", 0))]


def test_stream_equals_batch_and_routes_late_rows(spark, workdir):
    src = os.path.join(workdir, "src")
    first = rows_at(1, [0, 5, 12, 30, 600, 1200]) + rows_at(100, [3, 4], channel="de")
    # 10 minutes behind the largest earlier time: counted. 19 minutes: late.
    second = [(200, T0 + dt.timedelta(seconds=600), wire("fr", "Late ok", "L", 1)),
              (201, T0 + dt.timedelta(seconds=60), wire("fr", "Too late", "L", 1))]
    for rows in (first, second, CLOSING):
        write_file(spark, src, rows)
    job = WindowedJob(source=src, results=os.path.join(workdir, "res"), work_dir=os.path.join(workdir, "w"))
    run_windowed(spark, job, A.edits_per_channel, max_files_per_trigger=1)
    kept = spark.createDataFrame(first + second[:1], FEED_SCHEMA)
    want = A.edits_per_channel(feed_edits(kept))
    got = read_results(spark, job.results, want.schema)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert [r.recv_id for r in read_late_rows(spark, job).collect()] == [201]


def test_restart_loses_and_repeats_nothing(spark, workdir):
    src = os.path.join(workdir, "src")
    job = WindowedJob(source=src, results=os.path.join(workdir, "res"), work_dir=os.path.join(workdir, "w"))
    part1 = rows_at(1, [0, 1, 2, 11, 25])
    part2 = rows_at(50, [26, 27, 40, 41, 55])
    write_file(spark, src, part1)
    run_windowed(spark, job, A.sliding_quietest_channel, max_files_per_trigger=1)
    write_file(spark, src, part2)
    write_file(spark, src, CLOSING)
    run_windowed(spark, job, A.sliding_quietest_channel, max_files_per_trigger=1)
    want = A.sliding_quietest_channel(feed_edits(spark.createDataFrame(part1 + part2, FEED_SCHEMA)))
    got = read_results(spark, job.results, want.schema)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_state_partitions_grow_with_the_input(spark):
    cores = spark.sparkContext.defaultParallelism
    small, large, larger = (state_partitions_for(spark, gb << 30) for gb in (0, 10, 60))
    assert small == cores and large > cores and larger == 6 * large


def test_saved_windows_are_printed_once(spark, workdir, capsys):
    src = os.path.join(workdir, "src")
    job = WindowedJob(source=src, results=os.path.join(workdir, "res"), work_dir=os.path.join(workdir, "w"))
    for rows in (rows_at(1, [0, 1, 2, 11]), CLOSING):
        write_file(spark, src, rows)
        run_windowed(spark, job, A.edits_per_topic, preview_rows=2)
    run_windowed(spark, job, A.edits_per_topic, preview_rows=2)
    printed = [line for line in capsys.readouterr().out.splitlines() if "2026" in line]
    # Three titles in the first window, of which two are shown, and one in the second.
    assert len(printed) == 3
    schema = A.edits_per_topic(feed_edits(spark.createDataFrame([], FEED_SCHEMA))).schema
    assert read_results(spark, job.results, schema).count() == 4


def test_archive_round_trip_and_ingest(spark, workdir):
    src = os.path.join(workdir, "src")
    rows = rows_at(1, [0, 1, 86400 + 5]) + [(9, T0, None), (10, T0, "PING :x\r"), (1, T0, rows_at(1, [0])[0][2])]
    write_file(spark, src, rows)
    archive = os.path.join(workdir, "archive")
    FJ.archive_raw_feed(spark, src, archive, os.path.join(workdir, "ck1")).awaitTermination()
    back = FJ.read_archive(spark, archive)
    original = spark.createDataFrame(rows, FEED_SCHEMA)
    assert back.drop("date").exceptAll(original).count() == 0
    assert original.exceptAll(back.drop("date")).count() == 0
    assert back.select("date").distinct().count() == 2
    edits_out = os.path.join(workdir, "edits")
    FJ.ingest_feed_edits(spark, archive, edits_out, os.path.join(workdir, "ck2")).awaitTermination()
    ingested = FJ.read_edits_table(spark, edits_out).drop("date", "hour")
    assert ingested.exceptAll(feed_edits(original)).count() == 0
    assert feed_edits(original).exceptAll(ingested).count() == 0


def test_merge_into_clean_table_is_idempotent(spark, workdir):
    table = os.path.join(workdir, "clean")
    rows = rows_at(1, [0, 1, 2, 3]) + [(2, T0 + dt.timedelta(seconds=1), rows_at(1, [0, 1])[1][2])]
    lines = spark.createDataFrame(rows, FEED_SCHEMA)
    FJ.merge_receipts(lines.filter("recv_id >= 3"), table, "b")
    FJ.merge_receipts(lines, table, "a")
    FJ.merge_receipts(lines, table, "a-again")
    clean = FJ.read_clean_feed(spark, table)
    assert clean.count() == 4
    assert clean.select("recv_id").distinct().count() == 4


def test_ingest_restart_writes_each_row_once(spark, workdir):
    src, out, ck = (os.path.join(workdir, n) for n in ("src", "edits", "ck"))
    part1 = rows_at(1, [0, 1, 2]) + [(1, T0, rows_at(1, [0])[0][2])]     # a replay stays
    part2 = rows_at(10, [3, 4]) + [(12, T0, None)]
    write_file(spark, src, part1)
    FJ.ingest_feed_edits(spark, src, out, ck).awaitTermination()
    write_file(spark, src, part2)
    FJ.ingest_feed_edits(spark, src, out, ck).awaitTermination()
    FJ.ingest_feed_edits(spark, src, out, ck).awaitTermination()
    got = FJ.read_edits_table(spark, out).drop("date", "hour")
    want = feed_edits(spark.createDataFrame(part1 + part2, FEED_SCHEMA))
    assert got.count() == want.count() == 6
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
