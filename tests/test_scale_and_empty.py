"""Exact numbering on many keys, jobs on feeds without edits, and streams that share a table."""

from __future__ import annotations

import datetime as dt
from editpulse.plans import jobs, reports
from editpulse.sources.tables import DUMP_SCHEMA, FEED_SCHEMA
from editpulse.streaming import feed_jobs

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _feed(spark, folder, lines, first_id=1):
    """Made-up receipts, one second apart."""
    rows = [(first_id + i, NOON + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{folder}/feed_lines.parquet")
    return str(folder)


def test_jobs_without_edits_return_no_rows(spark, tmp_path):
    folder = _feed(spark, tmp_path, ["PING :relay.example.net"] * 3)
    for job in (jobs.quietest_channel_job, jobs.sliding_quietest_channel_job, jobs.ingest_feed_edits,
                reports.quarantine_unparsed_lines):
        assert job(spark, folder).count() == 0, job.__name__


def test_dumps_without_good_records_give_no_edits(spark, tmp_path):
    rows = [("dumps/relay-00/irc-data-1772452800000", "part-00000", "not a record")]  # made up
    spark.createDataFrame(rows, DUMP_SCHEMA).write.parquet(f"{tmp_path}/record_dumps.parquet")
    assert jobs.import_record_dumps(spark, str(tmp_path)).count() == 0


def test_streams_with_own_checkpoints_share_a_table(spark, tmp_path):
    table = f"{tmp_path}/clean"
    for name, first_id in (("a", 1), ("b", 3)):
        source = _feed(spark, tmp_path / name, ["PING"] * 2, first_id) + "/feed_lines.parquet"
        feed_jobs.stream_dedup_feed(spark, source, table, f"{tmp_path}/checkpoint-{name}").awaitTermination()
    assert sorted(r.recv_id for r in feed_jobs.read_clean_feed(spark, table).collect()) == [1, 2, 3, 4]


def test_previews_print_every_window(spark, tmp_path, capsys):
    # A made-up edit in the feed's wire form, one per 10-second window.
    line = (":rcfeed!~rcfeed@relay.example.net PRIVMSG #en.wikipedia :\x0314[[\x0307Title\x0314]]\x034 M\x0310 "
            "\x0302https://en.example.org/w/?diff=1\x03 \x035*\x03 \x0303Editor\x03 \x035*\x03 (+5) \x0310note\x03")
    rows = [(i, NOON + dt.timedelta(seconds=10 * i), line) for i in range(30)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{tmp_path}/feed_lines.parquet")
    reports.preview_batches(spark, str(tmp_path))
    assert capsys.readouterr().out.count("Title") == 30
