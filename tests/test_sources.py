"""Readers of raw files and the command line, on made-up files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from editpulse import cli
from editpulse.plans.jobs import archive_edits
from editpulse.sources.tables import read_log_files, read_table, read_text_files
from editpulse.streaming.windowed import WindowedJob, read_late_rows


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_log_files_keep_path_line_numbers_and_mtime(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    # Made-up relay log lines in the stripped form, each ending in CR LF.
    _write(f"{root}/relay-00/feed-1.log",
           ":r PRIVMSG #en.wikipedia :14[[07Oak14]]4 M10 02https://x/1 5* 03Ann 5* (+5) 10fix\r\n"
           "PING :irc.example.net\r\n"
           ":r PRIVMSG #de.wikipedia :14[[07Öl14]]4 10 02https://x/2 5* 03Bo 5* (-3) 10\r\n")
    _write(f"{root}/relay-01/feed-1.log", "only line\r\n")
    os.utime(f"{root}/relay-00/feed-1.log", (1_772_400_000, 1_772_400_000))
    logs = read_log_files(spark, f"{root}/*/*.log")
    rows = {(os.path.basename(os.path.dirname(r.file_path)), r.line_no): r.line for r in logs.collect()}
    assert len(rows) == 4 and rows[("relay-00", 2)] == "PING :irc.example.net\r"
    mtime = logs.filter(F.col("file_path").contains("relay-00")).select(F.unix_seconds("file_mtime")).first()[0]
    assert mtime == 1_772_400_000
    edits = {r.line_no: (r.topic, r.channel, r.editor, r.delta) for r in archive_edits(logs).collect()
             if "relay-00" in r.file_path}
    assert edits == {1: ("Oak", "en", "Ann", 5), 3: ("Öl", "de", "Bo", -3)}


def test_text_files_are_lines_stamped_with_file_time(spark):
    root = tempfile.mkdtemp(prefix="text-")
    _write(f"{root}/a.txt", "one two\n\nthree\n")
    lines = read_text_files(spark, root)
    assert sorted(r.line for r in lines.collect()) == ["", "one two", "three"]
    assert lines.filter(F.col("ts").isNull()).count() == 0


def test_cli_report_and_windowed_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/report"
    cli.main(["report", "--name", "quietest_channel", "--data-dir", sf0001, "--output", out])
    assert spark.read.parquet(out).count() > 0
    work = tempfile.mkdtemp(prefix="cli-work-")
    src = f"{work}/src"
    read_table(spark, sf0001, "feed_lines").write.parquet(src)
    cli.main(["windowed", "--analytic", "edits_per_channel", "--source", src,
              "--output", f"{work}/results", "--work", f"{work}/w"])
    job = WindowedJob(source=src, results=f"{work}/results", work_dir=f"{work}/w")
    # Every window is still inside the allowed lateness, so none is final yet.
    assert read_late_rows(spark, job).count() == 0
