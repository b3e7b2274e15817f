"""Reports on reverts, returning editors and edits that arrive as plain text."""

from __future__ import annotations

from datetime import datetime, timedelta

from editpulse.operators import analytics as A
from editpulse.operators import feed as FD
from editpulse.operators import moves as M
from editpulse.operators import profiles as P
from editpulse.streaming.feed_jobs import save_text_edits

START = datetime(2026, 3, 1, 10, 0)


def _line(editor: str, comment: str, delta: int = 1) -> str:
    """A made-up edit line in the form relays send."""
    return (f":rc PRIVMSG #en.wikipedia :\x0314[[\x0307T\x0314]]\x034 M\x0310 \x0302https://x.example/?diff=1&oldid=2\x03 "
            f"\x035*\x03 \x0303{editor}\x03 \x035*\x03 ({delta:+d}) \x0310{comment}\x03")


def test_reverts_count_for_the_account_they_name(spark):
    undo = "Undid revision 5 by [[Special:Contributions/Bad|Bad]]"
    lines = [_line("A", undo), _line("A", undo), _line("B", "Reverted edits by [[Special:Contributions/Bad]]"),
             _line("Bad", "vandal text"), _line("C", "Reverted [[x]] by [[Special:Contributions/Other]]")]
    df = spark.createDataFrame([(i, START, l) for i, l in enumerate(lines)], "recv_id long, ts timestamp, line string")
    got = [tuple(r) for r in A.reverted_editors(FD.edits_with_reverted_editor(df)).collect()]
    assert got == [("en", "Bad", 3, 2, 1)]


def test_one_absurd_size_change_does_not_stop_the_sums(spark):
    huge = 2 ** 63 - 1
    df = spark.createDataFrame([(i, START, _line("A", "", d)) for i, d in enumerate([huge, huge, -huge, -huge - 1])],
                               "recv_id long, ts timestamp, line string")
    row = A.hourly_change_volume_per_channel(FD.feed_edits(df)).first()
    assert row.net_delta == -1 and row.abs_delta is None
    assert A.sliding_change_volume(FD.feed_edits(df)).first().net_delta == -1
    assert A.heavy_editor_count(FD.feed_edits(df)).first().n_editors == 1


def test_cohorts_follow_editors_through_later_hours(spark):
    rows = [("a", 0), ("a", 0), ("a", 2), ("b", 0), ("c", 1), ("c", 2), ("", 0), (None, 1)]
    df = spark.createDataFrame([(START + timedelta(hours=h, minutes=5), e) for e, h in rows], "ts timestamp, editor string")
    got = sorted((r.cohort_start.hour - 10, *tuple(r)[1:]) for r in P.retention_cohorts(df).collect())
    assert got == [(0, 0, 2, 2, 1.0), (0, 2, 2, 1, 0.5), (1, 0, 1, 1, 1.0), (1, 1, 1, 1, 1.0)]


def test_text_lines_become_edits_once_across_restarts(spark, tmp_path):
    source, out, ck = (str(tmp_path / name) for name in ("in", "out", "ck"))
    for number in (1, 2):
        text = [_line(f"E{number}", "") + "\r", "PING :relay", _line(f"F{number}", "")]
        spark.createDataFrame([(t,) for t in text], "line string").write.mode("append").text(source)
        save_text_edits(spark, source, out, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert sorted(r.editor for r in got.collect()) == ["E1", "E2", "F1", "F2"]
    assert got.where("ts is null").count() == 0


def test_edits_follow_their_page_through_later_moves(spark):
    # Made-up titles: A is renamed five times; a new page A appears after the first move.
    chain = "ABCDEF"
    events = [("edit", "A")] + [("move", a, b) for a, b in zip(chain, chain[1:])] + [("edit", "A"), ("edit", "D"), ("move", "A", "Z]z")]
    rows = []
    for i, (kind, *titles) in enumerate(events):
        line = _line("E", "moved [[{}]] to [[{}]]".format(*titles) if kind == "move" else "")
        rows.append((i, START + timedelta(seconds=i // 3), line.replace("[[\x0307T", "[[\x0307" + (
            "Special:Log/move" if kind == "move" else titles[0]))))
    df = spark.createDataFrame(rows + rows[:3], "recv_id long, ts timestamp, line string")
    got = sorted((r.recv_id, r.topic, r.current_topic, r.n_moves) for r in M.page_histories(df).collect())
    assert got == [(0, "A", "F", 5), (6, "A", "Z]z", 1), (7, "D", "D", 0)]
