"""Edge cases of cleaning, parsing, repair and tokenising, on hand-made lines.

All feed lines here are made up for the test; they imitate the relay's wire
form. Each case is checked against the Spark parser and the DuckDB reference.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from editpulse.functions import text as T
from editpulse.operators.feed import clean_feed, extract_revision_ids, parse_edits, repair_feed
from editpulse.plans.oracles import reference_sql
from editpulse.sources.tables import FEED_SCHEMA

C = "\x03"
# case, line, (url, topic, channel, flags, editor, delta)
PARSE_CASES = [
    ("plain", "#en.wikipedia :[[Oak]] M http://x/1 * Ann Lee * (+7) see [[Elm]]",
     ("http://x/1", "Oak", "en", "M", "Ann Lee", 7)),
    ("no flags", "#de.wikipedia :[[Öl]]  http://x/2 * Bo * (-3) /* intro */",
     ("http://x/2", "Öl", "de", "", "Bo", -3)),
    ("digits after a colour", f"#ja.wikipedia :[[{C}071984]] N http://x/3 * {C}03192.0.2.1{C} * (+1) ",
     ("http://x/3", "1984", "ja", "N", "192.0.2.1", 1)),
    ("bold and background", f"#fr.wikipedia :[[{C}04,12Pin\x0f]] B http://x/4 * Cy * (\x02-900\x02) ",
     ("http://x/4", "Pin", "fr", "B", "Cy", -900)),
    ("flags overrun", "#en.wikipedia :[[Oak]] M http://x/5 * Di * (+0) fix http link",
     ("http://x/5", "Oak", "en", "M http://x/5 * Di * (+0) fix", "Di", 0)),
    ("log event", "#en.wikipedia :[[Special:Log/move]] move  * Ed *  moved",
     ("", "Special:Log/move", "en", "", "Ed", 0)),
    ("hyphenated edition", "#zh-yue.wikipedia :[[Oak]] M http://x/6 * Fa * (+2) ",
     ("http://x/6", "Oak", "", "M", "Fa", 2)),
    ("trimmed", "#en.wikipedia :[[Oak]] M http://x/7 * Gu * (+2)",
     ("http://x/7", "Oak", "en", "M", "Gu", 0)),
    ("unsigned size", "#en.wikipedia :[[Oak]] M http://x/8 * Ha * (12) ",
     ("http://x/8", "Oak", "en", "M", "Ha", 0)),
    ("huge size", "#en.wikipedia :[[Oak]] M http://x/9 * Ha * (+99999999999999999999) ",
     ("http://x/9", "Oak", "en", "M", "Ha", 0)),
    ("line separator in title", "#en.wikipedia :[[A B]] M http://x/10 * Io * (+1) ",
     ("http://x/10", "A B", "en", "M", "Io", 1)),
    ("vertical tab is white space", "#en.wikipedia :[[Oak]] M http://x/11\x0b* Jo * (+1)\x0b",
     ("http://x/11", "Oak", "en", "M", "Jo", 1)),
    ("unrelated", "PING :irc.example.org", ("", "", "", "", "", 0)),
    ("null", None, ("", "", "", "", "", 0)),
]

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _feed(spark, lines):
    rows = [(i, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_parse_edge_cases(spark):
    got = {r["recv_id"]: tuple(r[1:]) for r in parse_edits(_feed(spark, [c[1] for c in PARSE_CASES]))
           .select("recv_id", "url", "topic", "channel", "flags", "editor", "delta").collect()}
    for i, (case, _, want) in enumerate(PARSE_CASES):
        assert got[i] == want, case


def test_reference_sql_parses_edge_cases_alike():
    con = duckdb.connect()
    rows = [(i, T0, c[1]) for i, c in enumerate(PARSE_CASES)]
    con.execute("CREATE TABLE feed_lines (recv_id BIGINT, ts TIMESTAMPTZ, line VARCHAR)")
    con.executemany("INSERT INTO feed_lines VALUES (?, ?, ?)", rows)
    got = {r[0]: tuple(r[2:]) for r in con.sql(reference_sql("parse_edits")).fetchall()}
    for i, (case, _, want) in enumerate(PARSE_CASES):
        assert got[i] == want, case


def test_cleaning_is_idempotent_and_keeps_the_rest(spark):
    lines = [f"a{C}12,34b{C}5,c{C},d\x02e\x1ff\r", "plain ü 東京\r", None, f"{C}{C}999"]
    once = clean_feed(_feed(spark, lines))
    twice = clean_feed(once)
    assert [r.line for r in once.orderBy("recv_id").collect()] == ["abcde" + "f\r", "plain ü 東京\r", "", "9"]
    assert once.exceptAll(twice).count() == 0


def test_repair_restores_the_live_form(spark):
    # Made-up stripped log lines, as a logger that lost the 0x03 bytes writes them.
    archive = spark.createDataFrame([
        ("f", 1, ":r PRIVMSG #en.wikipedia :14[[07Oak Tree14]]4 MB10 02https://x/1 5* 03Ann Lee 5* (+5) 10fix it\r",),
        ("f", 2, ":r PRIVMSG #en.wikipedia :14[[07Special:Log/move14]]4 move10 02 5* 03Ed 5* 10moved page\r",),
        ("f", 3, "PING :irc.example.net\r",),
        ("f", 4, ":r PRIVMSG #en.wikipedia :14[[07Cut off",),
    ], "file_path string, line_no long, line string")
    out = [r.line for r in repair_feed(archive).orderBy("line_no").collect()]
    assert out == [":r PRIVMSG #en.wikipedia :[[Oak Tree]] MB https://x/1 * Ann Lee * (+5) fix it",
                   ":r PRIVMSG #en.wikipedia :[[Special:Log/move]] move  * Ed *  moved page",
                   "PING :irc.example.net",
                   ":r PRIVMSG #en.wikipedia :14[[07Cut off"]
    parsed = parse_edits(repair_feed(archive).filter("line_no = 1"), keep=()).first()
    assert (parsed.topic, parsed.channel, parsed.flags, parsed.editor, parsed.delta) == \
        ("Oak Tree", "en", "MB", "Ann Lee", 5)


@pytest.mark.parametrize("line,tokens", [
    ("a  b ", ["a", "", "b", ""]),
    ("", [""]),
    ("\tx﻿y", ["\tx﻿y"]),
    (" Word word.", ["", "Word", "word."]),
])
def test_tokens_split_only_at_single_spaces(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(T.tokens("line").alias("t")).first().t == tokens


@pytest.mark.parametrize("editor,anonymous", [
    ("192.0.2.1", True), ("255.255.255.255", True), ("256.1.1.1", False), ("1.2.3", False),
    ("2001:db8::1", True), ("fe80::", True), ("abc:def", False), ("~2026-12345-6", True),
    ("~abc", False), ("Ann", False), ("", False), ("1.2.3.4.5", False),
])
def test_anonymous_editors(spark, editor, anonymous):
    df = spark.createDataFrame([(editor,)], "editor string")
    assert df.select(T.is_anonymous("editor").alias("a")).first().a is anonymous


def test_revision_ids(spark):
    edits = spark.createDataFrame([
        (1, "en", "https://x/w/index.php?diff=12&oldid=10&rcid=99"),
        (2, "en", "https://x/w/index.php?oldid=7&rcid=5"),
        (3, "en", "https://x/w/index.php?diff=&oldid=3"),
        (4, "en", "https://x/w/index.php?diff=99999999999999999999&oldid=4"),
        (5, "en", ""),
        (5, "en", ""),
        (6, "en", "https://x/?title=a"),
    ], "recv_id long, channel string, url string")
    got = {r.recv_id: (r.revision_id, r.parent_revision_id, r.rcid)
           for r in extract_revision_ids(edits).collect()}
    assert got == {1: (12, 10, 99), 2: (7, None, 5), 3: (3, None, None), 4: (4, None, None)}


def test_flag_set_stops_at_first_space(spark):
    df = spark.createDataFrame([("MB https://x * a * (+0) B",), ("!N",), ("",)], "flags string")
    got = [r.f for r in df.select(T.flag_set("flags").alias("f")).collect()]
    assert got == ["MB", "!N", ""]
    assert [r.b for r in df.select(T.has_flag(F.col("flags"), "B").alias("b")).collect()] == [True, False, False]
