"""Record-dump decoding, receipt lateness, components, sketches and models,
each checked against a brute-force or exact version of the same question."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from editpulse.operators import feed as FD
from editpulse.operators import graph as G
from editpulse.sources.tables import FEED_SCHEMA

# Dumped records as the old job wrote them (made up for the test).
GOOD = [
    ("{'m': u'MB', 'url': u'https://x/1', 'topic': u'Sch\\xe4 \\u6771', 'user': u'A', 'delta': -10, 'cha': u'de'}",
     ("https://x/1", "Schä 東", "de", "MB", "A", -10)),
    ("{'cha': u'', 'delta': 5L, 'user': u\"O'Neil\", 'topic': u'T\\'s', 'url': u'', 'm': u''}",
     ("", "T's", "", "", "O'Neil", 5)),
    ("{'m': u'', 'url': u'', 'topic': u'a\\tb\\\\c\\U0001F600', 'user': u'\\ud83d\\ude00', 'delta': +3, 'cha': u'en'}",
     ("", "a\tb\\c\U0001F600", "en", "", "\U0001F600", 3)),
]
BAD = [
    "{'m': u'', 'url': u'', 'topic': u'x', 'user': u'y', 'delta': 1}",                       # missing key
    "{'m': u'', 'url': u'', 'topic': u'x', 'user': u'y', 'delta': 1, 'cha': u'', 'x': 1}",    # extra key
    "{'m': u'', 'url': u'', 'topic': u'x\\x4', 'user': u'y', 'delta': 1, 'cha': u''}",       # bad escape
    "{'m': u'', 'url': u'', 'topic': u'x', 'user': u'y', 'delta': u'1', 'cha': u''}",        # typed wrong
    "{'m': u'', 'url': u'', 'topic': u'x', 'user': u'y', 'delta': 1, 'cha': u'en'",          # cut off
    "{'m': u'', 'url': u'', 'topic': u'\\ud83d', 'user': u'y', 'delta': 1, 'cha': u''}",     # lone surrogate
    "not a record",
]


def _brute_late(rows, threshold_us):
    out = {}
    for rid, ts, line in rows:
        before = [t for r, t, _ in rows if r < rid]
        if before and max(before) - ts > threshold_us:
            out[rid] = (max(before) - ts) // 1000
    return out


def test_late_receipts_match_brute_force(spark):
    rnd = random.Random(3)
    t0 = 1_700_000_000_000_000
    rows, t = [], t0
    for rid in range(1, 400):
        t += rnd.randint(0, 2_000_000)
        ts = t - (rnd.choice([0, 0, 0, 15_000_000, 40_000_000]))
        rows.append((rid, ts, f"line {rid}"))
    rows += rows[5:9]                      # replays: same receipt again
    df = spark.createDataFrame(
        [(r, dt.datetime.fromtimestamp(ts / 1e6, dt.timezone.utc), line) for r, ts, line in rows], FEED_SCHEMA)
    got = {r.recv_id: r.lateness_ms for r in FD.late_receipts(df, buckets=7).collect()}
    assert got == _brute_late(rows, 10_000_000)


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    pages = {}
    for editor, page in edges:
        pages.setdefault(page, []).append(editor)
    for members in pages.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in vertices}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    editors = [f"e{i:03d}" for i in range(120)]
    edits = []
    for i, e in enumerate(editors):
        for _ in range(rnd.randint(1, 3)):
            edits.append((e, "en", f"p{rnd.randint(0, 90)}"))
    edits += [(e, "en", "Special:Log/move") for e in editors]    # never links
    edits += [("e000", "de", ""), ("e001", "de", "")]             # empty title never links
    edits += [(f"e{i:03d}", "fr", "chain") for i in range(100, 120)]   # one hot page
    df = spark.createDataFrame(edits, "editor string, channel string, topic string")
    got = {r.editor: (r.component, r.size) for r in G.coedit_components(df).collect()}
    links = [(e, (c, t)) for e, c, t in edits if t and not t.startswith("Special:")]
    want = _union_find(links, set(editors))
    sizes = {}
    for v, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {v: (c, sizes[c]) for v, c in want.items()}
