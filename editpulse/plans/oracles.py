"""Reference SQL for the reports, as DuckDB statements over the same tables.

Each ``sql/<report>.sql`` states what a report returns in plain SQL over views
named after the tables (``feed_lines``, ``archive_lines``, ...). It shares no
code with the Spark plans, so the tests can compare the two. Placeholders
expand from the shared files ``sql/_parse.sql`` and ``sql/_repair.sql``:

* ``@EDITS@``  - the parsed edits of the feed's ``PRIV`` lines;
* ``@EDITS_WITH_LINES@`` - the same with each edit's raw ``line``;
* ``@PARSED@`` - the parse of every feed line;
* ``@REPAIR@`` - the repaired form of an archive ``line``;
* ``@ARCHIVE_EDITS@`` - the parsed edits of the repaired ``PRIV`` log lines.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text(encoding="utf-8")
    return "\n".join(l for l in text.splitlines() if not l.startswith("--"))


def _parse(cols: str, source: str) -> str:
    return _body("parse").replace("@COLS@", cols).replace("@SOURCE@", source)


def reference_sql(name: str) -> str:
    """The expanded reference statement of report ``name``."""
    return with_parsed_edits((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_parsed_edits(text: str) -> str:
    """A statement with its placeholders expanded."""
    repair = _body("repair")
    archive_source = (f"(SELECT file_path, line_no, file_mtime AS ts, {repair} AS line "
                      f"FROM archive_lines WHERE contains(line, 'PRIV'))")
    text = text.replace("@ARCHIVE_EDITS@", _parse("file_path, line_no, ts", archive_source))
    text = text.replace("@EDITS@", _parse("recv_id, ts", "feed_lines WHERE contains(line, 'PRIV')"))
    text = text.replace("@EDITS_WITH_LINES@", _parse("recv_id, ts, line", "feed_lines WHERE contains(line, 'PRIV')"))
    text = text.replace("@PARSED@", _parse("recv_id, ts", "feed_lines"))
    text = text.replace("@REPAIR@", repair)
    return text.strip()


def reports_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
