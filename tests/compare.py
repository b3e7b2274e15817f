"""Compare a Spark result with a DuckDB statement as multisets of rows.

Values are brought to one canonical form first: instants as epoch
microseconds, dates as ISO text, floats rounded, lists as tuples.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from editpulse.sources.tables import table_path

TABLES = ["feed_lines", "archive_lines", "record_dumps", "typed_lines", "editions", "relay_receipts", "revisions", "wikis"]
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return bytes(v) if isinstance(v, bytearray) else v


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> Counter:
    cols = []
    for f in df.schema.fields:
        if columns and f.name not in columns:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return Counter(tuple(_canon(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(sql: str, data_dir: str, columns: list[str] | None = None) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    con.close()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {len(list((a - b).elements()))}: {only_a}\nsql-only {len(list((b - a).elements()))}: {only_b}"
