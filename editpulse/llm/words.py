"""Words and tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.session import fresh_folder

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column, separators: str = r"[ \t-\r]+") -> Column:
    """The words of a text in order; a null or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case, fit for matching ASCII words.

    Other letters may change case too, but never into or out of ASCII: texts
    with the two letters whose lower case is ASCII take the slower exact way.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(text.contains("K") | text.contains("İ"),
                  F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())).otherwise(F.lower(text))


def positions(n: Column) -> Column:
    """The array 0 .. n-1, empty when ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with more columns, each computed once per row.

    A plain projection would be repeated inside later filters on it, and a word
    list even inside each step over its words.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


# Writer options for rows of up to some megabytes. A task holds a whole row group when it reads, so these are kept
# small, and checked after every row instead of every hundred.
LARGE_ROWS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Queries run inside pass at most ``rows`` rows to Python in one batch."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def saved(df: DataFrame, purpose: str, compression: str | None = None, options: dict | None = None) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    This cuts the lineage: a lost executor repeats nothing that came before.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def constant_array(values: list, kind: str) -> Column:
    """An array of constants; one text that Spark parses once keeps the plan small."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def constant_rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table of constants, stated in the plan itself."""
    structs = [F.struct(*[F.lit(value).alias(name) for value, name in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
