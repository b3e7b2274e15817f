"""Stable placement of rows into shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone. No table of
shards is kept, and appending a shard moves rows only into the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Loop lengths tried in turn: most keys settle within the first few jumps.
STEPS = (16, 128)
# Rows are numbered within this many parts of each shard.
PARTS = 512


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key of any type (null: a key too).

    From shard ``b`` a key jumps to ``(b + 1) / r`` for a random ``r`` drawn
    from the key and ``b``; the last shard before the jump leaves the range is
    its place. Every jump moves ahead, so ``shards`` steps always suffice.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        ahead = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), ahead.alias("next")))

    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    done = 0
    for steps in [s for s in STEPS if s < shards] + [shards]:
        rounds = F.sequence(F.lit(done), F.lit(steps))
        if done:
            rounds = F.when(state["next"] < shards, rounds).otherwise(F.array().cast("array<int>"))
        state = F.aggregate(rounds, state, jump)
        done = steps
    return state["at"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, column: str = "shard") -> DataFrame:
    """``rows`` with their shard; all other columns stay as they are."""
    return rows.withColumn(column, jump_shard(F.col(key), shards))


def number_within(rows: DataFrame, group: str, spread: list[str], column: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no promised order.

    A group is split into parts by a hash of the ``spread`` columns. Parts are
    counted, and each row gets its part's start plus its place in the part, so
    no task ever holds a whole group. Equal rows may swap numbers.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(PARTS)).cast("int"))
    sizes = parted.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.selectExpr(
        group, "_part",
        f"coalesce(sum(_n) over (partition by {group} order by _part rows between unbounded preceding "
        "and 1 preceding), 0) as _start")
    placed = parted.selectExpr(
        "*", f"row_number() over (partition by {group}, _part order by {', '.join(spread)}) - 1 as _place")
    return (placed.join(starts, [group, "_part"])
            .withColumn(column, F.col("_start") + F.col("_place")).select(*rows.columns, column))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place of every document: one row each with its shard and slot.

    Result: ``doc_id``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``law`` (``key``: key and shard count decide), ``shard``,
    ``slot`` (gapless from 0 in each shard) and ``grown_shard``, the shard with
    one more. A null text counts as empty; null ids share one shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"))
    rows = assign_shards(rows, "doc_id", shards)
    numbered = number_within(rows, "shard", ["doc_id", "text_crc32"])
    return assign_shards(numbered, "doc_id", shards + 1, "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write ``docs`` as Parquet, one folder ``shard=N`` per shard.

    Rows are rebalanced by shard first; Spark splits a large shard into
    several files, so one task never writes a whole shard.
    """
    placed = assign_shards(docs, "doc_id", shards)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
