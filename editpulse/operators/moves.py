"""Page histories across renames, from the feed's move log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import text as T
from editpulse.operators.feed import keep_messages, parsed_once
from editpulse.session import checkpointed

MOVE_LOG = "Special:Log/move"
# The two titles of a move: neither is empty nor holds ']]'.
MOVE_PATTERN = (r"moved \[\[(\]?[^\]]+(?:\][^\]]+)*\]?|\])\]\] to "
                r"\[\[(\]?[^\]]+(?:\][^\]]+)*?|\])\]\]")


def edits_with_moves(lines: DataFrame) -> DataFrame:
    """Edits of the ``PRIV`` lines, one per receipt, with the titles a move names
    as ``source`` and ``target``, else ``''``."""
    clean = F.col("_clean")
    titles = [F.when(F.col("topic") == MOVE_LOG, F.regexp_extract(clean, MOVE_PATTERN, i)).otherwise("").alias(name)
              for i, name in ((1, "source"), (2, "target"))]
    fields = (keep_messages(lines).select("recv_id", "ts", T.clean_line("line").alias("_clean"))
              .select("recv_id", "ts", "_clean", T.channel_of(clean).alias("channel"), T.topic_of(clean).alias("topic")))
    return parsed_once(fields.select("recv_id", "ts", "channel", "topic", *titles)).dropDuplicates(["recv_id"])


def _first_move(rows: DataFrame, title: str, moves: DataFrame) -> DataFrame:
    """``rows`` with ``next``, the first later move of their ``title``, if any.

    Each move covers the time since the previous move of the same title, so a
    row meets one move at most and no title's edits are sorted.
    """
    previous = F.lag("at").over(Window.partitionBy("channel", "source").orderBy("at"))
    spans = moves.select(F.col("channel").alias("_channel"), "source", F.col("at").alias("next"), previous.alias("since"))
    found = ((F.col("channel") == F.col("_channel")) & (F.col(title) == F.col("source")) & (F.col("at") < F.col("next"))
             & (F.col("since").isNull() | (F.col("at") >= F.col("since"))))
    return rows.join(spans, found, "left").drop("_channel", "source", "since")


def follow_moves(moves: DataFrame) -> DataFrame:
    """Where each move leads: ``move``, the last ``title`` and the moves made.

    Every round doubles the number of moves that a row covers, so a chain of a
    thousand renames takes ten rounds.
    """
    state = checkpointed(_first_move(moves.drop("source"), "target", moves)
                         .select(F.col("at").alias("move"), F.col("target").alias("title"), F.lit(1).cast("long").alias("n"), "next"))
    while not state.where("next is not null").isEmpty():
        ahead = state.select(F.col("move").alias("next"), F.col("title").alias("_title"), F.col("n").alias("_n"),
                             F.col("next").alias("_next"))
        state = checkpointed(state.join(ahead, "next", "left").select(
            "move", F.coalesce("_title", "title").alias("title"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
            F.col("_next").alias("next")))
    return state.drop("next")


def page_histories(lines: DataFrame) -> DataFrame:
    """Every page edit with the title its page bears at the end of the data.

    Moves are followed in order of time, then receipt, within one channel.
    """
    edits = edits_with_moves(lines).withColumn("at", F.struct("ts", "recv_id"))
    moves = checkpointed(edits.where("source != ''").select("channel", "source", "target", "at"))
    pages = edits.where((F.col("topic") != "") & ~F.col("topic").startswith("Special:")).drop("source", "target")
    return (_first_move(pages, "topic", moves)
            .join(follow_moves(moves), F.col("next") == F.col("move"), "left")
            .select("recv_id", "ts", "channel", "topic", F.coalesce("title", "topic").alias("current_topic"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_moves")))
