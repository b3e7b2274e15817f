"""Standing of editors in disputes, from who reverts whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.session import checkpointed

DAMPING = 0.85
# The ranks are done when what is still on its way is this small a part of the whole.
PRECISION = 1e-12


def influential_editors(edits: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank over reverts: an editor passes standing on to those who revert them.

    ``edits`` needs ``recv_id``, ``editor`` and ``reverted_editor``
    (``feed.edits_with_reverted_editor``). Copies of a receipt count once;
    reverts of oneself or by nobody don't count. Result: ``editor``, ``rank``,
    ``n_made`` and ``n_suffered`` reverts. Ranks add up to 1.

    Up to a common factor, an editor's rank is 1 plus what comes in over the
    links, also at second and third hand. Each round moves only what came in
    during the last one, along reverts already summed per pair of editors.
    Chains of reverts are short, so few editors are left after some rounds.
    """
    reverts = edits.select("recv_id", "editor", "reverted_editor").where(
        (F.col("reverted_editor") != "") & (F.col("editor") != "") & (F.col("editor") != F.col("reverted_editor")))
    links = checkpointed(reverts.dropDuplicates(["recv_id"])
                         .groupBy(F.col("reverted_editor").alias("source"), F.col("editor").alias("target"))
                         .agg(F.count(F.lit(1)).alias("n")))
    made = F.struct(F.col("target").alias("editor"), F.col("n").alias("made"), F.lit(0).cast("long").alias("suffered"))
    suffered = F.struct(F.col("source").alias("editor"), F.lit(0).cast("long").alias("made"), F.col("n").alias("suffered"))
    nodes = checkpointed(links.select(F.inline(F.array(made, suffered))).groupBy("editor")
                         .agg(F.sum("made").alias("n_made"), F.sum("suffered").alias("n_suffered")))
    shares = checkpointed(links.join(nodes.select(F.col("editor").alias("source"), "n_suffered"), "source")
                          .select("source", "target", (damping * F.col("n") / F.col("n_suffered")).alias("share")))

    moving = nodes.select("editor", F.lit(1.0).alias("part"))
    parts, size = moving, nodes.count()
    left = size
    while left > PRECISION * size:
        moving = checkpointed(shares.join(moving, F.col("source") == F.col("editor"))
                              .groupBy(F.col("target").alias("editor")).agg(F.sum(F.col("share") * F.col("part")).alias("part")))
        parts = parts.union(moving)
        left = moving.agg(F.sum("part")).first()[0] or 0
    ranks = checkpointed(parts.groupBy("editor").agg(F.sum("part").alias("part")))
    total = ranks.agg(F.sum("part")).first()[0] or 1.0
    return ranks.join(nodes, "editor").select("editor", (F.col("part") / total).alias("rank"), "n_made", "n_suffered")
