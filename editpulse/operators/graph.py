"""Communities of editors who edited the same pages.

Editors and pages form a bipartite graph; connected components are found by
min-label propagation over the edge list, with pointer jumping to shorten
chains. No editor pairs are ever built, so a page edited by thousands of
people costs one row per editor, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.learning import rank_positions
from editpulse.session import checkpointed


def coedit_edges(edits: DataFrame) -> DataFrame:
    """Distinct (editor, channel, topic) links of named editors to real pages."""
    return (edits.filter((F.col("editor") != "") & (F.col("topic") != "")
                         & ~F.col("topic").startswith("Special:"))
            .select("editor", "channel", "topic").distinct())


def connected_components(edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Smallest reachable vertex id of every vertex of a bipartite graph.

    ``edges`` holds ``(vid, pid)`` pairs of vertex and page ids, both longs.
    Each round gives every page the smallest label of its vertices, every
    vertex the smallest label of its pages, and then jumps each label to its
    own label's label. It stops when no label changes. Lineage is cut with
    ``checkpoint()`` (under ``spark.checkpoint.dir``), and each round's check
    reads the checkpointed labels, which carry the previous value along.
    """
    edges = checkpointed(edges)
    labels = checkpointed(edges.select("vid").distinct().select("vid", F.col("vid").alias("label")))
    rounds = 0
    while True:
        rounds += 1
        page = (edges.join(labels, "vid").groupBy("pid").agg(F.min("label").alias("plabel")))
        cand = (edges.join(page, "pid").groupBy("vid").agg(F.min("plabel").alias("cand")))
        stepped = labels.join(cand, "vid").select(
            "vid", F.col("label").alias("old"), F.least("label", "cand").alias("label"))
        parent = stepped.select(F.col("vid").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label").select(
            "vid", "old", F.least("label", "grand").alias("label"))
        if rounds % checkpoint_every == 0:
            jumped = checkpointed(jumped)
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("vid", "label")
        if changed == 0:
            return labels


def coedit_components(edits: DataFrame) -> DataFrame:
    """Each named editor with its community and the community's size.

    The distinct (editor, page) links are computed once and checkpointed;
    everything else derives from them. Editors and pages are numbered densely
    in name order, so the rounds shuffle and join longs; because numbering
    follows binary name order, the smallest number of a component is its
    smallest editor name.
    """
    named = checkpointed(edits.filter(F.col("editor") != "")
                         .select("editor", "channel", "topic").distinct())
    editors = rank_positions(named.select("editor").distinct(), "editor") \
        .withColumnRenamed("position", "vid")
    links = coedit_edges(named)
    pages = rank_positions(links.select("channel", "topic").distinct()
                           .withColumn("page", F.struct("channel", "topic")), "page") \
        .select("channel", "topic", F.col("position").alias("pid"))
    edges = links.join(editors, "editor").join(pages, ["channel", "topic"]).select("vid", "pid")
    labels = connected_components(edges)
    resolved = (editors.join(labels, "vid", "left")
                .select("editor", "vid", F.coalesce("label", "vid").alias("label")))
    names = editors.select(F.col("vid").alias("label"), F.col("editor").alias("component"))
    sizes = resolved.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return resolved.join(sizes, "label").join(names, "label").select("editor", "component", "size")
