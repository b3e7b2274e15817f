"""Find benchmark items inside documents.

Item-sized windows are laid over the documents wherever enough five-word
shingles of benchmark items lie close together, whatever their order. Windows
and items get a 64-bit SimHash of their shingles. A multi-index over five blocks
of bits finds every window and item of one length whose fingerprints differ in
at most 24 bits: then some block differs in at most four. Each such pair is
verified by the weighted overlap of its shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.near_dedup import likely_among
from editpulse.llm.words import ascii_lower, constant_array, positions, saved, words

SHINGLE = 5
MIN_SIMILARITY = 0.8
# At the least similarity about 10 of 64 bits differ; more than 24 do in a few of a million pairs.
RADIUS = 24
BLOCKS = 5
BLOCK_BITS = 13


def _shingle(w: Column, i: Column) -> Column:
    """Hash of five words from ``i``, or of all words of a shorter text."""
    return F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])


def _n_shingles(n: Column) -> Column:
    return F.when(n > 0, F.greatest(n - (SHINGLE - 1), F.lit(1))).otherwise(F.lit(0))


def _starts(n: Column) -> Column:
    return positions(_n_shingles(n))


def place_windows(texts: DataFrame, item_shingles: DataFrame, min_similarity: float) -> DataFrame:
    """Windows of the texts that may be similar to an item of their length.

    ``texts`` has ``doc_id``, ``text_id`` and the words ``w``. A similar window
    can be moved to its first shingle known from items without losing any, so
    windows begin at known shingles only. Those with too few known shingles
    are left out, and so are those whose left neighbour has all they have.
    Result: ``doc_id``, ``text_id``, ``n_words`` and ``start``.
    """
    known = item_shingles.select("h", "n_words").distinct()
    hits = (texts.select("doc_id", "text_id", F.size("w").alias("length"), "w", F.explode(_starts(F.size("w"))).alias("p"))
            .select("doc_id", "text_id", "length", "p", _shingle(F.col("w"), F.col("p")).alias("h"))
            .join(known, "h").groupBy("doc_id", "text_id", "length", "n_words")
            .agg(F.sort_array(F.collect_set("p")).alias("hits")))
    last = _n_shingles(F.col("n_words")) - 1
    # The small subtrahend keeps rounding from asking for one more.
    needed = F.ceil((last + 1) * F.lit(min_similarity) - F.lit(1e-6)).cast("int")
    enough = F.filter("hits", lambda p, k: F.coalesce(F.get("hits", k + needed - 1) <= p + last, F.lit(False)))
    first_of_run = F.array_except("hits", F.transform("hits", lambda p: p + 1))
    gaining = F.transform(F.array_intersect(F.transform("hits", lambda p: p + last), "hits"), lambda p: p - last)
    begin = F.explode(F.array_intersect(enough, F.array_union(first_of_run, gaining)))
    return (hits.select("doc_id", "text_id", "length", "n_words", begin.alias("p"))
            .select("doc_id", "text_id", "n_words",
                    F.greatest(F.lit(0), F.least(F.col("p"), F.col("length") - F.col("n_words"))).alias("start"))
            .distinct())


def fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the shingles ``h`` of each text: the columns ``keys`` and ``print``.

    Bit ``b`` is set when most shingles have it. Two counts share
    one sum, which keeps the aggregation to 32 columns.
    """
    halves = [F.sum(F.shiftrightunsigned("h", b).bitwiseAND(F.lit(0x100000001))).alias(f"s{b}") for b in range(32)]
    sums = shingles.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *halves)
    bits = []
    for b in range(32):
        low, high = F.col(f"s{b}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"s{b}", 32)
        bits.append(F.when(2 * low > F.col("n"), F.lit(1 << b)).otherwise(F.lit(0)).cast("long"))
        top = (1 << (b + 32)) - (1 << 64 if b == 31 else 0)
        bits.append(F.when(2 * high > F.col("n"), F.lit(top)).otherwise(F.lit(0)).cast("long"))
    return sums.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("print"))


def _near_blocks(print_: Column, flips: int) -> Column:
    """Each block of a fingerprint, also with up to ``flips`` of its bits flipped."""
    mask = (1 << BLOCK_BITS) - 1
    changes = constant_array([m for m in range(1 << BLOCK_BITS) if m.bit_count() <= flips], "int")

    def values(b: int) -> Column:
        own = F.shiftrightunsigned(print_, b * BLOCK_BITS).bitwiseAND(F.lit(mask)).cast("int")
        return F.transform(changes, lambda change: own.bitwiseXOR(change) + F.lit(b << BLOCK_BITS))

    return F.flatten(F.array(*[values(b) for b in range(BLOCKS)]))


def within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs of ``words`` and ``item_id`` of one ``n_words`` within ``RADIUS`` bits.

    In some block they differ in at most four bits: an item is listed under
    every value up to three bits away, and a window looks up every value up to
    one bit away.
    """
    index = items.select("item_id", "n_words", F.col("print").alias("item_print"),
                         F.explode(_near_blocks(F.col("print"), RADIUS // BLOCKS - 1)).alias("block"))
    probes = windows.select("*", F.explode(_near_blocks(F.col("print"), 1)).alias("block"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return probes.join(index, ["n_words", "block"]).where(near).select("words", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Result: ``doc_id``, ``item_id``, ``similarity``, ``start`` (first
    word of the best window) and ``n_words``. Words are compared in lower case.
    The similarity is the sum of the smaller shingle counts over that of the
    larger ones. An item or document under five words is one shingle, so a
    short item is found only where it is the whole document. Null or blank
    texts match nothing.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), words(ascii_lower(F.col("text"))).alias("w"))
    items = (benchmark.select("item_id", words(ascii_lower(F.col("text"))).alias("w")).where(F.size("w") > 0)
             .distinct().withColumn("n_words", F.size("w")))
    item_shingles = (items.select("item_id", "n_words", "w", F.explode(_starts(F.col("n_words"))).alias("i"))
                     .withColumn("h", _shingle(F.col("w"), F.col("i"))))
    places = saved(place_windows(texts, item_shingles, min_similarity), "windows")
    same = F.col("t.text_id").eqNullSafe(F.col("p.text_id")) & F.col("t.doc_id").eqNullSafe(F.col("p.doc_id"))
    spelling = F.array_join(F.slice("w", F.col("start") + 1, F.col("n_words")), " ")
    held = likely_among(docs.select("doc_id", "text"), places).select(
        "doc_id", F.xxhash64("text").alias("text_id"), words(ascii_lower(F.col("text"))).alias("w"))
    windows = saved(held.alias("t").join(places.alias("p"), same)
                    .select("t.doc_id", "n_words", "start", spelling.alias("words")), "leaks")
    spelled = windows.select("words", "n_words").distinct().withColumn("w", F.split("words", " "))
    shingled = (spelled.select("words", "n_words", "w", F.explode(_starts(F.size("w"))).alias("i"))
                .withColumn("h", _shingle(F.col("w"), F.col("i"))))
    near = within_radius(fingerprints(shingled, ["words", "n_words"]), fingerprints(item_shingles, ["item_id", "n_words"]))
    mine = (near.withColumn("w", F.split("words", " "))
            .select("words", "item_id", "w", F.explode(_starts(F.size("w"))).alias("i"))
            .groupBy("words", "item_id", _shingle(F.col("w"), F.col("i")).alias("h"))
            .agg(F.count(F.lit(1)).alias("mine")))
    theirs = item_shingles.groupBy("item_id", "h").agg(F.count(F.lit(1)).alias("theirs"))
    common = (mine.join(theirs, ["item_id", "h"]).groupBy("words", "item_id")
              .agg(F.sum(F.least("mine", "theirs")).alias("common")))
    size = F.size(_starts(F.size(F.split("words", " "))))
    items_size = items.select("item_id", F.size(_starts(F.col("n_words"))).alias("item_size"))
    alike = (common.join(items_size, "item_id")
             .withColumn("similarity", F.col("common") / (size + F.col("item_size") - F.col("common")))
             .where(F.col("similarity") >= min_similarity).select("words", "item_id", "similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words"))
    return (windows.join(alike, "words").groupBy("doc_id", "item_id").agg(best.alias("b"))
            .select("doc_id", "item_id", F.col("b.similarity").alias("similarity"),
                    (-F.col("b.before")).alias("start"), F.col("b.n_words").alias("n_words")))
