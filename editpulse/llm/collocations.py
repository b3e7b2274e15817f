"""Phrases of two to four words that occur together more often than apart.

Texts are stored once as long blocks of numbered words of one language. A trie
in double-array form then gives every position of a block, all at once, the
number of the frequent phrase that begins there: first one word long, then two,
then three. A longer phrase can only be frequent if its first words and its
last words are, so candidates are the places where two numbered phrases
overlap. Each task counts its candidates, and Spark sums the counts.

A trie holds a bounded number of phrases. If a language has more, several tries
pass over the blocks one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.words import LARGE_ROWS, rows_at_once, saved
from editpulse.operators.windows import top_n

LONGEST = 4
FEWEST = 30
TOP = 2000
# A phrase goes if this share of its occurrences (in %) lies in a longer one.
ABSORBED = 80
TRIE_PHRASES = 1_000_000
# Texts in one block.
ROWS = 500
# Blocks that a task passes to Python together: a block has up to some megabytes.
BLOCKS = 8

# Everything that ends a piece of text becomes the word ".", A-Z become a-z.
_BREAK = b"."
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")


def split_words(texts: list[bytes]) -> list[bytes]:
    """The words of all texts in order, with "." between pieces and texts."""
    return b".".join([b"", *texts, b""]).translate(_LETTERS).replace(_BREAK, b" . ").split()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and ``ROWS`` texts: their different words, the counts, and the texts as places in that list."""
    for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
        texts = batch.column("text").cast(pa.large_binary())
        for lang in pc.unique(batch.column("lang")):
            own = texts.filter(pc.equal(batch.column("lang"), lang))
            coded = pa.array(split_words(own.to_pylist()), pa.binary()).dictionary_encode()
            places = coded.indices.to_numpy()
            counts = np.bincount(places, minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_pydict({
                "lang": [lang.as_py()], "words": pa.ListArray.from_arrays([0, len(counts)], coded.dictionary.cast(pa.string())),
                "counts": pa.array([counts], pa.list_(pa.int64())),
                "text": pa.array([places.astype("<i4").tobytes()], pa.binary())})


class PhraseTrie:
    """Double-array trie from two overlapping phrases to the longer one they make.

    A state is a slot of the two arrays. From state ``s``, byte ``c`` leads to
    slot ``base[s] + c``, if ``check`` names ``s`` there. The first phrase picks
    the starting state; the place of the second among all second phrases is
    read as three bytes.
    """

    SHIFTS = (16, 8, 0)

    def __init__(self, first: np.ndarray, second: np.ndarray, number: np.ndarray):
        self.first, state = np.unique(first, return_inverse=True)
        self.second, place = np.unique(second, return_inverse=True)
        size = len(self.first) + 2 * len(number) + 512
        self.base = np.zeros(size, np.int32)
        self.check = np.full(size, -1, np.int32)
        self.check[:len(self.first)] = -2  # starting states follow no other
        random = np.random.RandomState(3)
        for shift in self.SHIFTS:
            edges, edge = np.unique(state * 256 + (place >> shift & 255), return_inverse=True)
            state = self._place(edges >> 8, edges & 255, random)[edge]
        self.number = np.zeros(len(self.check), np.int64)
        self.number[state] = number

    def _place(self, parent: np.ndarray, byte: np.ndarray, random: np.random.RandomState) -> np.ndarray:
        """Give all edges of a level a slot, those of one parent side by side.

        All parents try a random base at once. Where two meet, the one with more edges stays.
        If most fail, the others move on to fresh slots.
        """
        _, node, size = np.unique(parent, return_inverse=True, return_counts=True)
        slots = np.zeros(len(parent), np.int64)
        left, low = np.argsort(size[node], kind="stable"), 0
        while len(left):
            start = random.randint(low, len(self.check) - 256, len(size))[node[left]]
            slot = start + byte[left]
            claim = np.zeros(len(self.check), np.int32)
            claim[slot] = node[left]
            lost = np.bincount(node[left], (self.check[slot] != -1) | (claim[slot] != node[left]), len(size)) > 0
            won = ~lost[node[left]]
            self.check[slot[won]] = parent[left[won]]
            self.base[parent[left[won]]] = start[won]
            slots[left[won]] = slot[won]
            if 4 * won.sum() < len(left):
                low, grown = len(self.check), 4 * len(left) + 512
                self.base = np.r_[self.base, np.zeros(grown, np.int32)]
                self.check = np.r_[self.check, np.full(grown, -1, np.int32)]
            left = left[~won]
        return slots

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each longer phrase, 0 for those that the trie lacks."""
        if not len(self.first):
            return np.zeros(len(first), np.int64)
        state = np.minimum(np.searchsorted(self.first, first), len(self.first) - 1)
        place = np.minimum(np.searchsorted(self.second, second), len(self.second) - 1)
        found = (self.first[state] == first) & (self.second[place] == second)
        for shift in self.SHIFTS:
            slot = np.where(found, self.base[state] + (place >> shift & 255), 0)
            found &= self.check[slot] == state
            state = slot
        return np.where(found, self.number[state], 0)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks one by one, since a batch of them can be large."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _array(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(column[0].as_buffer(), kind)


def _overlaps(starts: np.ndarray) -> np.ndarray:
    """Positions where a phrase begins and another one a word later."""
    return np.flatnonzero((starts[:-1] > 0) & (starts[1:] > 0))


def _packed(starts: np.ndarray) -> tuple[bytes, bytes]:
    """The different numbers, and each position's place among them, with one gap between phrases that don't touch."""
    after = np.r_[0, starts[:-1]]
    phrases, text = np.unique(starts[(starts > 0) | (after > 0)], return_inverse=True)
    return phrases.tobytes(), text.astype("<i4").tobytes()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pair of overlapping phrases of a block with its count."""
    for row in _rows(batches):
        phrases, text = _array(row["phrases"], "<i8"), _array(row["text"], "<i4").astype(np.int64)
        at = _overlaps(phrases[text])
        pairs, state = np.unique(text[at] * len(phrases) + text[at + 1], return_inverse=True)
        first, second = np.divmod(pairs, max(1, len(phrases)))
        yield pa.RecordBatch.from_pydict({
            "first": phrases[first], "second": phrases[second],
            "n": np.bincount(state, minlength=len(pairs)).astype(np.int64)})


def _parts(phrases: DataFrame) -> Iterator[tuple[DataFrame, bool]]:
    """The phrases in parts that fit one trie each, at least one, and whether it is the last."""
    parts = max(1, ceil(phrases.count() / TRIE_PHRASES))
    for i in range(parts):
        yield phrases.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == i), i == parts - 1


def _number_words(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Blocks with the numbers of their frequent words, and 0 for the others, in place of the words."""
    texts = blocks.select("lang", "words", "text", F.lit(None).cast("binary").alias("phrases"))
    for part, last in _parts(words):
        rows = part.select("lang", "phrase", "id").toArrow()
        known = {lang: rows.filter(pc.equal(rows["lang"], lang)) for lang in pc.unique(rows["lang"]).to_pylist()}
        shared = blocks.sparkSession.sparkContext.broadcast(
            {lang: (own["phrase"].combine_chunks(), own["id"].to_numpy()) for lang, own in known.items()})

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                listed, ids = shared.value.get(row["lang"][0].as_py(), (pa.array([], pa.string()), np.zeros(0, np.int64)))
                at = pc.index_in(row["words"][0].values, value_set=listed).fill_null(len(ids)).to_numpy()
                found = np.r_[ids, 0][at]
                if row["phrases"][0].is_valid:
                    found = found + _array(row["phrases"], "<i8")
                yield pa.RecordBatch.from_arrays([*row.columns[:3], pa.array([found.tobytes()], pa.binary())], schema=row.schema)

        texts = texts.mapInArrow(number, texts.schema)
        texts = saved(texts.select("phrases", "text") if last else texts, "frequent-words", "zstd", LARGE_ROWS)
        shared.unpersist()
    return texts


def _lengthen(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Blocks with the phrases, one word longer than before, that begin at each position."""
    texts = texts.select("phrases", "text", F.lit(None).cast("binary").alias("found"))
    for part, last in _parts(phrases):
        rows = part.select("first", "second", "id").toArrow()
        shared = texts.sparkSession.sparkContext.broadcast(PhraseTrie(*[column.to_numpy() for column in rows.columns]))

        def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                starts = _array(row["phrases"], "<i8")[_array(row["text"], "<i4")]
                found = _array(row["found"], "<i8").copy() if row["found"][0].is_valid else np.zeros(len(starts), np.int64)
                at = _overlaps(starts)
                found[at] += shared.value.find(starts[at], starts[at + 1])
                out = [*_packed(found), None] if last else [row["phrases"][0], row["text"][0], found.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([value], pa.binary()) for value in out], schema=row.schema)

        texts = texts.mapInArrow(advance, texts.schema)
        texts = saved(texts.select("phrases", "text") if last else texts, "phrases", "zstd", LARGE_ROWS)
        shared.unpersist()
    return texts


def _numbered(phrases: DataFrame) -> DataFrame:
    """Phrases with an ``id`` from 1 that stays the same from now on."""
    return saved(phrases.withColumn("id", F.monotonically_increasing_id() + 1), "frequent-phrases")


def _levels(blocks: DataFrame, words: DataFrame, fewest: int, longest: int) -> list[DataFrame]:
    """The frequent phrases of each length, each found from those one word shorter."""
    none = F.array().cast("array<long>")
    level = _numbered(words.where(F.col("n") >= fewest).withColumns({"heads": none, "tails": none}))
    levels, texts = [level], _number_words(blocks, level)
    for length in range(2, longest + 1):
        counts = (texts.mapInArrow(_candidates, "first long, second long, n long").groupBy("first", "second")
                  .agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))
        a, b = (level.select(F.col("id").alias(name), F.struct("lang", "phrase", "n", "heads", "tails").alias(part))
                for name, part in (("first", "a"), ("second", "b")))
        level = _numbered(counts.join(a, "first").join(b, "second").select(
            "a.lang", F.concat_ws(" ", "a.phrase", F.substring_index("b.phrase", " ", -1)).alias("phrase"), "n",
            F.concat("a.heads", F.array("a.n")).alias("heads"), F.concat(F.array("b.n"), "b.tails").alias("tails"),
            "first", "second"))
        levels.append(level)
        if length < longest:
            texts = _lengthen(texts, level)
    return levels


def frequent_phrases(docs: DataFrame, fewest: int = FEWEST, longest: int = LONGEST) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language, and the frequent phrases of each length from one word on.

    Phrases have ``lang``, ``phrase``, ``n`` and ``id``. Those of two words and
    more also name the overlapping phrases they consist of (``first``,
    ``second``) and list how often their first 1, 2, ... words occur (``heads``)
    and what follows those (``tails``).
    """
    rows = docs.where("text is not null").select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    blocks = saved(rows.mapInArrow(_blocks, "lang string, words array<string>, counts array<long>, text binary"),
                   "texts", "zstd", LARGE_ROWS)
    words = (blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).where(F.col("words") != _BREAK.decode())
             .groupBy("lang", F.col("words").alias("phrase")).agg(F.sum("counts").alias("n")))
    words = saved(words, "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))

    with rows_at_once(docs.sparkSession, BLOCKS):
        levels = _levels(blocks, words, fewest, longest)
    return totals, levels


def find_collocations(docs: DataFrame, fewest: int = FEWEST, top: int = TOP) -> DataFrame:
    """The most telling phrases of two to four words of every language.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); a null text is empty.
    A phrase of ``a`` occurrences is cut where its two parts, with ``l`` and
    ``r`` occurrences, hold together least: ``score`` is the smallest
    ``floor(2000000 * a / (l + r))``. Phrases that mostly occur inside a longer
    one are left out. Result: the first ``top`` of each language with ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``.
    """
    totals, levels = frequent_phrases(docs, fewest)
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    cuts = F.expr("""transform(arrays_zip(heads, tails), (cut, i) -> struct(
        (2000000 * cast(n as decimal(20,0))) div (cast(cut.heads as decimal(20,0)) + cut.tails) as score,
        i as after, cut.heads as l, cut.tails as r))""")
    scored = None
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        phrases = level.select("lang", "phrase", F.col("n").alias("a"), "id", F.array_min(cuts).alias("cut"))
        if longer is not None:
            # Whatever absorbs a phrase from further up also does so through a phrase one word longer.
            around = (longer.select(F.explode(F.array("first", "second")).alias("id"), "n")
                      .groupBy("id").agg(F.max("n").alias("longer")))
            phrases = (phrases.join(around, "id", "left")
                       .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * ABSORBED)))
        phrases = phrases.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        scored = phrases if scored is None else scored.unionByName(phrases)
    first = top_n(scored, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    return (first.join(totals, "lang")
            .select("lang", F.col("rank").cast("int"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
