"""How the tokens of one tokenizer line up with those of another.

Both tokenizers cut the same bytes. Places where tokens of both end split a
text into groups, and tokens of one group are linked. The first pass over the
documents finds every linked pair of ids. A minimal perfect hash numbers the
pairs, so each task counts documents in one dense vector, and the vectors are
summed as a tree. The second pass aligns the documents again and looks up the
counts of their links.

Neither tokenizer lets a token cross from a word into the space before the
next one. Each different word of a batch is therefore aligned only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from editpulse.llm.packing import encoding
from editpulse.llm.words import saved

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
# Documents aligned at a time, and pairs counted in one vector.
ROWS = 2000
PAIRS = 4_000_000

_CUT = re.compile(r"(?<=\S) (?=\S)")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


@cache
def _tokenizers(folder: str) -> tuple:
    """Both tokenizers, the byte length of each id of A and the bytes of each id of B."""
    a = encoding(os.path.join(folder, RANKS))
    b = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    sizes = np.array([len(a.decode_single_token_bytes(i)) for i in range(a.max_token_value + 1)])
    pieces = [bytes.fromhex(hit[1]) if (hit := _BYTE.fullmatch(piece)) else piece.replace("▁", " ").encode()
              for piece in map(b.id_to_piece, range(b.get_piece_size()))]
    return a, b, sizes, pieces


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of each run, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring ``bounds``."""
    total = np.r_[0, np.cumsum(values)]
    return total[bounds[1:]] - total[bounds[:-1]]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Different values in order; sorting is quicker here than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


@dataclass
class Aligned:
    """Documents as lists of words, and the alignment of each different word."""

    words: np.ndarray        # number of each word of each document
    bounds: np.ndarray       # where each document's words begin and end
    whole: np.ndarray        # whether both tokenizers give the document's bytes
    n_a: np.ndarray          # tokens of A, of B, and groups, per different word
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray        # linked ids, A's in the upper half, by different word
    links: np.ndarray        # where the links of each different word begin and end
    a: np.ndarray            # ids, and the number of the group of each
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum over the words of each document; 0 where it has no tokens."""
        return np.where(self.whole, _sums(values[self.words], self.bounds), 0)


def align(texts: list[str | None], folder: str) -> Aligned:
    """Align a space and each text, as both tokenizers cut it."""
    a, b, sizes, pieces = _tokenizers(folder)
    split = [_CUT.split(text) if text else [] for text in texts]
    coded = pa.array([word for words in split for word in words], pa.large_string()).dictionary_encode()
    different = coded.dictionary.to_pylist()
    ids_a = [a.encode_ordinary(" " + word) for word in different]
    ids_b = b.encode(different, num_threads=1) if different else []
    same = np.ones(len(different), bool)
    if b"".join([pieces[i] for i in chain.from_iterable(ids_b)]) != " ".join(["", *different]).encode():
        same[:] = [b"".join([pieces[i] for i in ids]) == b" " + word.encode() for word, ids in zip(different, ids_b)]
    for i in np.flatnonzero(~same):
        ids_a[i], ids_b[i] = [], []

    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
    end_a, end_b = np.cumsum(sizes[a]), np.cumsum(np.array([len(p) for p in pieces])[b])
    shared = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
    in_b = np.bincount(group_b, minlength=len(shared))
    partners = in_b[group_a]
    pairs = np.repeat(a, partners) << 32 | b[_runs((np.cumsum(in_b) - in_b)[group_a], partners)]

    bounds = np.r_[0, np.cumsum([len(words) for words in split])].astype(np.int64)
    words = coded.indices.to_numpy().astype(np.int64)
    tokens = np.r_[0, np.cumsum(n_a)]
    last = np.r_[-1, group_a][tokens]  # last group up to each word's end
    return Aligned(
        words, bounds, (_sums(~same[words], bounds) == 0) & (np.diff(bounds) > 0), n_a, n_b, np.diff(last),
        pairs, np.r_[0, np.cumsum(partners)][tokens], a, b, group_a, group_b)


def _digests(docs: Aligned) -> list[str]:
    """SHA-256 of the groups of each document, as text."""
    def listed(ids: np.ndarray, groups: np.ndarray) -> list[str]:
        out = [""] * (int(groups[-1]) + 1 if len(groups) else 0)
        for i, g in zip(ids.tolist(), groups.tolist()):
            out[g] = f"{out[g]},{i}" if out[g] else str(i)
        return out

    groups = list(map("|".join, zip(listed(docs.a, docs.group_a), listed(docs.b, docs.group_b))))
    ends = np.cumsum(docs.n_groups).tolist()
    texts = [";".join(groups[end - n:end]) for end, n in zip(ends, docs.n_groups.tolist())]
    words = docs.words.tolist()
    return [hashlib.sha256(";".join([texts[w] for w in words[i:j]]).encode()).hexdigest() if whole else ""
            for i, j, whole in zip(docs.bounds[:-1].tolist(), docs.bounds[1:].tolist(), docs.whole.tolist())]


def pair_documents(docs: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair, and how many of the documents hold it."""
    pairs, number = np.unique(docs.pairs, return_inverse=True)
    if not len(pairs):
        return pairs, pairs
    owner = np.repeat(np.arange(len(docs.whole)), np.diff(docs.bounds))
    kept = docs.whole[owner]
    held = _distinct(owner[kept] * len(docs.n_a) + docs.words[kept])
    owner, word = np.divmod(held, len(docs.n_a))
    sizes = np.diff(docs.links)[word]
    links = _distinct(np.repeat(owner, sizes) * len(pairs) + number[_runs(docs.links[word], sizes)])
    counts = np.bincount(links % len(pairs), minlength=len(pairs))
    return pairs[counts > 0], counts[counts > 0]


class PerfectHash:
    """Numbers n different keys from 0 to n - 1 without storing them.

    Each level marks the slots that exactly one key takes; keys that collide
    go on to the next level. A key's number is the count of marks before it.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            slots = self._slots(keys, len(self.levels), 64 * ceil(len(keys) / 32))
            taken = np.bincount(slots, minlength=64 * ceil(len(keys) / 32)) == 1
            marks = np.packbits(taken, bitorder="little").view("<u8")
            ends = placed + np.cumsum(np.bitwise_count(marks), dtype=np.int64)
            self.levels.append((marks, np.r_[placed, ends[:-1]]))
            placed, keys = int(ends[-1]), keys[~taken[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift in (30, 27):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; an unknown key gets any number, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (marks, before) in enumerate(self.levels):
            slots = self._slots(keys[left], level, 64 * len(marks))
            mark, bit = marks[slots >> 6], np.uint64(1) << (slots & 63).astype(np.uint64)
            hit = mark & bit != 0
            out[left[hit]] = before[slots[hit] >> 6] + np.bitwise_count(mark[hit] & (bit[hit] - np.uint64(1)))
            left = left[~hit]
        return out


@dataclass
class PairTable:
    """Counts of pairs by hash number; the keys tell strangers apart."""

    number: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PairTable:
        number = PerfectHash(keys)
        ordered = np.empty_like(keys)
        ordered[number(keys)] = keys
        return cls(number, ordered, np.zeros(len(keys), np.int64), np.zeros(len(keys), bool))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys the table holds, and their numbers."""
        at = self.number(keys)
        known = at >= 0
        known[known] = self.keys[at[known]] == keys[known]
        return known, at[known]

    def with_counts(self, counts: np.ndarray) -> PairTable:
        """The table with its counts, and marks at the highest of each id of A."""
        a = self.keys >> 32
        highest = np.zeros(int(a.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, a, counts)
        return PairTable(self.number, self.keys, counts, counts == highest[a])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def _count(table: PairTable, rows: Iterator[Row]) -> Iterator[np.ndarray]:
    total = np.zeros(len(table.keys), np.int64)
    for row in rows:
        known, at = table.find(np.frombuffer(row["pairs"], np.int64))
        total[at] += np.frombuffer(row["docs"], np.int64)[known]  # a row holds each pair once
    yield total


def count_pairs(docs: DataFrame, folder: str) -> Iterator[PairTable]:
    """How many documents hold each linked pair, in tables of bounded size.

    All pairs of one id of A share a table.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            pairs, counts = pair_documents(align(batch.column("text").to_pylist(), folder))
            yield pa.RecordBatch.from_pydict({"pairs": pa.array([pairs.tobytes()], pa.binary()),
                                              "docs": pa.array([counts.astype(np.int64).tobytes()], pa.binary())})

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("pairs"):
                yield pa.RecordBatch.from_pydict({"pair": np.frombuffer(row.as_buffer(), np.int64)})

    partial = saved(docs.select("text").mapInArrow(found, "pairs binary, docs binary"), "pair-counts")
    pairs = saved(partial.select("pairs").mapInArrow(listed, "pair long").distinct(), "pairs")
    tables = max(1, ceil(pairs.count() / PAIRS))
    context = docs.sparkSession.sparkContext
    for i in range(tables):
        own = pairs.where(F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(tables)) == i).toArrow()
        table = PairTable.of(np.sort(own["pair"].to_numpy()))
        shared = context.broadcast(table)
        total = np.zeros(len(table.keys), np.int64)
        if len(total):
            total = partial.rdd.mapPartitions(lambda rows: _count(shared.value, rows)).treeReduce(np.add, 3)
        yield table.with_counts(total)


def align_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """How both tokenizers of ``folder`` cut each document, and how usual that is.

    ``docs`` needs ``doc_id`` (long) and ``text``. Result per row: ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links whose count is
    the highest of their id of A; ``count_sum`` over the links; ``groups_sha256``,
    a digest of all ids by group. The count of a pair is the number of rows that
    hold it. Texts that are null or empty, or whose bytes a tokenizer changes
    (those with U+2581), have no tokens: their numbers are 0, the digest ''.
    Rows may repeat or lack an id.
    """
    schema = ("doc_id long, text string, n_a long, n_b long, n_groups long, n_links long, n_best long, "
              "count_sum long, groups_sha256 string")
    zero = F.lit(0).cast("long")
    rows = docs.select("doc_id", "text", zero.alias("n_best"), zero.alias("count_sum"))
    context = docs.sparkSession.sparkContext
    for step, table in enumerate(count_pairs(docs, folder)):
        shared = context.broadcast(table)

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                found = align(batch.column("text").to_pylist(), folder)
                known, at = shared.value.find(found.pairs)
                counts, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
                counts[known], best[known] = shared.value.counts[at], shared.value.best[at]
                per_word = {"n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": np.diff(found.links),
                            "n_best": _sums(best, found.links), "count_sum": _sums(counts, found.links)}
                sums = {name: found.per_document(values) for name, values in per_word.items()}
                for name in ("n_best", "count_sum"):  # other tables hold the rest
                    sums[name] = sums[name] + batch.column(name).to_numpy()
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": batch.column("text"), **sums,
                                                  "groups_sha256": _digests(found)})

        if step:
            rows = saved(rows, "alignments").select("doc_id", "text", "n_best", "count_sum")
        rows = rows.mapInArrow(look_up, schema)
    return rows.drop("text")
