"""Remove passages that repeat across documents.

Every window of 50 words is filed under its minimiser, the smallest hash of the
eight-word seeds inside it. Consecutive windows with one minimiser travel as one
packed string to the minimiser's bucket. There they are sorted by document, and
a window seen before belongs to an earlier document.

Three steps keep the traffic small without losing a window. Equal texts are
settled by their digest. Windows whose minimiser occurs in one document only
stay at home. Seeds that very many documents share are avoided as minimisers
where a window has another, so edges of popular passages spread over all
buckets; strings that repeat within a batch are settled before they travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.words import saved

WINDOW = 50
SEED = 8
SEEDS = WINDOW - SEED + 1
# A seed is popular when more than this share of all strings is filed under it,
# so at most 1 / POPULAR seeds are.
POPULAR = 1e-4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(1 << 63)
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def seed_hashes(words: list[bytes]) -> np.ndarray:
    """Hash of the eight words from each place on, below 2 ** 63."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.zeros(max(0, len(words) - SEED + 1), np.uint64)
    for k in range(SEED):
        out = (out ^ hashes[k:len(out) + k]) * _MIX
        out ^= out >> np.uint64(32)
    return out >> np.uint64(1)


def runs(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: the seed, first window and length."""
    if len(seeds) < SEEDS:
        none = np.zeros(0, np.int64)
        return none, none, none
    least = seeds
    width = 1
    while width < SEEDS:  # doubling: least[i] is the minimum of `width` seeds from i
        step = min(width, SEEDS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    return least[starts].view(np.int64), starts, np.diff(np.r_[starts, len(least)])


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0] + [len(p) for p in parts])
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, kind))


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.large_binary()).to_pylist()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, found = [], [], []
        for text in _texts(batch):
            words = (text or b"").split()
            counts.append(len(words))
            digests.append(hashlib.sha256(b" ".join(words)).digest())
            found.append(runs(seed_hashes(words)))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
            _lists([f[0] for f in found], pa.int64()), _lists([f[1] for f in found], pa.int32()),
            _lists([f[2] for f in found], pa.int32())],
            names=["doc_id", "n_words", "digest", "seeds", "starts", "counts"])


def _pack(popular: np.ndarray):
    """Pack windows to be compared; ``popular`` seeds rank behind all others."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts, shared = _texts(batch), batch.column("shared").to_pylist()
            seen, rows = {}, []
            for k in sorted(range(len(ids)), key=ids.__getitem__):
                words = (texts[k] or b"").split()
                seeds = seed_hashes(words)
                if len(popular):
                    at = np.minimum(np.searchsorted(popular, seeds), len(popular) - 1)
                    seeds = np.where(popular[at] == seeds, seeds | _TOP, seeds)
                for r in shared[k]:
                    first = r["start"]
                    for seed, start, count in zip(*(c.tolist() for c in runs(seeds[first:first + r["count"] + SEEDS - 1]))):
                        start += first
                        packed = b" ".join(words[start:start + count + WINDOW - 1])
                        mark = xxhash.xxh3_128_digest(packed)
                        if seen.setdefault(mark, ids[k]) != ids[k]:  # an earlier document of this batch has all these windows
                            rows.append((xxhash.xxh3_64_intdigest(mark, ids[k]) >> 1, ids[k], start, count, None))
                        else:
                            rows.append((seed, ids[k], start, count, packed))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), batch.schema.field("doc_id").type, pa.int32(),
                                                          pa.int32(), pa.binary()])],
                names=["seed", "doc_id", "start", "count", "packed"])

    return pack


def _repeated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows seen in an earlier document, from rows sorted by seed and document."""
    bucket, owner = None, {}
    for frame in frames:
        out = []
        for seed, doc, start, count, packed in zip(*(frame[c].tolist() for c in frame.columns)):
            if packed is None:
                out.append((doc, start, count))
                continue
            if seed != bucket:
                bucket, owner = seed, {}
            cuts = [0, *(np.flatnonzero(np.frombuffer(packed, np.uint8) == 32) + 1).tolist(), len(packed) + 1]
            since = None
            for i in range(count):
                again = owner.setdefault(packed[cuts[i]:cuts[i + WINDOW] - 1], doc) != doc
                if again and since is None:
                    since = i
                if not again and since is not None:
                    out.append((doc, start + since, i - since))
                    since = None
            if since is not None:
                out.append((doc, start + since, count - since))
        yield pd.DataFrame(out, columns=["doc_id", "start", "count"])


def cut_words(text: bytes, covered: np.ndarray) -> tuple[bytes, bytes]:
    """``text`` without the covered words, and its kept words joined by one space."""
    data = np.frombuffer(text, np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.r_[True, blank, True].astype(np.int8)))
    begins, ends = edge[::2], edge[1::2]
    # A word leaves with the white space behind it.
    behind = np.r_[begins[1:], len(text)]
    change = np.flatnonzero(np.diff(np.r_[True, covered, True].astype(np.int8)))
    rest = text[:begins[0]] if len(begins) else text
    for a, b in zip(change[::2], change[1::2]):
        rest += text[begins[a]:behind[b - 1]]
    kept = b" ".join(text[a:b] for a, b in zip(begins[~covered].tolist(), ends[~covered].tolist()))
    return rest, kept


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests, rests = [], [], []
        for text, spans in zip(_texts(batch), batch.column("spans").to_pylist()):
            covered = np.zeros(len(text.split()), bool)
            for s in spans:
                covered[s["start"]:s["start"] + s["count"] + WINDOW - 1] = True
            rest, kept = cut_words(text, covered)
            removed.append(int(covered.sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            rests.append(rest.decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
             pa.array(rests, pa.string())], names=["doc_id", "n_removed", "kept_sha256", "rest"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed.

    ``docs`` needs ``doc_id`` (long) and ``text``. A word goes when a window of
    50 words that covers it also starts in a document with a smaller id.
    Result: one row per input row with ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words joined by one space) and ``rest``, the
    kept text where it differs from the whole, else null. Null texts have no
    words. Rows without an id keep all words and remove none elsewhere; rows
    that share an id count as one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text")
    described = saved(rows.mapInArrow(
        _describe, f"doc_id {kind}, n_words long, digest binary, seeds array<long>, starts array<int>, counts array<int>"),
        "windows")
    firsts = described.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    owners = saved(described.where(F.size("seeds") > 0).join(firsts, "digest").where("doc_id = first")
                   .select("doc_id", F.inline(F.arrays_zip("seeds", "starts", "counts")))
                   .toDF("doc_id", "seed", "start", "count"), "runs")
    filed = saved(owners.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                             F.count(F.lit(1)).alias("n")), "seeds")
    total = filed.agg(F.sum("n")).first()[0] or 0
    popular = [r[0] for r in filed.where(F.col("n") > max(100, POPULAR * total)).select("seed").collect()]
    shared = (owners.join(filed.where("low < high").select("seed"), "seed", "left_semi")
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("shared")))
    involved = saved(rows.join(shared, "doc_id").dropDuplicates(["doc_id"]), "involved")

    packed = involved.mapInArrow(_pack(np.sort(np.array(popular, np.int64).view(np.uint64))),
                                 f"seed long, doc_id {kind}, start int, count int, packed binary")
    spans = (packed.repartition("seed").sortWithinPartitions("seed", "doc_id")
             .mapInPandas(_repeated, f"doc_id {kind}, start int, count int")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans")))
    cut = (involved.select("doc_id", "text").join(spans, "doc_id")
           .mapInArrow(_cut, f"doc_id {kind}, n_removed long, kept_sha256 string, rest string"))

    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= WINDOW)
    return (described.select("doc_id", "n_words", "digest").join(firsts, "digest", "left").join(cut, "doc_id", "left")
            .select("doc_id", "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(copy, F.lit(EMPTY_DIGEST))
                    .otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"),
                    F.when(copy, F.lit("")).otherwise(F.col("rest")).alias("rest")))
