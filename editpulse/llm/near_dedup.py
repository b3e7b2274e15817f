"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Documents with the same set of five-word shingles collapse into one.
2. MinHash bands link every set to the smallest id of its band bucket. The
   connected sets form families, the only places where near copies can be.
3. Inside a family, signatures are compared in batches. A pair is dropped once
   the posterior chance that it is similar enough falls below ``MISS``; the
   others are verified on their full sets. Large families are compared block
   against block, each pair of blocks in its own task.
4. Verified links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.components import connected_components
from editpulse.llm.words import saved

SHINGLE = 5
PERCENT = 85
ROWS = 5
BATCH = 25
MISS = 1e-7
# Highest chance that a pair just similar enough shares no band.
BAND_MISS = 5e-7
BLOCK = 1024
# Size of the filter that keeps texts without candidates out of the shuffle, in bits.
FILTER_BITS = 1 << 24

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(percent: int) -> int:
    """Bands that miss a pair at ``percent`` with a chance of at most ``BAND_MISS``, in whole batches."""
    step = BATCH // ROWS
    return step * ceil(log(BAND_MISS) / log(1 - (percent / 100) ** ROWS) / step) if percent < 100 else step


@cache
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.RandomState(7)
    multiply, add = (random.randint(0, 1 << 32, count, dtype=np.uint64).astype(np.uint32) for _ in range(2))
    return multiply | np.uint32(1), add


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text.

    A-Z count as a-z. A text under five words is one shingle, one without
    words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    if not width:
        return hashes
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:len(words) - width + 1 + k]) * _MIX
        out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """MinHash signature of a non-empty set, one value per permutation."""
    multiply, add = _permutations(bands_for(percent) * ROWS)
    low = np.full(len(add), 0xFFFFFFFF, np.uint32)
    small = shingles.astype(np.uint32)[:, None]
    for i in range(0, len(small), 4096):
        np.minimum(low, (small[i:i + 4096] * multiply + add).min(axis=0), out=low)
    return low


def _band_keys(sig: np.ndarray) -> np.ndarray:
    out = np.arange(1, len(sig) // ROWS + 1, dtype=np.uint64)
    for column in sig.reshape(-1, ROWS).T.astype(np.uint64):
        out = (out ^ column) * _MIX
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.large_binary()).to_pylist()


def _describe(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in _texts(batch)]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([_band_keys(signature(s, percent)) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], names=["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in _texts(batch)]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("family"), batch.column("blocks"),
            pa.array([s.tobytes() for s in sets], pa.binary()),
            pa.array([signature(s, percent).tobytes() for s in sets], pa.binary()),
        ], names=["doc_id", "family", "blocks", "shingles", "signature"])


def fewest_matches(compared: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """Fewest equal values among ``compared`` that leave a pair in the race.

    With a uniform prior, the posterior chance of a similarity of at least
    ``percent`` after ``m`` matches is that of at most ``m`` successes in
    ``compared + 1`` draws.
    """
    p, chance = percent / 100, 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * p ** m * (1 - p) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def _contenders(sigs: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray,
                percent: int) -> tuple[np.ndarray, ...]:
    """Pairs of ``left`` and ``right`` that survive every batch, likeliest first."""
    found = []
    step = max(1, (1 << 22) // max(1, len(right)) // BATCH)
    for i in range(0, len(left), step):
        a = left[i:i + step]
        equal = (sigs[a, None, :BATCH] == sigs[None, right, :BATCH]).sum(axis=2)
        x, y = np.nonzero(equal >= fewest_matches(BATCH, percent))
        m, x, y = equal[x, y], a[x], right[y]
        ok = (x != y) & (100 * np.minimum(sizes[x], sizes[y]) >= percent * np.maximum(sizes[x], sizes[y]))
        m, x, y = m[ok], x[ok], y[ok]
        for done in range(BATCH, sigs.shape[1], BATCH):
            m = m + (sigs[x, done:done + BATCH] == sigs[y, done:done + BATCH]).sum(axis=1)
            ok = m >= fewest_matches(done + BATCH, percent)
            m, x, y = m[ok], x[ok], y[ok]
        found.append((m, x, y))
    m, x, y = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(-m, kind="stable")
    return x[order], y[order]


def verified_links(sets: list[np.ndarray], sigs: np.ndarray, left: np.ndarray, right: np.ndarray,
                   percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` that join all similar pairs.

    Every surviving pair is verified on its full sets, unless earlier links
    connect it already.
    """
    sizes = np.array([len(s) for s in sets])
    x, y = _contenders(sigs, sizes, left, right, percent)
    root = np.arange(len(sets))
    links = []
    for i in range(0, len(x), 4096):
        a, b = x[i:i + 4096], y[i:i + 4096]
        open_ = root[a] != root[b]
        for p, q in zip(a[open_].tolist(), b[open_].tolist()):
            if root[p] == root[q]:
                continue
            common = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
            if 100 * common >= percent * (len(sets[p]) + len(sets[q]) - common):
                links.append((p, q))
                root[root == root[q]] = root[p]
    return links


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of rows with equal ``keys`` from frames sorted by them."""
    held = []
    for frame in frames:
        if frame.empty:
            continue
        change = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
        cuts = [*np.flatnonzero(change[1:]) + 1, len(frame)]
        start = 0
        if held and (held[-1][keys].iloc[-1] != frame[keys].iloc[0]).any():
            yield pd.concat(held)
            held = []
        for cut in cuts:
            held.append(frame.iloc[start:cut])
            start = cut
            if cut < len(frame):
                yield pd.concat(held)
                held = []
    if held:
        yield pd.concat(held)


def _compare(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for group in whole_groups(frames, ["family", "i", "j"]):
        ids = group["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        sigs = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(ids), -1)
        block, (i, j) = group["block"].to_numpy(), group[["i", "j"]].iloc[0]
        links = verified_links(sets, sigs, np.flatnonzero(block == i), np.flatnonzero(block == j), percent)
        if links:
            yield pd.DataFrame({"a": ids[[p for p, _ in links]], "b": ids[[q for _, q in links]]})


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is among ``ids``, and a few others.

    The ids mark the bits of a map of fixed size, which is sent to every task.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    place, bit = F.floor(slot / 64), (slot % 64).cast("int")
    mark = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int))")
    marks = ids.groupBy(place.alias("place")).agg(F.bit_or(mark).alias("marks"))
    return (rows.join(F.broadcast(marks), place == F.col("place"))
            .where(F.getbit("marks", bit) == 1).select(*rows.columns))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of near copies of every document (``doc_id`` long, ``text``).

    Two documents are linked when their shingle sets share at least
    ``percent`` % of their union. Result: one row per input row with ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (it is the
    document's own). Null and blank texts are linked with nothing. Rows without
    an id are linked with nothing either: their component is null and they are
    kept. Rows that share an id are one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text")
    described = saved(rows.mapInArrow(
        lambda batches: _describe(batches, percent), f"doc_id {kind}, n_shingles long, digest binary, bands array<long>"), "shingles")
    distinct = saved(described.where("doc_id is not null and digest is not null").groupBy("digest")
                     .agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")), "sets")

    banded = distinct.select("first", F.explode("bands").alias("band"))
    pivots = (banded.groupBy("band").agg(F.min("first").alias("pivot"), F.max("first").alias("last"))
              .where("pivot < last").select("band", "pivot"))
    touching = banded.join(pivots, "band").where("first != pivot").select("first", "pivot")
    families = connected_components(touching, "first", "pivot")
    blocks = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = families.join(blocks, "root").select(F.col("id").alias("doc_id"), F.col("root").alias("family"), "blocks")

    sets = likely_among(rows, members).join(members, "doc_id").mapInArrow(
        lambda batches: _sets(batches, percent),
        f"doc_id {kind}, family {kind}, blocks int, shingles binary, signature binary")
    own, other = F.col("block"), F.col("other")
    pairs = (sets.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "family", "block", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"),
                     "shingles", "signature"))
    links = (pairs.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
             .mapInPandas(lambda frames: _compare(frames, percent), f"a {kind}, b {kind}"))
    components = connected_components(links, "a", "b")

    resolved = (distinct.select("digest", "first").join(components, F.col("first") == F.col("id"), "left")
                .select("digest", F.coalesce("root", "first").alias("component")))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (described.select("doc_id", "n_shingles", "digest").join(resolved, "digest", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
