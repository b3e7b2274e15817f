"""Pack tokenised documents into training sequences with a controlled mixture.

Documents are spread over packing groups of bounded size. A group keeps one
queue per source and fills sequence after sequence: each source earns its target
share of a sequence, and the one furthest behind is served next, so what it
lacks carries over to later sequences. Groups start with what the sources were
short of in all groups before them.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.words import saved

LENGTH = 2048
END_ID = 1
# Tokens in a packing group: one task holds a group in memory.
GROUP_TOKENS = 4_000_000
# A source is served at least this many tokens at a time, if it has them.
LEAST_PIECE = 256

# The split pattern that byte-level BPE vocabularies of this kind are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# White space around a space, where a text can't be cut before each space.
_BLANK = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
UNCUT = f"{_BLANK} (?:{_BLANK}|$)|{_BLANK}{_BLANK}|{_BLANK}$|\\x{{1F}}"

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in a rank file (a base64 token and its id per line)."""
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return _encodings[path]


def encode_texts(texts: pa.Array, path: str) -> list[np.ndarray]:
    """Token ids of each text (null: none).

    A word with its leading space is always encoded alone, so each different
    one in the batch is encoded once. Texts with other white space next to a
    space are encoded as they stand.
    """
    encode = lambda t: np.array(encoding(path).encode(t, allowed_special="all"), np.uint32)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring_regex(texts, UNCUT)
    out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
    for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
        out[i] = encode(texts[int(i)].as_py())
    rest = np.flatnonzero(~whole.to_numpy(zero_copy_only=False))
    # Byte 0x1F marks the cuts; texts that hold it were set apart above.
    chunks = pc.split_pattern(pc.replace_substring(texts.take(pa.array(rest)), " ", "\x1f "), "\x1f")
    coded = chunks.flatten().dictionary_encode()
    ids = [encode(t) for t in coded.dictionary.to_pylist()]
    sizes = np.array([len(i) for i in ids], np.int64)
    flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
    codes = coded.indices.to_numpy()
    counts = sizes[codes]
    ends = np.cumsum(counts)
    # Token t of the batch is token (t - start of its chunk) of the chunk's ids.
    source = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - counts), counts) + np.arange(counts.sum())
    tokens = flat[source]
    bounds = np.r_[0, ends][chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]
    for i, a, b in zip(rest.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        out[i] = tokens[a:b]
    return out


def tokenize(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``source``, ``n`` and ``ids`` (little-endian unsigned 32 bits, ``end_id`` last).

    ``short_ids`` are the same ids as the smallest unsigned integers that fit
    the vocabulary: 16 bits for one of up to 65,536 tokens.
    """
    last = np.array([end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = np.min_scalar_type(max(encoding(vocabulary).max_token_value, end_id)).newbyteorder("<")
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                ids = [np.r_[i, last].astype("<u4") for i in encode_texts(batch.column("text"), vocabulary)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("source"), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array([i.astype(short).tobytes() for i in ids], pa.binary())],
                    names=["doc_id", "source", "n", "ids", "short_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
            .mapInArrow(run, f"doc_id {kind}, source string, n long, ids binary, short_ids binary"))


def fill_sequences(lengths: dict[str, list[int]], shares: dict[str, float], owed: dict[str, float],
                   length: int = LENGTH) -> list[tuple[str, int, int, int, int, int]]:
    """Deficit round-robin over queues of documents.

    ``lengths`` holds each source's document lengths, ``shares`` its target
    share, ``owed`` the tokens it is behind at the start. Returns pieces
    ``(source, document, start, length, sequence, offset)``; every sequence but
    the last is full. When a queue runs dry, the others fill its place.
    """
    queues = {s: deque((i, 0, n) for i, n in enumerate(ns)) for s, ns in sorted(lengths.items()) if ns}
    behind = {s: owed.get(s, 0.0) for s in queues}
    pieces, sequence = [], 0
    while queues:
        for s in queues:
            behind[s] += shares.get(s, 0.0) * length
        room = length
        while room and queues:
            source = max(queues, key=lambda s: behind[s])
            quota = min(room, max(LEAST_PIECE, int(behind[source])))
            queue = queues[source]
            while quota and queue:
                doc, start, left = queue.popleft()
                take = min(left, quota)
                pieces.append((source, doc, start, take, sequence, length - room))
                room, quota, behind[source] = room - take, quota - take, behind[source] - take
                if take < left:
                    queue.appendleft((doc, start + take, left - take))
            if not queue:
                del queues[source]
        sequence += 1
    return pieces


def _pack(length: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["missing", "doc_id", "n"], kind="stable")
        by = {s: rows for s, rows in group.groupby("source", sort=True)}
        plan = group["plan"].iloc[0]
        pieces = fill_sequences({s: rows["n"].tolist() for s, rows in by.items()}, {p["source"]: p["share"] for p in plan},
                                {p["source"]: p["owed"] for p in plan}, length)
        docs = {s: [rows[c].tolist() for c in ("doc_id", "missing", "n", "short_ids")] for s, rows in by.items()}
        base = int(group["base"].iloc[0])
        out = []
        for source, doc, start, size, sequence, offset in pieces:
            ids, missing, counts, short_ids = docs[source]
            width = len(short_ids[doc]) // counts[doc]
            tokens = np.frombuffer(short_ids[doc], f"<u{width}", size, width * start).astype("<u4").tobytes()
            out.append((ids[doc], missing[doc], source, start, size, tokens, counts[doc], base + sequence, offset))
        frame = pd.DataFrame(out, columns=["doc_id", "missing", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return frame.astype({"doc_id": group["doc_id"].dtype})

    return pack


def pack_documents(docs: DataFrame, vocabulary: str, targets: dict[str, float] | None = None,
                   length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """All tokens of ``docs`` (``doc_id``, ``source``, ``text``) in sequences of ``length``.

    ``targets`` gives each source's share of the tokens; by default a source
    keeps its share of the corpus. Nothing is dropped to meet a target: once a
    source is used up, the others go on. Result: one row per piece with
    ``doc_id``, ``source``, ``start`` (place in its document), ``length``,
    ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``. Only the last
    sequence of a group of about four million tokens needs padding. Null texts
    give the end token alone; a null source is a source named ''.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Equal ids and texts may repeat, so the place of a row comes from both. All tokens are shuffled into their groups,
    # so only the short form is kept.
    tokens = tokenize(docs, vocabulary, end_id).withColumn("place", F.xxhash64("doc_id", "ids")).drop("ids")
    tokens = saved(tokens, "tokens", "zstd")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    groups = max(1, round(total / GROUP_TOKENS))
    grouped = tokens.withColumn("part", F.pmod("place", F.lit(groups)).cast("int")).drop("place")
    # In pandas, a null among large ids would round them.
    grouped = (grouped.withColumn("missing", F.col("doc_id").isNull())
               .withColumn("doc_id", F.coalesce("doc_id", F.lit(0).cast(kind))))

    sizes = grouped.groupBy("part", "source").agg(F.sum("n").alias("n"))
    sources = sizes.groupBy("source").agg(F.sum("n").alias("n"))
    if targets:
        share = F.coalesce(*[F.when(F.col("source") == s, F.lit(float(t))) for s, t in targets.items()], F.lit(0.0))
    else:
        share = F.col("n") / F.lit(float(max(1, total)))
    sources = sources.select("source", share.alias("share"))
    parts = (sizes.groupBy("part").agg(F.sum("n").alias("part_n"))
             .selectExpr("part", f"cast(ceil(part_n / {length}) as long) as sequences", "part_n")
             .selectExpr("part", "sum(sequences) over (order by part) - sequences as base",
                         "sum(part_n) over (order by part) - part_n as before"))
    served = (sizes.join(parts, "part").join(sources, "source").selectExpr(
        "part", "source", "share", "base",
        "share * before - (sum(n) over (partition by source order by part) - n) as owed"))
    plans = served.groupBy("part").agg(F.min("base").alias("base"),
                                       F.collect_list(F.struct("source", "share", "owed")).alias("plan"))
    pieces = (grouped.join(plans, "part").groupBy("part").applyInPandas(
        _pack(length), f"doc_id {kind}, missing boolean, source string, start long, length long, ids binary, doc_tokens long, "
                       "sequence_id long, offset long"))
    return pieces.withColumn("doc_id", F.when(~F.col("missing"), F.col("doc_id"))).drop("missing")
