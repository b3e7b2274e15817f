"""Collocations, vector search and token alignment against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from editpulse.llm import collocations, token_alignment, vector_search, words

rng = random.Random(11)


def phrases_by_hand(rows, fewest, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    found[lang or "und"][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in found.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        inside = {q[i:j] for q, b in common.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= 80 * f[q[i:j]]}
        rows = []
        for p, a in common.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return out


@pytest.mark.parametrize("trie_size", [7, 1000])
def test_collocations_match_brute_force(spark, monkeypatch, trie_size):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_size)
    monkeypatch.setattr(collocations, "ROWS", 20)
    words = ["new", "york", "New", "York", "of", "the", "a", "é", "É", "x\x1c", "city,", "end.", "\n", "\t", ""]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(90)]
    rows += [("en", None), ("en", "same same " * 40), ("und", "new york"), ("de", "one")] + rows[:9]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n long, id long").repartition(3)
    got = [tuple(r) for r in collocations.find_collocations(docs, fewest=4, top=40).collect()]
    assert sorted(got) == sorted(phrases_by_hand(rows, 4, 40)) and len(got) > 50


def test_collocations_hold_few_blocks_in_memory(spark, monkeypatch):
    """A task reads large texts in small row groups and passes few of them to Python at once."""
    tables, rows_at_once = [], []

    def saved(df, purpose, *rest):
        tables.append((purpose, words.saved(df, purpose, *rest)))
        rows_at_once.append((purpose, int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))))
        return tables[-1][1]

    monkeypatch.setattr(collocations, "saved", saved)
    made_up = np.random.RandomState(5)
    texts = [(" ".join(map(str, made_up.randint(0, 10**7, 60000))), str(lang)) for lang in range(60)]
    collocations.frequent_phrases(spark.createDataFrame(texts, "text string, lang string").coalesce(1))
    (file,) = dict(tables)["texts"].inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).metadata.num_row_groups > 1
    assert dict(rows_at_once)["phrases"] == collocations.BLOCKS and dict(rows_at_once)["texts"] > collocations.BLOCKS


def test_python_gets_no_more_rows_at_once_than_asked(spark):
    def lengths(batches):
        return (pa.RecordBatch.from_pydict({"n": pa.array([len(batch)], pa.int64())}) for batch in batches)

    with words.rows_at_once(spark, 3):
        got = spark.range(0, 10, 1, 1).mapInArrow(lengths, "n long").collect()
    assert [r.n for r in got] == [3, 3, 3, 1]


def test_phrase_trie_finds_exactly_its_phrases():
    pairs = np.unique(np.random.RandomState(1).randint(1, 900, (20000, 2)), axis=0)
    held, others = pairs[::2], pairs[1::2]
    trie = collocations.PhraseTrie(held[:, 0], held[:, 1], np.arange(1, len(held) + 1))
    assert (trie.find(held[:, 0], held[:, 1]) == np.arange(1, len(held) + 1)).all()
    assert not trie.find(others[:, 0], others[:, 1]).any()


@pytest.mark.parametrize("queries, candidates, read", [(3, 16, 1), (1024, 8192, 32)])
def test_vector_search_matches_all_pairs(spark, monkeypatch, queries, candidates, read):
    for name, value in (("QUERIES", queries), ("CANDIDATES", candidates), ("FIRST_READ", read)):
        monkeypatch.setattr(vector_search, name, value)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(120)]
    rows += [(i, [1.5, 0.0, -2.0, 0.25]) for i in range(120, 150)]  # copies tie
    rows += [(200, [0.5]), (201, []), (210, [1e12, 1e12]), (220, [-1e12])]
    odd = [(300, None), (301, [1.0, None]), (310, [math.nan]), (320, [math.inf, 1.0])]
    table = spark.createDataFrame([(i, v, 7, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, row long, rank string")
    got = vector_search.top_matches(table, F.col("vec_id") % 10 == 0, 5).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, r + 1, i, min(max(-s, -1 << 63), (1 << 63) - 1)) for r, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_vector_search_stops_early():
    vectors = np.zeros((4000, 3), np.int64)
    vectors[:, 0] = np.arange(4000)

    class Watched(np.ndarray):
        """Counts the rows that are scored."""

        rows = 0

        def __getitem__(self, key):
            found = super().__getitem__(key)
            if isinstance(key, np.ndarray):
                Watched.rows += len(found)
            return found

    q, rows, scores = vector_search.threshold_search(np.array([[2, 0, 0]]), vectors.view(Watched), np.array([3999]), 3)
    assert rows.tolist() == [3998, 3997, 3996] and scores.tolist() == [7996, 7994, 7992]
    assert Watched.rows < 1000


def test_repeated_vector_ids_are_searched_one_by_one(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [2.0]), (None, [1.0])], "vec_id long, embedding array<float>")
    got = vector_search.top_matches(table, F.col("vec_id") % 100 == 0).collect()
    one = 1024 * 1024
    assert Counter(map(tuple, got)) == Counter([(0, 1, 0, 2 * one), (0, 2, None, one), (0, 1, 0, 2 * one), (0, 2, None, 2 * one)])


def alignment_by_hand(texts, folder):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in plain]
    byte = {chr(i): i for i in plain} | {chr(256 + k): i for k, i in enumerate(others)}
    docs = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                   for p in map(b.id_to_piece, ids_b)]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            docs.append([])
            continue
        groups, x, y, left, right = [], 0, 0, [], []
        i = j = 0
        while i < len(ids_a) or j < len(ids_b):
            if x <= y:
                left.append(ids_a[i])
                x += len(parts_a[i])
                i += 1
            else:
                right.append(ids_b[j])
                y += len(parts_b[j])
                j += 1
            if x == y:
                groups.append((left, right))
                left, right = [], []
        docs.append(groups)
    links = [[(p, q) for left, right in groups for p in left for q in right] for groups in docs]
    held = Counter(pair for pairs in links for pair in set(pairs))
    best = {p: max(n for (other, _), n in held.items() if other == p) for p in {p for p, _ in held}}
    for i, (groups, pairs) in enumerate(zip(docs, links)):
        listed = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        yield (i, sum(len(p) for p, _ in groups), sum(len(q) for _, q in groups), len(groups), len(pairs),
               sum(held[pair] == best[pair[0]] for pair in pairs), sum(held[pair] for pair in pairs),
               hashlib.sha256(listed.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("pairs", [40, 10000])
def test_alignment_matches_a_plain_walk(spark, monkeypatch, pairs):
    monkeypatch.setattr(token_alignment, "PAIRS", pairs)
    # Made up: control strings, odd white space, letters outside the vocabularies, and a mark that one tokenizer changes.
    parts = ["the", "tokenizer", "don't", "1234", "straße", "日本語", "①", "<|endoftext|>", "<s>", "<0x41>", "\t", "\n\n", " ", "\x00",
             " ", "\x1f", "é", "🙂", "Unbelievable", "..."]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(60)]
    texts += [None, "", " ", "  ", "a", "a▁b", "the " * 500, "x" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 5, "y") for i, t in enumerate(texts)], "doc_id long, text string, n_a long, pair string")
    folder = os.environ["TOKENIZER_DIR"]
    got = token_alignment.align_tokens(docs.repartition(3), folder).collect()
    assert sorted(map(tuple, got)) == list(alignment_by_hand(texts, folder))


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.RandomState(2).randint(0, 1 << 50, 50000))
    assert sorted(token_alignment.PerfectHash(keys)(keys)) == list(range(len(keys)))
    table = token_alignment.PairTable.of(keys[::2])
    known, at = table.find(keys)
    assert known.tolist() == [i % 2 == 0 for i in range(len(keys))] and (table.keys[at] == keys[::2]).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (collocations.find_collocations(docs), token_alignment.align_tokens(docs, os.environ["TOKENIZER_DIR"]),
                   vector_search.top_matches(vectors, F.col("vec_id") % 100 == 0)):
        assert result.collect() == []
