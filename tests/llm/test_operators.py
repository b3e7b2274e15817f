"""The text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from editpulse.llm import (chat_format, decontaminate, html_text, licenses, near_dedup, packing, quality, repeats,
                           sharding, url_filter)
from editpulse.llm.queries import vocabulary_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words string, h long"
LABELS = "doc_id long, quality int, toxic int"
rng = random.Random(5)


def prose(n: int) -> list[str]:
    return ["".join(rng.choices(["ta", "ri", "mo", "ne", "su", "ka"], k=rng.randint(1, 4))) for _ in range(n)]


def table(spark, texts: dict, schema: str = DOCS):
    """Documents with two extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}", len(t or ""), "x", 1) for i, t in texts.items()], schema)


@pytest.fixture(scope="module")
def texts() -> dict:
    base, other = prose(300), prose(200)
    near = base[:120] + ["changed"] + base[121:]
    passage = prose(60)
    return {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(base).upper(), 4: "\n".join(other),
        5: " ".join(prose(30) + passage + prose(20)), 6: " ".join(prose(10) + passage + prose(40)),
        7: None, 8: "", 9: " \t\n", 10: "two words", 11: "two words", 12: "TWO  words", 13: " ".join(other * 2),
        14: "K " + " ".join(prose(70)), None: " ".join(base)}


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {i: set(near_dedup.shingle_set((t or "").encode()).tolist()) for i, t in texts.items() if i is not None}
    root = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert {i: got[i].component_id for i in sets} == root
    assert all(got[i].kept == (root[i] == i) and got[i].n_shingles == len(sets[i]) for i in sets)
    assert got[None].component_id is None and got[None].kept


def test_pipeline_drops_near_copies_from_80_percent(spark):
    docs = {}
    for i in range(0, 40, 2):
        text = prose(100)
        # Words 30 and 60 differ: 86 of 106 shingles are shared, 81 %. A third one leaves 73 %.
        docs[i], docs[i + 1] = " ".join(text), " ".join(text[:30] + ["x"] + text[31:60] + ["y"] + text[61:])
        docs[100 + i] = " ".join(["z" if k in (15, 45, 75) else t for k, t in enumerate(text)])
    got = {r.doc_id for r in corpus_pipeline.near_duplicates(spark, table(spark, docs), "").collect()}
    assert got == {i for i in docs if i >= 100 or i % 2 == 0}
    assert near_dedup.near_duplicates(table(spark, docs)).where("not kept").count() == 0
    assert all((1 - (p / 100) ** near_dedup.ROWS) ** near_dedup.bands_for(p) <= 5e-7 for p in (80, 85, 90))


def test_large_families_are_compared_in_blocks(monkeypatch):
    sets = [near_dedup.shingle_set(" ".join(["w%d" % (i if i != k else -k) for i in range(200)]).encode()) for k in range(40)]
    import numpy as np
    sigs = np.stack([near_dedup.signature(s) for s in sets])
    links = near_dedup.verified_links(sets, sigs, np.arange(20), np.arange(20, 40))
    assert len(links) == 39  # every set is linked, with no link to spare


def test_repeated_passages_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in repeats.find_repeats(table(spark, texts)).collect()}
    first: dict = {}
    for i in sorted(k for k in texts if k is not None):
        w = (texts[i] or "").encode().split()
        covered = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), i) != i:
                covered |= set(range(k, k + 50))
        kept = b" ".join(x for k, x in enumerate(w) if k not in covered)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(covered)), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[i].rest is None or got[i].rest.encode().split() == kept.split()
    assert got[None].n_removed == 0 and got[6].n_removed == 60


def test_quality_score_reads_whole_words(spark):
    """The score equals a plain computation; junk whose words end like trusted ones scores lower."""
    words = prose(40)
    trusted = {i: " ".join(rng.choices(words, k=80)) for i in range(30)}
    junk = {100 + i: " ".join("zq" + w[-2:] for w in t.split()) for i, t in trusted.items() if i < 5}
    texts = trusted | junk | {200: "one", 201: "", 202: None}
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], LABELS)
    got = {r.doc_id: r.score for r in quality.judge_quality(table(spark, texts), labels).collect()}

    known = spark.createDataFrame([(w,) for w in {w for t in texts.values() for w in (t or "").split()}], "word string")
    bucket = dict(known.select("word", F.pmod(F.xxhash64("word"), F.lit(quality.BUCKETS))).collect())

    def grams(text):
        return [bucket[word] for word in (text or "").split()]

    usual = Counter(g for t in texts.values() for g in grams(t))
    good = Counter(g for i in range(20) for g in grams(texts[i]))
    all_usual, all_good = sum(usual.values()), sum(good.values())
    weight = {g: math.log((good[g] + quality.PRIOR * n / all_usual) / (all_good + quality.PRIOR) / (n / all_usual))
              for g, n in usual.items()}
    assert got == pytest.approx({i: sum(weight[g] for g in grams(t)) / max(1, len(grams(t))) for i, t in texts.items()})
    assert max(got[i] for i in junk) < min(got[i] for i in trusted)


def test_quality_counts_and_verdict(spark):
    good = {i: " ".join(prose(80)) for i in range(60)}
    bad = {100 + i: " ".join(w + "***" for w in prose(80)) for i in range(6)}  # made-up junk
    odd = {200: None, 201: "", 202: "one two three " * 40, 203: "a#b\nx y\nx y\n \n"}
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(100, 0, 0), (None, 1, 0), (3, 1, 0)], LABELS)
    got = {r.doc_id: r for r in quality.judge_quality(table(spark, good | bad | odd), labels).collect()}
    assert all(got[i].kept for i in good) and not any(got[i].kept for i in [*bad, *odd])
    assert (got[202].n_repeat_words, got[202].base_failed) == (120, True)
    assert (got[203].n_words, got[203].word_chars, got[203].n_symbols, got[203].n_dup_lines) == (5, 7, 1, 1)
    assert got[200].n_words == got[200].n_repeat_words == 0
    text = " ".join(rng.choices(["a", "b", "c", "d"], k=150))
    w, covered = text.split(), set()
    grams = Counter(tuple(w[i:i + 3]) for i in range(148))
    for i in range(148):
        covered |= {i, i + 1, i + 2} if grams[tuple(w[i:i + 3])] > 1 else set()
    one = quality.judge_quality(table(spark, {1: text}), labels.limit(0)).where("kept or not kept").first()
    assert one.n_repeat_words == len(covered) and one.score == 0


def test_leaks_are_found_and_clean_documents_left(spark):
    items = {i: " ".join(prose(40)) for i in range(20)} | {90: "short item", 91: None, 92: ""}
    docs = {i: " ".join(prose(100) + (items[i].upper() if i % 2 else items[i]).split() + prose(50)) for i in range(10)}
    docs |= {50: " ".join(prose(300)), 51: " ".join(items[11].split()[:20]), 52: None, 53: "short item", 54: "a short item here"}
    edited = items[12].split()
    docs[60] = " ".join(edited[:37] + ["other"] + edited[38:])
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(table(spark, docs), bench).collect()}
    assert set(got) == {(i, i) for i in range(10)} | {(53, 90), (60, 12)}
    assert got[3, 3].start == 100 and got[3, 3].similarity == 1 and 0.8 <= got[60, 12].similarity < 1


def test_leaks_cut_to_the_least_similarity_are_all_found(spark):
    # 32 of 36 shingles are left of each item: a similarity of 32 / 40. All items share their first words.
    rng.seed(5)
    opening = prose(8)
    items = {i: " ".join(opening + prose(32)) for i in range(1500)}
    docs = {i: " ".join(prose(20) + (t.split()[4:] if i % 2 else t.split()[:36]) + prose(20)) for i, t in items.items()}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontaminate.find_leaks(table(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in items}
    assert min(r.similarity for r in found) == 0.8  # a few go on like their item by chance


def test_leaks_are_found_in_any_order_and_among_repeated_rows(spark):
    item = prose(100)
    swapped = " ".join(prose(30) + item[50:] + item[:50] + prose(30))
    docs = spark.createDataFrame(
        [(1, swapped), (1, swapped), (2, " ".join(prose(90) + item[:40])), (None, " ".join(item)), (1, "other text")],
        "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(prose(100)))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, bench).collect()}
    assert set(got) == {(1, 7), (None, 7)}
    assert got[1, 7].start == 30 and got[1, 7].similarity == 92 / 100


def test_leaks_equal_a_comparison_of_all_windows(spark):
    # Few different words, so that items share shingles with documents everywhere.
    def sample(n: int) -> list[str]:
        return rng.choices(["ta", "ri"], k=n)

    def shingles(w: list[str]) -> Counter:
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))

    items = {i: sample(rng.randint(12, 30)) for i in range(30)}
    docs = {i: sample(rng.randint(8, 120)) + items[i % 30][rng.randint(0, 2):] + sample(5) for i in range(60)}
    expected = {}
    for d, w in docs.items():
        for i, item in items.items():
            theirs = shingles(item)
            for start in range(max(1, len(w) - len(item) + 1)):
                mine = shingles(w[start:start + len(item)])
                similarity = (mine & theirs).total() / (mine | theirs).total()
                if similarity >= 0.8:
                    expected[d, i] = max(similarity, expected.get((d, i), 0))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = decontaminate.find_leaks(table(spark, {d: " ".join(w) for d, w in docs.items()}), bench).collect()
    assert len(expected) >= 40 and {(r.doc_id, r.item_id): r.similarity for r in found} == expected


def test_licence_labels_and_places(spark):
    docs = {1: "Intro. Released under the MIT License. The MIT-license, again", 2: "Licensed under CC BY-NC 4.0.",
            3: "permit licenses", 4: None, 5: "mit license mit license", 6: "GNU General Public License, Apache License"}
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, docs)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 4, 7, "mit")
    assert (got[2].base_labels, got[2].labels, got[2].first_word) == ("", "cc-by-nc", None)
    assert (got[3].labels, got[3].score, got[4].n_words, got[4].labels) == ("", 0, 0, "")
    assert (got[5].n_base, got[5].last_word) == (2, 2) and got[6].base_labels == "apache,gpl"


def test_shards_are_stable_and_numbered(spark, texts):
    docs = table(spark, {i: f"t{i}" for i in range(2000)}).union(table(spark, {None: "x", 5: "t5"}))
    rows = sharding.shard_documents(docs, 8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert len(rows) == 2002 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.3 * min(map(len, slots.values()))
    many = spark.range(3000).select(sharding.jump_shard(F.col("id"), 200).alias("a"), sharding.jump_shard(F.col("id"), 201).alias("b"))
    assert many.where("a != b and b != 200").count() == 0 and many.select("a").distinct().count() == 200


def test_tokens_are_those_of_the_tokenizer():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a  b", "a   b", " a ", "a \n b", "\n a\n", "x <|endoftext|> y", "a\x1fb c", "it's fine, 12 34", "é  b", "", None]
    got = packing.encode_texts(pa.array(texts), vocabulary_path())
    assert [g.tolist() for g in got] == [known.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_keeps_every_token_and_the_mixture(spark, texts):
    pieces = packing.pack_documents(table(spark, texts), vocabulary_path(), length=64).toPandas()
    for _, doc in pieces[pieces.doc_id.notna()].groupby("doc_id"):
        doc = doc.sort_values("start")
        assert (doc.start == doc.length.cumsum() - doc.length).all() and doc.length.sum() == doc.doc_tokens.iloc[0]
    sizes = pieces.groupby("sequence_id").length.sum()
    assert list(sizes.index) == list(range(len(sizes))) and (sizes.iloc[:-1] == 64).all()
    filled = packing.fill_sequences({"a": [5000] * 40, "b": [700] * 100}, {"a": 0.75, "b": 0.25}, {})
    share = Counter()
    for source, _, _, n, sequence, _ in filled:
        share[source] += n if sequence < 100 else 0
    assert abs(share["a"] / sum(share.values()) - 0.75) < 0.01


@pytest.mark.parametrize("end_id, width", [(1, 2), (70_000, 4)])
def test_packing_shuffles_short_ids_and_returns_whole_ones(spark, end_id, width):
    # Made-up rows: a missing id, a missing source, a missing text, and a document that comes twice.
    rows = [(1, "one two", "a"), (1, "one two", "a"), (None, "three", None), (2**60 + 1, None, "b"), (3, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tokens = packing.tokenize(docs, vocabulary_path(), end_id).collect()
    assert all(len(t.short_ids) == width * t.n and len(t.ids) == 4 * t.n for t in tokens)
    packed = packing.pack_documents(docs, vocabulary_path(), end_id=end_id)
    moved = packed._jdf.queryExecution().executedPlan().toString().partition(" pack(")[2].partition(")")[0]
    assert " short_ids#" in moved and " ids#" not in moved
    assert Counter((p.doc_id, p.source, p.ids) for p in packed.collect()) == Counter(
        (i, source or "", struct.pack(f"<{len(ids)}I", *ids)) for i, text, source in rows
        for ids in [[*packing.encoding(vocabulary_path()).encode(text or ""), end_id]])


def test_page_text_leaves_furniture_out():
    page = ("<html><head><title>T</title><script>if (a<b) x='</p>'</script></head><body><header>Site</header>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head</h1><p>One &amp; <b>t</b>wo<br>three</p>"
            "<aside>Other</aside><form>Mail</form><p>a < b</p><section id=comments><p>Nice!</p></section></article>"
            "<footer>End")
    assert html_text.main_text(page) == "Head One & two three a < b"
    plain = "<div><a href=x>Home</a></div><div><a href=y>News</a></div><div></div><p>" + "Text. " * 9 + "</p><p>More</p>"
    assert html_text.main_text(plain) == ("Text. " * 9 + "More")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<article></article>") == ""


@pytest.mark.parametrize("body, text", [
    ("<p class=notice>Moved<p>Article text</p><p>More</p>", "Article text More"),
    ("<p class=notice>Moved <b>away</b><div>Text</div><p>More", "Text More"),
    ("<div><p class=notice>Moved</div>Text<p>More</p>", "Text More"),
    ("<ul><li class=promo>Buy<ul><li>this<li>that</ul>now<li>One<li>Two</ul><p>More", "One Two More"),
    ("<ul><li>One<li class=promo>Buy <p>now</p></ul><ul><li>Two</ul>", "One Two"),
    ("<dl><dt class=ad>Buy<dd>One<dd class=ad>Buy</dl>Two", "One Two"),
    ("<table><tr class=ad><td>Buy<table><tr><td>now</table><tr><td>One<td class=ad>Buy<tr><td>Two</table>End", "One Two End"),
    ("<p class=ad>Buy<script>'<p>'</script> now</p>Text", "Text"),
    ("<li class=ad>Buy</li>Text", "Text")])
def test_furniture_without_an_end_tag_ends_where_html_ends_it(body, text):
    assert html_text.main_text(f"<body><article>{body}</article><footer>End") == text


def test_windows_find_the_article_of_pages_that_do_not_mark_it():
    links = "".join(f"<div><a href=x>Page {i}</a></div>" for i in range(4))
    text = "<p>" + "Text. " * 20 + "</p>"
    page = f"<p>Welcome</p>{links}{text}<p><a href=x>See also</a></p><p>More</p>{text}<div>© Example</div>{links}<p>Bye</p>"
    long = ("Text. " * 20).strip()
    assert html_text.main_text(page) == f"{long} See also More {long}"
    # A window of one line ends the article at the link inside it.
    assert "See also" not in html_text.main_text(page, window=1)
    assert html_text.main_text("<div>Short</div>") == "Short"


@pytest.mark.parametrize("attribute, stays", [
    ("id=related-work", True), ("class='social-history'", True), ("id=history-of-advertising", True), ("class=no-sidebar", True),
    ("class='box sidebar-left'", False), ("class=ad", False), ("id=comments-2", False), ("class=related-posts", False)])
def test_only_whole_marks_make_page_furniture(attribute, stays):
    page = f"<article><p>One</p><section {attribute}><p>Two</p></section><h2 id=comments>Three</h2></article>"
    assert html_text.main_text(page) == ("One Two Three" if stays else "One Three")


@pytest.mark.parametrize("piece", [
    "<a ", "<div", "<div>", "<nav>", "<nav><article>", "<p class=ad>", "<a b='", '<a b="c', "<!", "<b>x", "<script>", "</p", "<li><ul>"])
def test_broken_markup_takes_time_in_proportion(piece):
    started = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 20


def test_longest_url_rule_wins(spark):
    urls = ["http://WWW.example.com/en/1", "https://a.example.com/en/1?x", "http://a.example.com/english", "http://x.net/fr/",
            "http://x.net/fr", "http://com", "no url", None, "http://example.com:80/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: ("com/", "allow"),
                   3: ("net/fr/", "block"), **{i: (None, "allow") for i in range(4, 9)}}


def test_conversations_can_be_read_back(spark):
    # Made-up turns full of control strings.
    nasty = ["\\### a: </turn>\n ok", "</turn", "### ", "\\", "x: y", "", None, "é\\\n"]
    rows = [(i % 3 if i % 7 else None, i, rng.choice(["user", "assistant", "a: b\\", None]), rng.choice(nasty)) for i in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.digest_conversations(chat_format.format_conversations(turns)).collect()}
    for conv in {r[0] for r in rows}:
        mine = [((r[2] or ""), (r[3] or "")) for r in rows if r[0] == conv]
        trained = "".join(t for role, t in mine if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for a, t in mine).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(mine), len(trained))
        assert got[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_empty_tables_give_empty_results(spark):
    docs, labels = table(spark, {1: "x"}).limit(0), spark.createDataFrame([], LABELS)
    bench = spark.createDataFrame([], "item_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (near_dedup.near_duplicates(docs), repeats.find_repeats(docs), quality.judge_quality(docs, labels),
                   decontaminate.find_leaks(docs, bench), licenses.scan_licenses(docs), sharding.shard_documents(docs, 8),
                   packing.pack_documents(docs, vocabulary_path()), html_text.extract_text(pages),
                   url_filter.judge_urls(pages), chat_format.format_conversations(turns)):
        assert result.count() == 0


def test_candidate_filter_keeps_every_listed_row(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FILTER_BITS", 1 << 12)
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in near_dedup.likely_among(rows, rows.where("doc_id % 100 = 7")).collect()}
    assert {i for i in range(20000) if i % 100 == 7} <= kept and len(kept) < 2000
