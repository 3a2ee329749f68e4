"""Each document operator against a plain model, on small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logsift.llm import decontamination, jaccard, packing, quality, repair, repeats, sharding, token_counts, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_words long"
WORDS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: ordinary ones, copies, near copies, and odd ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéäñ", k=draw.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 60, 200]))) for _ in range(40)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts += [texts[1]] * 3 + [texts[2].replace("a", "A")] + [f"{t} {passage}\n{t[:50]}" for t in texts[:5]]
    near = " ".join(draw.choices(vocabulary, k=200)).split()
    for k in range(4):
        near[k * 40] = f"edit{k}"
        texts.append(" ".join(near))
    texts += [None, "", " ", "\n\n", "one", "two words", "a" * 3000, "It's <|endoftext|> 12 345 x,y!?", "日本語　text 😀", "a\u0301 \x00 \x1c ½", "word " * 6000]
    return [(k, t, "en", "s", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, rows, empty):
    tokenizer = library("byte_bpe_50k.json")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs).collect()}
    expected = {k: (len((t or "").encode()), n := len(ids(tokenizer, t)), n > 1024) for k, t, *_ in rows}
    assert found == expected
    assert token_counts.count_tokens(empty).count() == 0


def test_packing_keeps_every_token_once(docs, rows, empty):
    tokenizer = library("word_bpe_49k.json")
    found = packing.pack_documents(docs, capacity=512).collect()
    expected = {}
    for k, t, *_ in rows:
        own = np.array([*ids(tokenizer, t), 1], "<u4")
        expected |= {(k, p): (s, len(x := own[s : s + 512]), zlib.crc32(x)) for p, s in enumerate(range(0, len(own), 512))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    held = defaultdict(list)
    for r in found:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    gaps = []  # best fit of the longest first, as a yardstick
    for n in sorted((r.length for r in found), reverse=True):
        best = min((g for g in gaps if g >= n), default=None)
        gaps = [*gaps, 512 - n] if best is None else [*gaps[: (k := gaps.index(best))], best - n, *gaps[k + 1 :]]
    assert len(held) <= len(gaps) + 1
    assert packing.pack_documents(empty).count() == 0


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    tokenizer, path = library("word_bpe_49k.json"), str(tmp_path / "ids")
    repair.write_token_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), shard_ids=2000)
    start = 0
    for r, (k, t, *_) in zip(repair.read_token_ids(spark, path).orderBy("start").collect(), rows, strict=True):
        own = np.array([*ids(tokenizer, t), 2], "<u4")
        assert tuple(r) == (k, start, len(own), zlib.crc32(own))
        start += len(own)


def test_grammar_gives_any_range():
    own = np.random.default_rng(1).integers(0, 9, 5000).astype(np.uint32)
    rules, expanded, symbols = repair.compress(own)
    assert len(symbols) < len(own) and (repair.expand(rules, symbols) == own).all()
    shard = {"rules": rules.tobytes(), "expanded": expanded.tobytes(), "symbols": symbols.tobytes()}
    for a, n in ((0, 1), (17, 300), (4990, 10), (0, 5000)):
        assert (repair.read_ids(shard, a, n) == own[a : a + n]).all()


def test_quality_counts(docs, rows, empty):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for k, t, *_ in rows:
        w, lines, seen = WORDS.findall(t or ""), [x for x in (t or "").split("\n") if WORDS.search(x)], Counter()
        for at in range(len(w) - 2):
            seen[tuple(w[at : at + 3])] += 1
        covered = {at + j for at in range(len(w) - 2) if seen[tuple(w[at : at + 3])] > 1 for j in range(3)}
        r = found[k]
        assert [r[c] for c in quality.COUNTS] == [len(w), sum(map(len, w)), sum((t or "").count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(covered)]
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w)) and not (r.kept and r.base_failed)
    assert quality.judge(empty).count() == 0
    assert quality.filter_quality(docs).columns == docs.columns


def test_quality_limits_follow_the_source(spark):
    # Invented sources: one of short words, one of long words and many symbols. Each gets one document of the other's kind.
    draw = random.Random(9)
    short = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(60))
    long = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(8, 12))) + draw.choice(["", "&"]) for _ in range(60))
    texts = [("plain", short()) for _ in range(150)] + [("code", long()) for _ in range(150)] + [("plain", long()), ("code", short())]
    table = spark.createDataFrame([(k, t, "en", s) for k, (s, t) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge(table).collect() if not r.kept} == {300}


def test_links_equal_all_pairs(docs, rows, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for k, t, *_ in rows:
        w = WORDS.findall((t or "").translate(lower))
        sets[k] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(docs, 3, 90).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert jaccard.link_documents(empty).count() == 0


def test_links_do_not_depend_on_doc_ids(spark):
    # Made-up rows: 7 stands for two texts, and some rows have no id.
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(7, one), (7, two), (3, two + " end"), (9, one + " end"), (None, one), (None, three), (None, three + " end"), (None, "")]
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        found = jaccard.link_documents(spark.createDataFrame(order, "doc_id long, text string").repartition(2)).collect()
        assert Counter((r.doc_id, r.component_id) for r in found) == Counter([(7, 7), (7, 3), (3, 3), (9, 7), (None, 7), (None, None), (None, None), (None, None)])


def test_repeated_rows_and_missing_ids_pass_the_stages_once(spark, tmp_path):
    draw = random.Random(8)  # invented texts
    texts = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(4)]
    ids = [(1, 0), (1, 0), (1, 0), (None, 1), (None, 2), (None, 2), (7, 3), (None, 3), (5, 3)]
    docs = spark.createDataFrame([(k, texts[t], "en", "s", 1) for k, t in ids], SCHEMA).repartition(3)
    spark.createDataFrame([(1, "nothing of this is anywhere in them")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((texts.index(r.text), r.doc_id) for r in docs.collect()) == [(0, 1), (1, None), (2, None), (3, 5)]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 4


@pytest.mark.parametrize("hot", [repeats.HOT, 2])
def test_repeated_strings(docs, rows, hot, monkeypatch):
    monkeypatch.setattr(repeats.find_repeats, "__defaults__", (hot,))
    texts = {k: (t or "").encode() for k, t, *_ in rows}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeats.remove_repeats(docs).collect():
        text, covered = texts[r.doc_id], bytearray(len(texts[r.doc_id]))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        left = bytes(b for b, gone in zip(text, covered) if not gone)
        assert (hashlib.md5(r.kept).digest(), r.n_removed, r.n_spans) == (hashlib.md5(left).digest(), sum(covered), len([x for x in bytes(covered).split(b"\0") if x]))


def test_repeated_rows_and_clashing_columns(spark):
    # Made-up rows: one text three times under one id, a frequent line of 150 bytes in different texts, and columns named like results.
    draw = random.Random(8)
    word = lambda n: "".join(draw.choices("abcdefgh", k=n))
    long, line = word(900), word(150)
    texts = [long] * 3 + [f"{word(300)}{line}{word(300)}" for _ in range(30)] + [None, "x"]
    table = spark.createDataFrame([(1, t, 7, 8, 9, 10, True) for t in texts], "doc_id long, text string, n_bytes int, n_removed int, kept int, n_chars int, once boolean")
    assert Counter(r.n_removed for r in repeats.remove_repeats(table.select("doc_id", "text")).collect()) == {900: 3, 0: 32}
    left = repeats.drop_repeats(table)
    assert left.columns == table.columns
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.kept, r.once) for r in left.collect()} == {(1, 7, 8, 9, True)}
    assert Counter(r.n_chars for r in left.collect()) == {750: 30, 0: 1, 1: 1}


def test_packing_wastes_little_room():
    lengths = np.random.default_rng(4).integers(1, 4097, 20_000)
    bins, at = packing.sum_of_squares(lengths, 4096)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= 4096 and len(filled) <= 1.005 * lengths.sum() / 4096
    order = np.lexsort((at, bins))
    assert (at[order][1:] == np.where(np.diff(bins[order]) == 0, (at + lengths)[order][:-1], 0)).all()


def test_shards_are_even_and_gapless(docs, rows, empty):
    found = sharding.balanced_shards(docs, 5).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        text = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.balanced_shards(empty).count() == 0


def test_copies_share_a_shard_if_they_fit(spark):
    sizes = [900, 450, 400, 300, *[7] * 30, *[2] * 200]  # 4,000 documents, 500 a shard
    texts = [f"copy {k}" for k, n in enumerate(sizes) for _ in range(n)]
    texts += [f"single {k}" for k in range(4000 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found, held = sharding.balanced_shards(docs, 8).collect(), defaultdict(Counter)
    for r in found:
        held[texts[r.doc_id]][r.shard] += 1
    assert set(Counter(r.shard for r in found).values()) == {500}
    assert all(len(held[f"copy {k}"]) == 1 for k in range(1, len(sizes)))
    assert max(held["copy 0"].values()) > 450


def test_benchmark_items_are_found(spark, docs, rows):
    item = " ".join(rows[4][1].split()[:30])
    items = spark.createDataFrame([(1, item), (2, "nothing of this is anywhere in them"), (3, None), (4, "")], "item_id long, text string")
    plain = lambda t: " " + " ".join(re.findall(r"[^\W_]+", (t or "").lower())) + " "
    expected = {(k, 1) for k, t, *_ in rows if plain(item) in plain(t)}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()} == expected
    assert decontamination.decontaminate(docs, items).count() == len(rows) - len(expected)


def test_url_rules(spark):
    urls = ["http://a.NET/x", "https://www.example.net/en/1?q", "x://example.com/de/1", "http://example.com/en/1", "http://b.org/fr/2#t", "http://c.org", None, "no url", "http://net/", "http://annet/"]
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert found[0] == ("a.net", "net/", "block") and found[1][1:] == ("example.net/en/", "allow") and found[2][1:] == ("example.com/de/", "block")
    assert found[4][1:] == ("org/fr/", "allow") and found[8][1] == "net/" and [found[k][1] for k in (3, 5, 6, 7, 9)] == [None] * 5 and found[6][0] == found[7][0] == ""


def judged_urls(spark, urls, bad=()):
    """Verdicts per url; ``bad`` has a label for each of the first urls."""
    labels = spark.createDataFrame(list(enumerate(bad)), "page_id long, bad int") if bad else None
    found = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labels=labels).collect()
    return {urls[r.page_id]: (r.verdict, r.template) for r in found}


def test_urls_are_judged_by_labels_of_their_own_branches(spark):
    # Many blocked urls of one host and one blocked part of a domain say nothing about the rest.
    found = judged_urls(spark, [f"http://hot.net/{k}" for k in range(300)] + [f"http://a.example.com/de/{k}" for k in range(50)] + ["http://clean.info/a/1", "http://a.example.com/en/1"])
    assert found["http://clean.info/a/1"] == ("allow", None) and found["http://a.example.com/en/1"] == ("allow", "example.com")
    # Labels reach unlabelled parts of a host, and other hosts of its domain.
    pages = [f"http://{h}/p/{k}" for h in ("x.bad.info", "y.bad.info", "good.info", "z.good.info") for k in range(40)]
    found = judged_urls(spark, [*pages, "http://x.bad.info/q/1", "http://new.bad.info/", "http://good.info/q/1"], [int("bad" in p) for p in pages])
    assert [found[u][0] for u in ("http://x.bad.info/q/1", "http://new.bad.info/", "http://good.info/q/1")] == ["block", "block", "allow"]


def test_unwanted_words_reject_a_host_without_labelled_pages(spark):
    # Made-up hosts. One rule and many words decide nothing about the other hosts of the domain.
    pages = [f"http://{h}.example.com/{p}/{k}" for h, p in (("play", "Casino"), ("play", "fr/casino-tips"), ("news", "essex"), ("news", "en")) for k in range(20)]
    found = judged_urls(spark, [*pages, "http://play.example.com/about", "http://news.example.com/en/casino", "http://new.example.com/", "http://news.example.com/de/1"])
    assert {found[u] for u in pages[:40]} == {("block", "play.example.com")} and {found[u][0] for u in pages[40:]} == {"allow"}
    assert [found[u][0] for u in ("http://play.example.com/about", "http://news.example.com/en/casino", "http://new.example.com/", "http://news.example.com/de/1")] == ["block", "allow", "allow", "block"]
    # Labelled pages count more than the words of their urls.
    assert {v for v, _ in judged_urls(spark, pages[:40], [0] * 40).values()} == {"allow"}


def test_deep_path_segments_tell_urls_apart(spark):
    pages = [f"http://a.info/en/news/{kind}/x/{k}" for kind in ("ads", "story") for k in range(40)]
    found = judged_urls(spark, [*pages, "http://a.info/en/news/ads/y/1", "http://a.info/en/news/story/y/1"], [int("ads" in p) for p in pages])
    assert found["http://a.info/en/news/ads/y/1"] == ("block", "a.info/en/news/ads")
    assert found["http://a.info/en/news/story/y/1"] == ("allow", "a.info/en/news/story")


def test_toxicity_on_held_out_documents(spark, sf_small):
    root = os.path.join(os.path.dirname(sf_small), "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in held]) > 0.9
    root = toxicity.trie({"scoundrel": 1.0})
    assert [toxicity.one_edit(root, w) for w in ("scoundrel", "scondrel", "scuondrel", "scoundrels", "scndrl")] == [1, 1, 1, 1, 0]


def test_index_entries_of_similar_texts_are_made_once(docs, monkeypatch):
    plans, saved = {}, jaccard.saved

    def kept(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return saved(df, job)

    monkeypatch.setattr(jaccard, "saved", kept)
    jaccard.link_documents(docs, 3, 90)
    assert len(re.findall("MapInArrow", plans["members"])) == 1
