"""Search languages, closest names and translation by phrases against plain models."""

import os
import re
import time
import unicodedata
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsift.operators.languages import PLACES, detect_languages, text_features
from logsift.operators.name_match import closest_names
from logsift.operators.phrases import best_cover, translate_by_phrases
from logsift.plans import insights


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_most_languages_are_found(spark, sf_small):
    found = {r.SEARCH_QUERY: r for r in insights.run_detect_search_language(spark, sf_small).collect()}
    listed = {}
    for row in table(sf_small, "phrase_book"):
        listed.setdefault(row["text"], set()).add(row["source_lang"].lower())
    known = {t: min(langs) for t, langs in listed.items() if len(langs) == 1 and t in found}
    assert sum(found[t].TEXT_LANG == lang for t, lang in known.items()) >= 0.9 * len(known) > 100
    kinds = {r.SEARCH_QUERY: r.QUERY_TYPE for r in insights.run_classify_query(spark, sf_small).collect() if r.SEARCH_QUERY is not None}
    assert set(found) == {t for t, kind in kinds.items() if kind == "TEXT"}
    counts = [row["SEARCH_QUERY"] for row in table(sf_small, "search_records")]
    for text in list(found)[:50]:
        assert found[text].ROWS == counts.count(text)
    assert all((r.TEXT_LANG is None) == (not any(unicodedata.category(c)[0] == "L" for c in t)) for t, r in found.items())


def test_languages_without_any_hint(spark):
    schema = "SEARCH_QUERY string, LANGUAGE string"
    assert detect_languages(spark.createDataFrame([], schema)).count() == 0
    assert detect_languages(spark.createDataFrame([("shoes", None), ("shoes", ""), ("7", "en"), (None, "en")], schema)).collect() == [("shoes", None, 2)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(name, known):
    plain = lambda s: s.strip(" ").lower()
    return min(((distance(plain(name), plain(k)), k) for k in known if k is not None), default=(None, None))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_closest_country_equals_all_pairs(spark, folder, request):
    tables = request.getfixturevalue(folder)
    known = [r["COUNTRY"] for r in table(tables, "countries")]
    rows = insights.run_match_country_names(spark, tables).collect()
    assert rows and all((r.DISTANCE, r.BEST_COUNTRY) == closest(r.COUNTRY, known) for r in rows)


def test_closest_of_odd_names(spark):
    # Made-up names: none alike, one letter, ties, accents, other scripts.
    known = ["abcdef", "ABCDEG", " b", "ü", "日本", "xy", None, "Xy"]
    names = ["", "abcdeh", "q", "u", "日", "yx", "zzzzzzzzz", "B ", "abc"]
    df = lambda values: spark.createDataFrame([(v,) for v in values], "NAME string")
    assert {r.NAME: (r.DISTANCE, r.BEST) for r in closest_names(df(names), df(known), "NAME").collect()} == {n: closest(n, known) for n in names}
    assert closest_names(df(["a"]), df([None]), "NAME").collect() == [("a", None, None)]


def every_cover(length, phrases, at=0):
    yield []
    for p in phrases:
        if p[0] >= at:
            for rest in every_cover(length, phrases, p[1]):
                yield [p, *rest]


def plain_translation(lang, text, book):
    known = {}
    for r in book:
        if r["source_lang"] == lang and r["text"] and r["translated"] is not None:
            known[r["text"].lower()] = max(known.get(r["text"].lower(), ""), r["translated"])
    word = [unicodedata.category(c)[0] in "LMN" for c in text]
    splits = lambda k: 0 < k < len(text) and word[k - 1] and word[k] and lang not in ("zh", "ja")
    places = {(m.start(), m.end(), to) for p, to in known.items() for m in (re.match(re.escape(p), text.lower()[k:]) and re.compile(re.escape(p)).match(text.lower(), k) for k in range(len(text))) if m}
    places = [p for p in places if not splits(p[0]) and not splits(p[1])]
    best = min(every_cover(len(text), places), key=lambda c: (-sum(e - s for s, e, _ in c), len(c), [(s, -e) for s, e, _ in c]))
    for start, end, to in reversed(best):
        text = text[:start] + to + text[end:]
    return text, len(best)


def test_phrases_equal_trying_all_covers(spark, sf_small):
    book = table(sf_small, "phrase_book")
    rows = insights.run_translate_by_phrases(spark, sf_small).collect()
    short = [r for r in rows if len(r.TEXT) < 60]
    assert len(short) > 50 and any(r.PHRASES for r in short)
    model = cache(lambda lang, text: plain_translation(lang, text, book))
    assert all((r.TRANSLATED, r.PHRASES) == model(r.SOURCE_LANG, r.TEXT) for r in short)
    assert len(rows) == insights.run_translation_misses(spark, sf_small).count()


def test_ties_between_covers(spark):
    assert best_cover(6, [(0, 3, 1), (3, 6, 2), (0, 2, 3), (2, 6, 4)]) == [(0, 3, 1), (3, 6, 2)]
    assert best_cover(5, [(1, 3, 1), (0, 2, 2), (2, 4, 3), (3, 5, 4)]) == [(0, 2, 2), (2, 4, 3)]
    # Made-up phrases; the first is inside a word, the Turkish capital is two characters in lower case.
    book = spark.createDataFrame([("en", "hat", "sombrero"), ("en", "red", "rojo"), ("en", "RED", "roja"), ("en", None, "x"), ("en", "", "y"), ("zh", "红", "rojo")], "source_lang string, text string, translated string")
    texts = [("en", "that Red hat"), ("en", "İ red"), ("zh", "大红包"), ("fr", "red"), ("en", "")]
    found = translate_by_phrases(spark.createDataFrame(texts, "SOURCE_LANG string, TEXT string"), book)
    assert {(r.TEXT, r.TRANSLATED, r.PHRASES) for r in found.collect()} == {("that Red hat", "that rojo sombrero", 2), ("İ red", "İ rojo", 1), ("大红包", "大rojo包", 1), ("red", "red", 0), ("", "", 0)}


def test_phrases_of_a_long_text_take_time_in_proportion_to_its_length(spark):
    # Made-up text. Copying the text for each of its pieces would move tens of gigabytes.
    began = time.monotonic()
    text = spark.range(1).select(F.lit("en").alias("SOURCE_LANG"), F.repeat(F.lit("red hat "), 25_000).alias("TEXT"))
    book = spark.createDataFrame([("en", "red", "rojo"), ("en", "a longer phrase", "x")], "source_lang string, text string, translated string")
    row = translate_by_phrases(text, book).first()
    assert (row.TRANSLATED, row.PHRASES) == ("rojo hat " * 25_000, 25_000)
    assert time.monotonic() - began < 30


def test_features_of_a_long_text_take_time_in_proportion_to_its_length(spark):
    # Made-up text. Steps that grow with the square of its length would take minutes.
    began = time.monotonic()
    texts = spark.range(1).select(F.repeat(F.lit("red hat "), 25_000).alias("long"), F.lit("red hat red hat").alias("short"))
    long, short = texts.select(text_features(F.col("long")), text_features(F.col("short"))).first()
    assert time.monotonic() - began < 30
    assert set(short) <= set(long)


def test_features_are_words_character_sequences_and_scripts(spark):
    want = ["word añ", "script 0", " ", "a", "ñ", " a", "añ", "ñ ", " añ", "añ ", " añ "]
    row = spark.createDataFrame([("Añ", want)], "text string, want array<string>").select(
        text_features(F.col("text")), F.transform("want", lambda f: F.pmod(F.xxhash64(f), F.lit(PLACES)).cast("int"))
    ).first()
    assert sorted(row[0]) == sorted(row[1])
