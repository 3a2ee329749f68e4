"""Spelling variants against a plain search through all pairs of words."""

import random
import re
from collections import Counter

import pytest

from logsift.llm import variants

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts, min_length=7, min_count=2, ratio=10):
    found = Counter()
    for text in texts:
        found.update(w.translate(str.maketrans(variants.UPPER, variants.LOWER)) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in found.items() if len(w) >= min_length and n >= min_count}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (n, form.get(w), root(w), len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    """Invented words, some typed wrongly by one letter, and some by two in a row of ever rarer forms."""
    draw = random.Random(11)
    out = []
    for _ in range(60):
        word = "".join(draw.choices("abcéÿ", k=draw.randint(7, 11)))
        out += [word] * draw.choice([2, 30, 400])
        for _ in range(3):
            k = draw.randrange(len(word))
            out += [word[:k] + draw.choice(["", "b", "x", word[k] * 2]) + word[k + 1 :]] * draw.randint(1, 4)
    out += ["absolute"] * 300 + ["absolut"] * 25 + ["abslut"] * 9 + ["bsolut"] * 2 + ["abBolut"] * 2
    out += ["z" * 5000] * 3 + ["z" * 5001] * 2 + ["Größere GRÖSSERE größere grössere"] * 2
    draw.shuffle(out)
    rows = [" ".join(out[k : k + 50]) + ".,-1" for k in range(0, len(out), 50)]
    return [*rows, None, "", "  ", "a-b", "×÷×÷×÷× ×÷×÷×÷×", rows[0], rows[0]]


def as_rows(df):
    return {r.word: (r.n, r.form, r.root, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_a_search_through_all_pairs(spark, texts):
    docs = spark.createDataFrame([(k, t, "other", 7) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = as_rows(variants.group_variants(docs))
    assert found == expected(texts)
    assert any(form for _, form, *_ in found.values())


def test_chains_of_forms_lead_to_their_end(spark):
    texts = ["absolute " * 400, "absolut " * 20, "absolu " * 2]
    found = as_rows(variants.group_variants(spark.createDataFrame([(0, t, None, None) for t in texts], SCHEMA), min_length=6, ratio=5))
    assert found["absolu"][1:3] == ("absolut", "absolute") and found["absolut"][2] == "absolute" == found["absolute"][2]


def test_tiles_change_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(variants, "TILE", 60)
    monkeypatch.setattr(variants, "FUSED", 4)
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], SCHEMA)
    assert as_rows(variants.group_variants(docs)) == expected(texts)


def test_no_documents_have_no_words(spark):
    assert variants.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
