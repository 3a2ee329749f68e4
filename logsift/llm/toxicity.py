"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are words, and beginnings of words, that are much more frequent in
labelled toxic documents than in others. They form a trie; a Levenshtein
automaton walked along it finds terms one edit away. A hit counts less inside
quotation marks, where a text reports abuse rather than utters it, and more
when other hits stand in the window around it. A logistic curve fitted on
labelled documents turns the summed hits into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.saved import saved
from logsift.llm.spans import Known, rolling, slices, span_hashes, text_bytes, words
from logsift.llm.tokens import REMEMBERED
from logsift.session import read_table, ship_package

STEM = 5  # letters in a beginning of a word
LEAST_FUZZY = 5  # letters in a term that may be misspelled
_QUOTES = np.isin(np.arange(256), [34])


def trie(terms: dict[str, float]) -> dict:
    """Nested dictionaries by letter; the empty key holds a term's weight."""
    root: dict = {}
    for term, weight in terms.items():
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = weight
    return root


def one_edit(root: dict, word: str) -> float:
    """The largest weight of a term at most one edit (or swapped neighbours) from ``word``, or 0.

    The automaton's state is a place in the word and the edits made; each state
    is followed only along letters that the trie has.

    >>> one_edit(trie({"moron": 2.0}), "morron")
    2.0
    """
    best, states = 0.0, [(root, 0, 0)]
    while states:
        node, at, edits = states.pop()
        if at == len(word):
            best = max(best, node.get("", 0.0))
        elif word[at] in node:
            states.append((node[word[at]], at + 1, edits))
        if not edits:
            if at < len(word):
                states.append((node, at + 1, 1))
            for letter, child in node.items():
                if letter:
                    states.append((child, at, 1))
                    if at < len(word) and letter != word[at]:
                        states.append((child, at + 1, 1))
                        if at + 1 < len(word) and letter == word[at + 1] and word[at] in child:
                            states.append((child[word[at]], at + 2, 1))
    return best


class Lexicon:
    """Finds terms in texts; ``exact`` are words, ``stems`` are beginnings of words."""

    def __init__(self, exact: dict[str, float], stems: dict[str, float], usual: set[str]) -> None:
        self.exact, self.stems, self.usual = exact, stems, usual
        self.trie = trie({t: w for t, w in exact.items() if len(t) >= LEAST_FUZZY})
        self.known, self.weights = Known(), np.zeros(0)

    def weight(self, word: str) -> float:
        """What one use of ``word`` adds."""
        word = word.lower().strip(".,;:!?\"'()[]|#*$%&")
        if (own := max(self.exact.get(word, 0.0), self.stems.get(word[:STEM], 0.0))) or len(word) < LEAST_FUZZY or word in self.usual:
            return own
        return 0.8 * one_edit(self.trie, word)

    def score(self, texts: pa.Array, window: int = 200) -> np.ndarray:
        """The summed hits of each text, and the sum per hundred words."""
        if len(self.known) > REMEMBERED:
            self.known, self.weights = Known(), np.zeros(0)
        data, at = text_bytes(texts)
        starts, ends, counts = words(data, at)
        codes, new = self.known.lookup(span_hashes(rolling(data), starts, ends))
        if len(new):
            every = data.tobytes()
            self.weights = np.append(self.weights, [self.weight(every[a:b].decode()) for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        value = self.weights[codes]
        hits = np.flatnonzero(value)
        own = np.searchsorted(at, starts[hits], "right") - 1
        quotes = np.concatenate([[0], np.cumsum(_QUOTES[data])])
        quoted = (quotes[starts[hits]] - quotes[at[own]]) % 2 == 1
        near = np.zeros(len(hits), bool)
        close = (np.diff(starts[hits]) < window) & (np.diff(own) == 0)
        near[1:] |= close
        near[:-1] |= close
        total = np.bincount(own, value[hits] * np.where(quoted, 0.5, 1.0) * np.where(near, 1.25, 1.0), len(texts))
        return np.stack([total, 100 * total / np.maximum(counts, 1)], 1)


def learn_terms(labelled: DataFrame, least: int = 6, odds: float = 12.0, terms: int = 5000, usual: int = 50_000) -> Lexicon:
    """The terms of ``labelled`` (text, toxic): at least ``least`` toxic documents, and ``odds`` times as usual there.

    At most ``terms`` terms and the ``usual`` most frequent other words are kept.
    """
    found = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    rows = labelled.select("toxic", F.explode_outer(found).alias("word")).where(F.length("word") > 2)
    stems = rows.where(F.length("word") > STEM).select("toxic", F.substring("word", 1, STEM).alias("word"))
    counted = lambda r, stem: r.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).withColumn("stem", F.lit(stem))
    counts = saved(counted(rows, False).unionByName(counted(stems, True)), "toxicity")
    bad, good = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    ratio = ((F.col("bad") + 0.1) / ((bad or 0) + 1)) / ((F.col("good") + 0.5) / ((good or 0) + 1))
    chosen = counts.where(F.col("bad") >= least).withColumn("ratio", ratio).where(F.col("ratio") >= odds).orderBy(F.desc("bad"), "word").limit(terms).collect()
    others = counts.where("good > 0 and not stem").orderBy(F.desc("good"), "word").limit(usual).select("word").collect()
    weights = lambda stem: {r["word"]: float(np.log(r["ratio"])) for r in chosen if r["stem"] == stem}
    return Lexicon(weights(False), weights(True), {r["word"] for r in others})


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression of ``y`` on log(1 + x) by Newton's method, lightly regularised."""
    x = np.column_stack([np.ones(len(x)), np.log1p(x)])
    w = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -2, 2)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per row: doc_id, held_out, score (0 to 1) and predicted
    (1 from 0.5 on). Only ``labels`` (doc_id, toxic) whose crc32(doc_id) mod 5
    is not 0 are learned from, and of these at most ``most_labelled``, drawn by
    hash; held_out marks the others. Null and empty texts have no hits, rows
    without a doc_id are scored too, and without labels every score is 0.5.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    drawn = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna().where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(most_labelled)
    labelled = saved(rows.where("text is not null").join(drawn, "doc_id").select("doc_id", "text", "toxic").repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))), "toxicity")
    lexicon = learn_terms(labelled)
    parts = lexicon.exact, lexicon.stems, lexicon.usual
    ship_package(spark)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(*parts)
        for batch in slices(batches):
            found = own.score(batch.column("text"))
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(found[:, 0]), pa.array(found[:, 1])], [*kept, "hits", "density"])

    seen = labelled.select("toxic", "text").mapInArrow(hits, "toxic int, hits double, density double").toPandas()  # at most most_labelled rows of three numbers
    w = fit_curve(seen[["hits", "density"]].to_numpy(float), seen["toxic"].to_numpy(float))
    line = F.lit(float(w[0])) + float(w[1]) * F.log1p("hits") + float(w[2]) * F.log1p("density")
    scored = rows.mapInArrow(hits, "doc_id long, hits double, density double").withColumn("score", 1 / (1 + F.exp(-line)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of all documents, learned from the table of labels."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
