"""The language each search is written in, learned from the log itself.

Many people search in another language than their site's, so a locale is only a hint.
But most hints are right, and words and letter sequences recur across searches. So the
job goes back and forth: from the current guess for every text it learns how often each
language has each feature, and from these shares and the locales it guesses again.

Features are hashed into a fixed number of places. What is learned therefore has a bounded
size, whatever the log's, and is all that reaches the driver and each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.search import TEXT, classify_query
from logsift.session import deal, run_folder, ship_package

PLACES = 1 << 16  # hashed features
LEAST_SHARE = 0.001  # languages of fewer rows than this share are not learned
ROUNDS = 4
PART = 0.3  # of a feature's evidence


def locale_language(locale: Column | str) -> Column:
    """The two-letter language that begins a locale such as ``EN_us`` or ``pt-BR``; null without one."""
    c = F.col(locale) if isinstance(locale, str) else locale
    return F.nullif(F.lower(F.regexp_extract(c, r"\A *([A-Za-z]{2})(?![A-Za-z])", 1)), F.lit(""))


def text_features(text: Column) -> Column:
    """Hashed words, sequences of 1 to 4 characters (word boundaries included) and scripts of a text."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    # The characters are cut once and bound to a name: finding each place in the text anew would take the square of its length.
    run = lambda chars, n: F.transform(F.sequence(F.lit(1), F.greatest(F.size(chars) - n + 1, F.lit(1))), lambda at: F.array_join(F.slice(chars, at, F.lit(n)), ""))
    runs = F.flatten(F.transform(F.array(F.split(padded, "")), lambda chars: F.concat(*(run(chars, n) for n in (1, 2, 3, 4)))))
    words = F.transform(F.split(F.trim(F.lower(text)), " +"), lambda w: F.concat(F.lit("word "), w))
    scripts = F.transform(F.split(padded, ""), lambda c: F.concat(F.lit("script "), F.floor(F.ascii(c) / 256).cast("string")))
    return F.transform(F.array_distinct(F.concat(words, scripts, runs)), lambda f: F.pmod(F.xxhash64(f), F.lit(PLACES)).cast("int"))


class Guesser:
    """How likely each language is for texts, from their features and the locales they were searched under."""

    def __init__(self, shares: np.ndarray, weights: np.ndarray | None = None, trust: float = 0.6):
        self.shares = shares
        # A locale names the text's language, or is drawn from all locales.
        self.locales = np.log((1 - trust) * shares[:, None] + trust * np.eye(len(shares)))
        self.features = None
        if weights is not None:
            # Features of all texts alike say little; smoothing by the overall share of each language keeps rare ones from deciding.
            smooth = weights + 0.1 * shares
            # Features of one text overlap, so each counts for a part only.
            self.features = (PART * np.log(smooth / (weights.sum(axis=0) + 0.1 * shares * PLACES))).astype(np.float32)

    def guess(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shares of the languages for each text of a batch; and all features, with the row of each."""
        votes = np.stack([batch.column(f"v{k}").to_numpy() for k in range(len(self.shares))], axis=1)
        lists = batch.column("features")
        flat, row = np.asarray(lists.flatten()), np.repeat(np.arange(len(votes)), np.asarray(lists.value_lengths()))
        # Ten searches under one locale are hardly better evidence than two: the same people search again.
        scores = (votes / np.sqrt(np.maximum(votes.sum(axis=1, keepdims=True), 1))) @ self.locales + np.log(self.shares)
        if self.features is not None:
            starts = np.searchsorted(row, np.arange(len(votes)))
            scores = scores + np.add.reduceat(self.features[flat], starts, axis=0)
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True), flat, row


def detect_languages(records: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per distinct free-text search: TEXT_LANG, the language it is written in, and ROWS, how often it occurs.

    A text without any letter has no language.
    """
    spark = records.sparkSession
    log = records.where(F.col("SEARCH_QUERY").isNotNull() & (classify_query("SEARCH_QUERY") == TEXT)).select("SEARCH_QUERY", locale_language("LANGUAGE").alias("hint"))
    # A bounded list: there are at most 1 / LEAST_SHARE such languages.
    counts = log.where("hint is not null").groupBy("hint").count().withColumn("of", F.expr("sum(count) over ()")).where(F.col("count") >= LEAST_SHARE * F.col("of")).orderBy("hint").collect()
    codes = [r["hint"] for r in counts]
    votes = [F.count(F.when(F.col("hint") == c, 1)).alias(f"v{k}") for k, c in enumerate(codes)]
    path = run_folder(spark, "languages")
    deal(log.groupBy("SEARCH_QUERY").agg(F.count(F.lit(1)).alias("ROWS"), *votes)).withColumn("features", text_features(F.col("SEARCH_QUERY"))).write.parquet(path)
    texts = spark.read.parquet(path)
    has_letter = F.col("SEARCH_QUERY").rlike(r"\p{L}")
    if not codes:
        return texts.select("SEARCH_QUERY", F.lit(None).cast("string").alias("TEXT_LANG"), "ROWS")
    shares = np.array([r["count"] for r in counts], float)
    guesser = Guesser(shares / shares.sum())
    weights = [f"w{k}" for k in range(len(codes))]
    names = pa.array(codes)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((len(codes), PLACES))
        for batch in batches:
            if batch.num_rows:
                guess, flat, row = guesser.guess(batch)
                for k, share in enumerate(guess.T):
                    own[k] += np.bincount(flat, share[row], PLACES)
        seen = np.flatnonzero(own.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), *(pa.array(own[k, seen]) for k in range(len(codes)))], ["place", *weights])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = guesser.guess(batch)[0].argmax(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("SEARCH_QUERY"), names.take(pa.array(best)), batch.column("ROWS")], ["SEARCH_QUERY", "TEXT_LANG", "ROWS"])

    ship_package(spark)
    for _ in range(rounds):
        learned = texts.where(has_letter).mapInArrow(learn, ", ".join(["place int", *(f"{w} double" for w in weights)]))
        table = learned.groupBy("place").agg(*(F.sum(w).alias(w) for w in weights)).toArrow()
        total = np.zeros((PLACES, len(codes)))
        total[table["place"].to_numpy()] = np.stack([table[w].to_numpy() for w in weights], axis=1)
        guesser = Guesser(total.sum(axis=0) / total.sum() if len(table) else guesser.shares, total)
    decided = texts.mapInArrow(decide, "SEARCH_QUERY string, TEXT_LANG string, ROWS long")
    return decided.withColumn("TEXT_LANG", F.when(has_letter, F.col("TEXT_LANG")))
