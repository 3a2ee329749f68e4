"""Quality rules whose limits follow the corpus instead of fixed cut-offs.

Two plain rules reject texts that are too short or mostly repeat themselves.
For the others, each measure (share of odd symbols, of repeated lines, and of
characters per word) gets its own upper limit for every language and source:
quantile sketches, built per task and merged, give the quartiles over all
documents, and a document far outside them is an outlier of its own kind of
text. Clean documents of an unusual source are thus not held to the others'
limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logsift.llm.saved import saved
from logsift.llm.spans import Known, offsets, ragged, rolling, slices, span_hashes, text_bytes, words
from logsift.session import read_table, ship_package

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Measure: how far its limit lies from the third quartile at least, so that uniform sources don't reject small differences.
MEASURES = {"symbol_share": 0.02, "dup_line_share": 0.5, "word_length": 1.5}
# A language and source with fewer documents uses the limits of its language, or of all documents.
LEAST_DOCUMENTS = 100


def repeats(keys: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Whether each key also stands elsewhere among those of the same ``own`` text, and whether it did so before."""
    order = np.lexsort((keys, own))
    same = (keys[order][1:] == keys[order][:-1]) & (own[order][1:] == own[order][:-1])
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_[order[1:][same]] = any_[order[:-1][same]] = later[order[1:][same]] = True
    return np.stack([any_, later])


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text; null and empty texts have none."""
    data, at = text_bytes(texts)
    starts, ends, n_words = words(data, at)
    characters = offsets((data & 0xC0) != 0x80)  # continuation bytes start no character
    per_text = lambda at_bytes, weights=None: np.bincount(np.searchsorted(at, at_bytes, "right") - 1, weights, len(texts)).astype(np.int64)
    wanted = np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))
    hashes = rolling(data)

    lines, stops, _ = words(data, at, (data != 10).astype(np.uint8))
    with_word = np.searchsorted(starts, stops) > np.searchsorted(starts, lines)
    lines, stops = lines[with_word], stops[with_word]
    line_of = np.searchsorted(at, lines, "right") - 1
    again = repeats(span_hashes(hashes, lines, stops), line_of)[1]

    codes, _ = Known().lookup(span_hashes(hashes, starts, ends))
    own = np.repeat(np.arange(len(texts)), n_words)
    windows = np.flatnonzero(own[:-2] == own[2:]) if len(own) > 2 else np.zeros(0, np.int64)
    pairs = np.unique(codes[windows] << 31 | codes[windows + 1], return_inverse=True)[1]
    triples = pairs << 31 | codes[windows + 2]
    found = windows[repeats(triples, own[windows])[0]]
    covered = np.zeros(len(own), bool)
    covered[ragged(found, np.full(len(found), 3))] = True
    return {
        "n_words": n_words.astype(np.int64),
        "word_chars": per_text(starts, characters[ends] - characters[starts]),
        "n_symbols": per_text(np.flatnonzero(wanted)),
        "n_dup_lines": np.bincount(line_of, again, len(texts)).astype(np.int64),
        "n_repeat_words": np.bincount(own, covered, len(texts)).astype(np.int64),
        "n_lines": np.bincount(line_of, minlength=len(texts)).astype(np.int64),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and measures of its column ``text`` in that column's place."""
    names = [*COUNTS, "n_lines"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = text_counts(batch.column("text"))
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *(pa.array(counts[n]) for n in names)], [*kept, *names])

    ship_package(docs.sparkSession)
    schema = StructType([*(f for f in docs.schema.fields if f.name != "text"), *(StructField(n, LongType()) for n in names)])
    at_least_one = lambda name: F.greatest(name, F.lit(1))
    return docs.mapInArrow(measure, schema).withColumns(
        {"symbol_share": F.col("n_symbols") / at_least_one("word_chars"), "dup_line_share": F.col("n_dup_lines") / at_least_one("n_lines"), "word_length": F.col("word_chars") / at_least_one("n_words")}
    )


def with_limits(counts: DataFrame, corpus: DataFrame, fence: float) -> DataFrame:
    """``counts`` with the limit of each measure for its language and source, learned from ``corpus``."""
    # Each task sketches all its documents with words; merged sketches give the quartiles of every group.
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), 1000).alias(m) for m in MEASURES]
    limit = lambda m: F.col(m)[1] + F.greatest(F.lit(MEASURES[m]), fence * (F.col(m)[1] - F.col(m)[0]))
    groups = corpus.where("n_words > 0").rollup("lang", "source").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("level"), *quartiles).select("level", "lang", "source", "n", *(limit(m).alias(m) for m in MEASURES))
    large = groups.where(F.col("n") >= LEAST_DOCUMENTS)
    own = large.where("level = 0").select(F.col("lang").alias("own_lang"), F.col("source").alias("own_source"), *(F.col(m).alias(f"own_{m}") for m in MEASURES))
    wide = large.where("level = 1").select(F.col("lang").alias("wide_lang"), *(F.col(m).alias(f"wide_{m}") for m in MEASURES))
    every = groups.where("level = 3").first()  # one row
    joined = counts.join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left").join(wide, F.col("lang").eqNullSafe(F.col("wide_lang")), "left")
    return joined.withColumns({f"{m}_limit": F.coalesce(f"own_{m}", f"wide_{m}", F.lit(float(every[m] if every and every["n"] else MEASURES[m]))) for m in MEASURES})


def judge(docs: DataFrame, fence: float = 3.0, least_words: int = 50, most_repeated_percent: int = 50, row: Column | None = None) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    Returns one row per row: doc_id, the counts in ``COUNTS``, base_failed (fewer
    than ``least_words`` words, or over ``most_repeated_percent`` of them in
    repeated 3-word windows) and kept. A document is kept if it passes those
    rules and no measure lies over its limit: the third quartile plus ``fence``
    times the distance between the quartiles (at least that in ``MEASURES``), for its language and source. Null
    languages and sources form groups of their own. Null and empty texts fail.
    ``row`` may name one more column to return.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("text", "lang", "source"))]
    counts = saved(measured(docs.select(*columns)), "quality")
    judged = measured(docs.select(*columns, row)) if row is not None else counts
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    within = reduce(and_, (F.col(m) <= F.col(f"{m}_limit") for m in MEASURES))
    extra = [c for c in judged.columns if c not in counts.columns]
    return with_limits(judged, counts, fence).select("doc_id", *COUNTS, base_failed.alias("base_failed"), (~base_failed & within).alias("kept"), *extra)


def filter_quality(docs: DataFrame, **rules) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps under ``rules``, with all their columns."""
    return judge(docs, row=F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), **rules).where("kept").select("document.*")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for all documents."""
    return judge(read_table(spark, tables_dir, "documents"))
