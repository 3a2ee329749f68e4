"""Translation of eligible searches into Spanish through a pluggable backend.

A backend turns a DataFrame of distinct ``(SOURCE_LANG, TEXT)`` pairs into
``(SOURCE_LANG, TEXT, TRANSLATED)`` rows; a null TRANSLATED means no
translation, and the search keeps its own text. Two backends exist:

* ``PhraseBookBackend`` joins a table of known translations. It is a lookup,
  not machine translation.
* ``BatchBackend`` calls a user's batch function from ``mapInPandas``; the
  function is built once per task, sees only distinct eligible pairs, and
  its results are written to the shared folder before they are joined
  back, so later actions never repeat the calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.search import TRANSLATABLE_LANGUAGES, language_ok, normalize_language, classify_query
from logsift.operators.joins import is_small, join_lookup
from logsift.session import run_folder, ship_package

TARGET_LANGUAGE = "es"

PAIR_SCHEMA = "SOURCE_LANG string, TEXT string, TRANSLATED string"


class PhraseBookBackend:
    """Translations looked up in a ``(source_lang, text, translated)`` table.

    Both keys compare exactly. When one pair has several translations the
    greatest by code point wins; null translations and rows for languages
    the report never sends are ignored.
    """

    def __init__(self, phrase_book: DataFrame, target: str = TARGET_LANGUAGE):
        if target != TARGET_LANGUAGE:
            raise ValueError("the phrase book holds translations into Spanish only")
        self.phrase_book = phrase_book
        self._small = None

    def _join(self, left: DataFrame, right: DataFrame, on, how: str) -> DataFrame:
        """Join to the reduced book, broadcast when the raw book is small.

        The raw book's row count bounds the reduced table, so it is counted
        once per backend, without the grouping's shuffle.
        """
        if self._small is None:
            self._small = is_small(self.phrase_book)
        return left.join(F.broadcast(right) if self._small else right, on, how)

    def table(self) -> DataFrame:
        """One row per translatable ``(SOURCE_LANG, TEXT)`` with its chosen translation."""
        return (
            self.phrase_book.where(
                F.col("translated").isNotNull()
                & F.col("text").isNotNull()
                & F.col("source_lang").isin(*TRANSLATABLE_LANGUAGES)
            )
            .groupBy(F.col("source_lang").alias("SOURCE_LANG"), F.col("text").alias("TEXT"))
            .agg(F.max("translated").alias("TRANSLATED"))
        )

    def translate_pairs(self, pairs: DataFrame) -> DataFrame:
        """Translations for distinct ``(SOURCE_LANG, TEXT)`` pairs; misses give null."""
        return self._join(pairs.select("SOURCE_LANG", "TEXT"), self.table(), ["SOURCE_LANG", "TEXT"], "left")

    def attach(self, df: DataFrame, text: str, lang: str, out: str) -> DataFrame:
        """Add column ``out``: the translation of ``text`` from ``lang``, or ``text``."""
        t = self.table().withColumnRenamed("SOURCE_LANG", "__l").withColumnRenamed("TEXT", "__t")
        joined = self._join(df, t, (F.col(lang) == F.col("__l")) & (F.col(text) == F.col("__t")), "left")
        return joined.withColumn(out, F.coalesce(F.col("TRANSLATED"), F.col(text))).drop("__l", "__t", "TRANSLATED")


BatchFunction = Callable[[pd.Series, pd.Series], pd.Series]


class BatchBackend:
    """Translations from a batch function ``(languages, texts) -> translations``.

    ``factory`` is called once per task to build the function, so a model or
    client is set up per task and not per row. Pairs are repartitioned into
    ``partitions`` tasks so the calls run in parallel.
    """

    def __init__(self, factory: Callable[[], BatchFunction], target: str = TARGET_LANGUAGE, partitions: int | None = None):
        self.factory = factory
        self.target = target
        self.partitions = partitions

    def translate_pairs(self, pairs: DataFrame) -> DataFrame:
        factory = self.factory

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fn = factory()
            for b in batches:
                out = fn(b["SOURCE_LANG"], b["TEXT"])
                yield pd.DataFrame({"SOURCE_LANG": b["SOURCE_LANG"], "TEXT": b["TEXT"], "TRANSLATED": pd.Series(out, index=b.index)})

        ship_package(pairs.sparkSession)
        src = pairs.select("SOURCE_LANG", "TEXT")
        if self.partitions:
            src = src.repartition(self.partitions, "SOURCE_LANG", "TEXT")
        translated = src.mapInPandas(run, PAIR_SCHEMA)
        # Write the results once, so joins and later actions reuse them.
        spark = pairs.sparkSession
        path = run_folder(spark, "translations")
        translated.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def attach(self, df: DataFrame, text: str, lang: str, out: str) -> DataFrame:
        pairs = (
            df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.col(lang).alias("SOURCE_LANG"), F.col(text).alias("TEXT"))
            .distinct()
        )
        t = self.translate_pairs(pairs).withColumnRenamed("SOURCE_LANG", "__l").withColumnRenamed("TEXT", "__t")
        joined = df.join(t, (F.col(lang) == F.col("__l")) & (F.col(text) == F.col("__t")), "left")
        return joined.withColumn(out, F.coalesce(F.col("TRANSLATED"), F.col(text))).drop("__l", "__t", "TRANSLATED")


def tagging_translator() -> BatchFunction:
    """A stand-in batch function that marks text as ``[<lang>>es] <text>``.

    It lets the batch path run end to end where no model is installed; a
    real model or service plugs in through ``BatchBackend`` the same way.
    """

    def fn(langs: pd.Series, texts: pd.Series) -> pd.Series:
        return "[" + langs.astype(str) + ">es] " + texts.astype(str)

    return fn


def eligibility(records: DataFrame, text: str = "SEARCH_QUERY", language: str = "LANGUAGE") -> DataFrame:
    """Per distinct raw ``(text, language)``: the normalised language, the source
    language for translation (null when not sent) and whether the row is sent.
    """
    d = records.select(text, language).distinct()
    norm = normalize_language(language)
    return d.select(
        F.col(text).alias("SEARCH_QUERY"),
        F.col(language).alias("LANGUAGE"),
        norm.alias("LANGUAGE_NORM"),
        language_ok(norm, classify_query(text)).alias("LANGUAGE_OK"),
    ).withColumn("ELIGIBLE", F.col("LANGUAGE_OK").isNotNull() & F.col("SEARCH_QUERY").isNotNull())


def translate_column(records: DataFrame, backend, text: str = "SEARCH_QUERY", language: str = "LANGUAGE") -> DataFrame:
    """Per distinct raw ``(text, language)``: LANGUAGE_OK and the translated text."""
    e = eligibility(records, text, language).select("SEARCH_QUERY", "LANGUAGE", "LANGUAGE_OK")
    return backend.attach(e, "SEARCH_QUERY", "LANGUAGE_OK", "SEARCH_QUERY_TRANSLATED")


def translation_pairs(base: DataFrame) -> DataFrame:
    """Distinct eligible ``(SOURCE_LANG, TEXT)`` over joined base rows, with usage.

    ROWS counts joined rows per pair and SEARCHS_TOTAL sums their searches.
    Partial aggregation runs before the shuffle, so a hot pair costs one row
    per task.
    """
    return (
        base.where(F.col("LANGUAGE_OK").isNotNull() & F.col("SEARCH_QUERY").isNotNull())
        .groupBy(F.col("LANGUAGE_OK").alias("SOURCE_LANG"), F.col("SEARCH_QUERY").alias("TEXT"))
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.coalesce(F.sum("SEARCHS"), F.lit(0)).cast("decimal(38,0)").alias("SEARCHS_TOTAL"),
        )
    )


def translation_misses(pairs: DataFrame, backend: PhraseBookBackend) -> DataFrame:
    """Pairs the phrase book cannot translate, so they keep their own text."""
    known = backend.table().select("SOURCE_LANG", "TEXT")
    return join_lookup(pairs, known, ["SOURCE_LANG", "TEXT"], "left_anti")
