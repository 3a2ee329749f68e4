"""Cheap sizing estimates: distinct counts by sketch, and heavy-hitter searches.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``), so partial
sketches are built before the shuffle and no group ever collects its values.
At the sizes that matter for sizing the sketch's relative error is about
1.04 / sqrt(2 ** lg_k); for small counts it keeps exact coupons, and the
estimate is rounded to a whole count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.joins import join_lookup

# Sketch size: 2 ** 12 slots, about 1.6% relative standard error.
SKETCH_LG_K = 12


def _sketch_input(text: Column) -> Column:
    # The sketch skips empty strings; a fixed prefix keeps '' as a value of its own.
    return F.concat(F.lit("\u0001"), text)


def approx_distinct(text: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """An aggregate estimating the number of distinct non-null strings, as a double."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(text), lg_k))).cast("double")


def approx_distinct_queries(joined: DataFrame) -> DataFrame:
    """Estimated distinct searches and exact row counts per report day and country code."""
    return joined.groupBy("LOCAL_DATE", "COUNTRY_ISO").agg(
        approx_distinct(F.col("SEARCH_QUERY")).alias("DISTINCT_QUERIES_EST"),
        F.count(F.lit(1)).alias("ROWS"),
    )


def approx_translation_pairs(base: DataFrame) -> DataFrame:
    """Per source language: estimated distinct texts to translate and eligible rows."""
    eligible = base.where(F.col("LANGUAGE_OK").isNotNull() & F.col("SEARCH_QUERY").isNotNull())
    return eligible.groupBy(F.col("LANGUAGE_OK").alias("SOURCE_LANG")).agg(
        approx_distinct(F.col("SEARCH_QUERY")).alias("DISTINCT_TEXTS_EST"),
        F.count(F.lit(1)).alias("ROWS"),
    )


def heavy_hitter_queries(base: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """Top searches per report language by total searches.

    Totals per (language, search) are summed with partial aggregation. Only
    searches holding at least ``min_share`` of their language's total are
    kept before ranking, so at most 1 / min_share candidates per language
    reach the window, which keeps a partial top k per task before its
    shuffle; the language totals are one row per language. Every search with
    at least 5% of its language is among the top k = 20.
    """
    rows = base.where(F.col("SEARCH_QUERY").isNotNull())
    totals = rows.groupBy("LANGUAGE", "SEARCH_QUERY").agg(F.coalesce(F.sum("SEARCHS"), F.lit(0)).alias("TOTAL"))
    per_lang = rows.groupBy("LANGUAGE").agg(F.coalesce(F.sum("SEARCHS"), F.lit(0)).alias("LANG_TOTAL"))
    per_lang = per_lang.withColumnRenamed("LANGUAGE", "__lang")
    cand = join_lookup(totals, per_lang, totals["LANGUAGE"].eqNullSafe(F.col("__lang"))).drop("__lang")
    cand = cand.where(F.col("TOTAL") >= F.col("LANG_TOTAL") * F.lit(min_share))
    w = Window.partitionBy("LANGUAGE").orderBy(F.col("TOTAL").desc(), F.col("SEARCH_QUERY").asc())
    return (
        cand.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") <= k)
        .select("LANGUAGE", "SEARCH_QUERY", F.col("TOTAL").cast("double").alias("TOTAL_EST"))
    )
