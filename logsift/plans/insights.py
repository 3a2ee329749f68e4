"""Jobs that size, audit and explain the report, over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.functions.search import REPORT_KEYS
from logsift.operators import audits, estimates
from logsift.operators.collapse import collapse_conflicts, collapse_max
from logsift.operators.countries import country_code_conflicts, join_countries, unmatched_countries
from logsift.operators.languages import detect_languages
from logsift.operators.name_match import closest_names
from logsift.operators.phrases import translate_by_phrases
from logsift.operators.translate import (
    BatchBackend,
    PhraseBookBackend,
    tagging_translator,
    eligibility,
    translate_column,
    translation_misses,
    translation_pairs,
)
from logsift.plans.report import project_base
from logsift.session import read_input, read_table

# Rows exported at or after this instant count as the new batch.
EXPORT_CUTOFF = "2026-03-01 00:00:00"

# The raw columns that describe one search-log row.
RECORD_KEYS = ("LOCAL_DATE", "COUNTRY", "DEVICE", "SECTION", "LANGUAGE", "SEARCH_QUERY")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "search_records")


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_base(_records(spark, tables_dir), read_table(spark, tables_dir, "countries"))


def run_split_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.split_device(_records(spark, tables_dir))


def run_normalize_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.normalize_language_values(_records(spark, tables_dir))


def run_classify_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.classify_queries(_records(spark, tables_dir))


def run_translation_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eligibility(_records(spark, tables_dir))


def run_translate_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    backend = PhraseBookBackend(read_table(spark, tables_dir, "phrase_book"))
    return translate_column(_records(spark, tables_dir), backend)


def run_translation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return translation_pairs(_base(spark, tables_dir))


def run_translation_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    backend = PhraseBookBackend(read_table(spark, tables_dir, "phrase_book"))
    return translation_misses(translation_pairs(_base(spark, tables_dir)), backend)


def run_collapse_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapse_max(read_input(spark, tables_dir, "search_records", heavy=True), RECORD_KEYS, ("SEARCHS", "SESSIONS", "EXPORTED_AT"))


def run_collapse_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapse_conflicts(_base(spark, tables_dir), REPORT_KEYS)


def run_unmatched_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_countries(_records(spark, tables_dir), read_table(spark, tables_dir, "countries"))


def run_match_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every country name without a code, the closest name that has a place in the country table."""
    lost = run_unmatched_countries(spark, tables_dir).where("COUNTRY is not null")
    closest = closest_names(lost, read_table(spark, tables_dir, "countries"), "COUNTRY")
    return closest.selectExpr("COUNTRY", "BEST as BEST_COUNTRY", "DISTANCE", "ROWS", "SEARCHS_TOTAL")


def run_detect_search_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_languages(read_input(spark, tables_dir, "search_records", heavy=True))


def run_translate_by_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches that the phrase book lacks, translated piece by piece."""
    return translate_by_phrases(run_translation_misses(spark, tables_dir), read_table(spark, tables_dir, "phrase_book"))


def run_country_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_code_conflicts(read_table(spark, tables_dir, "countries"))


def run_device_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.device_parse_audit(_records(spark, tables_dir))


def run_locale_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.locale_audit(_records(spark, tables_dir))


def run_affected_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.affected_report_dates(_records(spark, tables_dir), EXPORT_CUTOFF)


def run_approx_distinct_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = join_countries(_records(spark, tables_dir), read_table(spark, tables_dir, "countries"))
    return estimates.approx_distinct_queries(joined)


def run_approx_translation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_translation_pairs(_base(spark, tables_dir))


def run_heavy_hitter_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.heavy_hitter_queries(_base(spark, tables_dir))


def run_translate_model_backend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible pairs translated through the batch backend (here the tagging stand-in)."""
    pairs = translation_pairs(_base(spark, tables_dir)).select("SOURCE_LANG", "TEXT")
    return BatchBackend(tagging_translator).translate_pairs(pairs)
