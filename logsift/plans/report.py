"""The daily search report and its building blocks.

Plan: the search log is joined to the small country table by broadcast (no
shuffle of the log, so a hot country costs nothing extra), the derived
columns are computed in one projection, then rows are grouped on the eight
report keys with partial aggregation before the one shuffle. Translation runs
after grouping: it depends only on key columns, so each group needs one
lookup and the backend sees each distinct eligible pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.search import (
    REPORT_COLUMNS,
    REPORT_KEYS,
    classify_query,
    device_part,
    language_ok,
    normalize_language,
    os_part,
)
from logsift.operators.countries import join_countries
from logsift.operators.joins import is_small, join_lookup
from logsift.operators.translate import PhraseBookBackend
from logsift.session import DEFAULT_DATABASE, read_input, read_table
from logsift.sinks.tables import replace_table

REPORT_TABLE = "final_table"

# Columns of one joined row ahead of grouping.
BASE_COLUMNS = (
    "LOCAL_DATE",
    "COUNTRY_ISO",
    "COUNTRY",
    "DEVICE",
    "SO",
    "UNIVERSO",
    "LANGUAGE",
    "QUERY_TYPE",
    "SEARCH_QUERY",
    "LANGUAGE_OK",
    "SEARCHS",
    "SESSIONS",
)

# Order for picking the first n joined rows of a trial run; strings compare by
# code point and nulls come first.
PREVIEW_ORDER = (
    "EXPORTED_AT",
    "LOCAL_DATE",
    "COUNTRY",
    "DEVICE",
    "SECTION",
    "LANGUAGE",
    "SEARCH_QUERY",
    "SEARCHS",
    "SESSIONS",
    "COUNTRY_ISO",
)


def derive_base(joined: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Derived report columns for joined rows (search rows with COUNTRY_ISO)."""
    lang = normalize_language("LANGUAGE")
    qtype = classify_query("SEARCH_QUERY")
    return joined.select(
        "LOCAL_DATE",
        "COUNTRY_ISO",
        "COUNTRY",
        device_part("DEVICE").alias("DEVICE"),
        os_part("DEVICE").alias("SO"),
        F.col("SECTION").alias("UNIVERSO"),
        lang.alias("LANGUAGE"),
        qtype.alias("QUERY_TYPE"),
        "SEARCH_QUERY",
        language_ok(lang, qtype).alias("LANGUAGE_OK"),
        "SEARCHS",
        "SESSIONS",
        *extra,
    )


def project_base(records: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per matching (search row, country row) with the report's base columns."""
    return derive_base(join_countries(records, countries))


def collapse_base(base: DataFrame) -> DataFrame:
    """Group base rows on the report keys; each measure is its own maximum."""
    return base.groupBy(*REPORT_KEYS).agg(
        F.max("COUNTRY").alias("COUNTRY_NAME"),
        F.max("SEARCHS").alias("SEARCHS"),
        F.max("SESSIONS").alias("SESSIONS"),
    )


def ranked_names(countries: DataFrame) -> DataFrame:
    """Distinct country names with their rank in code-point order (1 = smallest)."""
    names = countries.select("COUNTRY").where(F.col("COUNTRY").isNotNull()).distinct()
    return names.select("COUNTRY", F.dense_rank().over(Window.orderBy("COUNTRY")).alias("__name_rank"))


def collapse_ranked(base: DataFrame, ranks: DataFrame, known_small: bool = False) -> DataFrame:
    """``collapse_base`` with the country name carried as an integer rank.

    The maximum of a string column forces a sort-based aggregation over all
    rows; the rank (order-preserving) keeps the big aggregation hash-based,
    and the few distinct names are joined back after grouping.
    """
    grouped = base.groupBy(*REPORT_KEYS).agg(
        F.max("__name_rank").alias("__name_rank"),
        F.max("SEARCHS").alias("SEARCHS"),
        F.max("SESSIONS").alias("SESSIONS"),
    )
    names = ranks.withColumnRenamed("COUNTRY", "COUNTRY_NAME")
    if known_small:
        named = grouped.join(F.broadcast(names), "__name_rank", "left")
    else:
        named = join_lookup(grouped, names, "__name_rank", "left")
    return named.drop("__name_rank")


def finish_report(grouped: DataFrame, backend=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add SEARCH_QUERY_TRANSLATED to grouped rows and order the columns.

    Without a backend the translation is the search itself. ``extra`` names further columns to keep.
    """
    ok = language_ok("LANGUAGE", "QUERY_TYPE")
    if backend is None:
        out = grouped.withColumn("SEARCH_QUERY_TRANSLATED", F.col("SEARCH_QUERY"))
    else:
        out = backend.attach(grouped.withColumn("__lang_ok", ok), "SEARCH_QUERY", "__lang_ok", "SEARCH_QUERY_TRANSLATED")
        out = out.drop("__lang_ok")
    return out.select(*REPORT_COLUMNS, *extra)


def search_report(records: DataFrame, countries: DataFrame, backend=None, limit: int | None = None) -> DataFrame:
    """The daily search report over a search log and a country table.

    ``backend`` translates eligible searches (None keeps every search as is).
    ``limit`` keeps only the first n joined rows before grouping, for trial runs.
    """
    if not is_small(countries):
        joined = join_countries(records, countries)
        if limit is not None:
            joined = first_joined_rows(joined, limit)
        return finish_report(collapse_base(derive_base(joined)), backend)
    # The country table is bounded, so everything derived from it is too.
    ranks = ranked_names(countries)
    lookup = countries.join(F.broadcast(ranks), "COUNTRY")
    joined = join_countries(records, lookup, extra=("__name_rank",), known_small=True)
    if limit is not None:
        joined = first_joined_rows(joined, limit)
    base = derive_base(joined, extra=("__name_rank",))
    return finish_report(collapse_ranked(base, ranks, known_small=True), backend)


def first_joined_rows(joined: DataFrame, n: int) -> DataFrame:
    """The first ``n`` joined rows in a fixed order (a top-k, not a full sort)."""
    return joined.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n)


def store_report(report: DataFrame, database: str = DEFAULT_DATABASE, table: str = REPORT_TABLE) -> DataFrame:
    """Create or replace the stored report table, schema included; return it read back."""
    return replace_table(report.select(*REPORT_COLUMNS), table, database)


# -- jobs over a folder of Parquet tables ------------------------------------


def _inputs(spark: SparkSession, tables_dir: str, heavy: bool = True):
    return read_input(spark, tables_dir, "search_records", heavy), read_table(spark, tables_dir, "countries")


def run_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the translated report, replace table final_table and return it."""
    records, countries = _inputs(spark, tables_dir)
    backend = PhraseBookBackend(read_table(spark, tables_dir, "phrase_book"))
    return store_report(search_report(records, countries, backend))


def run_search_report_untranslated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with translation switched off."""
    records, countries = _inputs(spark, tables_dir)
    return search_report(records, countries, None)


def run_report_preview(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The report over the first ``n`` joined rows only."""
    records, countries = _inputs(spark, tables_dir)
    backend = PhraseBookBackend(read_table(spark, tables_dir, "phrase_book"))
    return search_report(records, countries, backend, limit=n)


def run_preview_limit(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` joined rows, before any aggregation."""
    records, countries = _inputs(spark, tables_dir, heavy=False)
    return first_joined_rows(join_countries(records, countries), n)


def run_project_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, countries = _inputs(spark, tables_dir)
    return project_base(records, countries)


def run_join_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, countries = _inputs(spark, tables_dir, heavy=False)
    return join_countries(records, countries)


def run_materialize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report as final_table twice in a row and read it back."""
    records, countries = _inputs(spark, tables_dir)
    backend = PhraseBookBackend(read_table(spark, tables_dir, "phrase_book"))
    report = search_report(records, countries, backend)
    store_report(report)
    return store_report(report)


def run_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored search log in full."""
    return read_input(spark, tables_dir, "search_records")
