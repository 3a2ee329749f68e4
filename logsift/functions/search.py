"""Column expressions for the search report.

Every function takes and returns a ``Column`` built from Spark's built-in
expressions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Languages the translation step accepts, as report language codes.
TRANSLATABLE_LANGUAGES = ("zh", "nl", "en", "fr", "de", "hi", "it", "ja", "ko", "pl", "pt", "ru", "es", "sv")

# A decimal numeral: optional spaces, optional sign, digits with an optional
# point and fraction (or a point and digits), optional exponent, optional
# spaces. ``\z`` is used because Java's ``$`` also matches before a final LF.
NUMERAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# A numeral whose digits are all zero: it is 0 whatever its exponent, which the decimal cast may refuse.
ZERO_PATTERN = r"^ *[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)? *\z"

REFERENCE = "REFERENCE"
TEXT = "TEXT"

# The eight columns that identify one report row.
REPORT_KEYS = ("LOCAL_DATE", "COUNTRY_ISO", "DEVICE", "SO", "UNIVERSO", "LANGUAGE", "QUERY_TYPE", "SEARCH_QUERY")

# The report's columns, in the order they are written.
REPORT_COLUMNS = (
    "LOCAL_DATE",
    "COUNTRY_ISO",
    "COUNTRY_NAME",
    "DEVICE",
    "SO",
    "UNIVERSO",
    "LANGUAGE",
    "QUERY_TYPE",
    "SEARCH_QUERY",
    "SEARCH_QUERY_TRANSLATED",
    "SEARCHS",
    "SESSIONS",
)

# The report's measures: each is the maximum over its group.
REPORT_MEASURES = ("COUNTRY_NAME", "SEARCH_QUERY_TRANSLATED", "SEARCHS", "SESSIONS")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_part(device: Column | str) -> Column:
    """The device before the first '-', or the whole value when it has none."""
    return F.split_part(_col(device), F.lit("-"), F.lit(1))


def os_part(device: Column | str) -> Column:
    """The text between the first and second '-'; '' when absent or empty."""
    return F.split_part(_col(device), F.lit("-"), F.lit(2))


def normalize_language(language: Column | str) -> Column:
    """Locale to report language: text before the first '_', spaces trimmed, lower case."""
    return F.lower(F.trim(F.split_part(_col(language), F.lit("_"), F.lit(1)), F.lit(" ")))


def is_numeral(text: Column | str, max_digits_type: str = "decimal(38,0)") -> Column:
    """True when the text is a decimal numeral whose rounded value fits 38 digits.

    The pattern guards the cast: Spark's decimal cast also accepts full-width
    digits and other forms the report counts as text. Null input gives false.
    """
    c = _col(text)
    return F.coalesce(c.rlike(NUMERAL_PATTERN) & (c.try_cast(max_digits_type).isNotNull() | c.rlike(ZERO_PATTERN)), F.lit(False))


def classify_query(text: Column | str) -> Column:
    """'REFERENCE' for a numeric search, else 'TEXT' (null searches are TEXT)."""
    return F.when(is_numeral(text), F.lit(REFERENCE)).otherwise(F.lit(TEXT))


def translatable(language: Column | str) -> Column:
    """True when a report language code is one the translation step accepts."""
    return F.coalesce(_col(language).isin(*TRANSLATABLE_LANGUAGES), F.lit(False))


def language_ok(language: Column | str, query_type: Column | str) -> Column:
    """The source language for translation, or null when the row is not sent."""
    lang = _col(language)
    return F.when((_col(query_type) == F.lit(TEXT)) & translatable(lang), lang)
