"""CSV parsing of landed files, as DataFrame operations.

Pipeline per file: remove NUL bytes, repair UTF-8, detect the delimiter,
cut records, cut raw field tokens. Every later view (values, flattened
values, trimmed values, null tokens, rewritten lines) is a projection of the
raw tokens, so each file is parsed once.

A file arrives as one row (its content is one value), so its records are
cut in the task that reads it; all later steps work per record and spread
over the cluster. Delimiter detection runs on the file's own row, so the
content is read, cleaned and cut once, with no join back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.csvtext import (
    REPLACEMENT_CHAR,
    count_char_bytes,
    detect_delimiter,
    flatten_newlines,
    join_record,
    null_token,
    repair_utf8,
    split_records,
    split_tokens,
    strip_nul,
    token_value,
    trimmed_value,
)
from logsift.sources.landing import csv_files


def strip_nul_files(landing: DataFrame) -> DataFrame:
    """Per landed file: content without NUL bytes, and how many were removed."""
    raw = strip_nul(F.col("content"))
    return landing.select(
        F.col("file_path").alias("FILE_PATH"),
        raw.cast("binary").alias("CONTENT"),
        (F.octet_length("content") - F.octet_length(raw)).cast("bigint").alias("NUL_BYTES"),
    )


def clean_files(landing: DataFrame) -> DataFrame:
    """Per landed file: FILE_PATH, decoded TEXT, NUL_BYTES and REPLACEMENTS.

    REPLACEMENTS counts the U+FFFD characters inserted by the repair, not
    those already present in valid text.
    """
    raw = strip_nul(F.col("content"))
    text = repair_utf8(raw)
    extra = [c for c in ("modified_at",) if c in landing.columns]
    return landing.select(
        F.col("file_path").alias("FILE_PATH"),
        text.alias("TEXT"),
        (F.octet_length("content") - F.octet_length(raw)).cast("bigint").alias("NUL_BYTES"),
        (count_char_bytes(text, REPLACEMENT_CHAR) - count_char_bytes(raw, REPLACEMENT_CHAR)).alias("REPLACEMENTS"),
        *extra,
    )


def detect_delimiters(cleaned: DataFrame) -> DataFrame:
    """Per cleaned file: FILE_PATH and DELIMITER (see ``detect_delimiter``)."""
    return cleaned.select("FILE_PATH", detect_delimiter(F.col("TEXT")).alias("DELIMITER"))


def parsed_files(landing: DataFrame) -> DataFrame:
    """Per CSV file: delimiter and the array of record bodies, in one pass over each file.

    Columns: FILE_PATH, DELIMITER, NUL_BYTES, REPLACEMENTS, RECORDS (array of
    record bodies, the header first) and modified_at when present.
    """
    cleaned = clean_files(csv_files(landing)).withColumn("DELIMITER", detect_delimiter(F.col("TEXT")))
    return cleaned.withColumn("RECORDS", split_records(F.col("TEXT"), F.col("DELIMITER"))).drop("TEXT")


def record_tokens(files: DataFrame, include_header: bool = False) -> DataFrame:
    """One row per record: SOURCE_FILE, RECORD_NO (header is 0), DELIMITER, TOKENS.

    TOKENS are the raw fields with their quotes, as cut from the text.
    """
    exploded = files.select(
        F.col("FILE_PATH").alias("SOURCE_FILE"),
        "DELIMITER",
        F.posexplode_outer("RECORDS").alias("RECORD_NO", "BODY"),
    )
    # The outer explode keeps the planner from adding a size(RECORDS) filter,
    # which would cut the records a second time; its null row is dropped here.
    exploded = exploded.where(F.col("RECORD_NO") > 0 if not include_header else F.col("RECORD_NO").isNotNull())
    return exploded.select(
        "SOURCE_FILE",
        F.col("RECORD_NO").cast("bigint").alias("RECORD_NO"),
        "DELIMITER",
        split_tokens(F.col("BODY"), F.col("DELIMITER")).alias("TOKENS"),
    )


def values(tokens: str = "TOKENS"):
    """Field values of raw tokens (quotes removed)."""
    return F.transform(F.col(tokens), token_value)


def flat_values(tokens: str = "TOKENS"):
    """Field values with every LF replaced by a space."""
    return F.transform(F.col(tokens), lambda t: flatten_newlines(token_value(t)))


def trimmed_values(tokens: str = "TOKENS"):
    """Field values trimmed of spaces outside quotes, LF replaced by a space."""
    return F.transform(F.col(tokens), lambda t: flatten_newlines(trimmed_value(t)))


def load_values(tokens: str = "TOKENS", null_tokens=("NULL", "")):
    """Trimmed values with NULL tokens and empty values as nulls."""
    return F.transform(F.col(tokens), lambda t: null_token(flatten_newlines(trimmed_value(t)), null_tokens))


def prepared_line(tokens: str = "TOKENS", delimiter: str = "DELIMITER"):
    """The record rewritten on one line with its file's delimiter and minimal quoting."""
    return join_record(flat_values(tokens), F.col(delimiter))


def header_fields(files: DataFrame) -> DataFrame:
    """Per CSV file: DELIMITER and HEADER, the first record's values with spaces trimmed."""
    first = F.element_at(F.col("RECORDS"), 1)
    tokens = split_tokens(first, F.col("DELIMITER"))
    header = F.when(F.size("RECORDS") > 0, F.transform(tokens, lambda t: F.trim(token_value(t), F.lit(" ")))).otherwise(
        F.array().cast("array<string>")
    )
    return files.select("FILE_PATH", "DELIMITER", header.alias("HEADER"))


def encoding_errors(files: DataFrame) -> DataFrame:
    """Per CSV file: NUL bytes removed, UTF-8 replacements, fields holding LF, records."""
    tokens = record_tokens(files)
    per_file = tokens.groupBy("SOURCE_FILE").agg(
        F.sum(F.size(F.filter("TOKENS", lambda t: t.contains("\n")))).cast("bigint").alias("FIELDS_WITH_LF"),
        F.count(F.lit(1)).alias("RECORDS"),
    )
    return (
        files.select("FILE_PATH", "NUL_BYTES", "REPLACEMENTS")
        .join(per_file, files["FILE_PATH"] == per_file["SOURCE_FILE"], "left")
        .select(
            "FILE_PATH",
            "NUL_BYTES",
            "REPLACEMENTS",
            F.coalesce("FIELDS_WITH_LF", F.lit(0)).cast("bigint").alias("FIELDS_WITH_LF"),
            F.coalesce("RECORDS", F.lit(0)).cast("bigint").alias("RECORDS"),
        )
    )

