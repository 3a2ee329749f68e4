"""Jobs that clean and parse landed CSV files, over a folder of Parquet tables.

The landed files are the ``landing_files`` table: one row per file with its
path and exact bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources import csv as csvsrc
from logsift.sources.landing import csv_files, files_in_folder
from logsift.session import read_input

# The search-log columns a record file must have, in order.
RECORD_HEADER = ("LOCAL_DATE", "COUNTRY", "DEVICE", "SECTION", "LANGUAGE", "SEARCH_QUERY", "SEARCHS", "SESSIONS")

# The landing folder scanned by the folder jobs.
SCAN_FOLDER = "landing/records/2026-01"


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "landing_files")


def _records(spark: SparkSession, tables_dir: str, fields) -> DataFrame:
    files = csvsrc.parsed_files(landing(spark, tables_dir))
    return csvsrc.record_tokens(files).select("SOURCE_FILE", "RECORD_NO", fields.alias("FIELDS"))


def run_strip_nul(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csvsrc.strip_nul_files(landing(spark, tables_dir))


def run_repair_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csvsrc.clean_files(landing(spark, tables_dir)).select("FILE_PATH", "TEXT", "REPLACEMENTS")


def run_detect_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csvsrc.detect_delimiters(csvsrc.clean_files(csv_files(landing(spark, tables_dir))))


def run_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir, csvsrc.values())


def run_flatten_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir, csvsrc.flat_values())


def run_trim_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir, csvsrc.trimmed_values())


def run_normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir, csvsrc.load_values())


def run_csv_directory_scan(spark: SparkSession, tables_dir: str, folder: str = SCAN_FOLDER) -> DataFrame:
    files = csvsrc.parsed_files(files_in_folder(landing(spark, tables_dir), folder))
    return csvsrc.record_tokens(files).select("SOURCE_FILE", "RECORD_NO", csvsrc.values().alias("FIELDS"))


def run_header_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    headers = csvsrc.header_fields(csvsrc.parsed_files(landing(spark, tables_dir)))
    expected = F.array(*[F.lit(c) for c in RECORD_HEADER])
    return headers.select(
        "FILE_PATH",
        "DELIMITER",
        "HEADER",
        F.size("HEADER").cast("int").alias("FIELD_COUNT"),
        (F.col("HEADER") == expected).alias("MATCHES"),
    )


def run_encoding_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csvsrc.encoding_errors(csvsrc.parsed_files(landing(spark, tables_dir)))
