"""Audits of raw search-log values: what the report's parsing loses or drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.search import classify_query, device_part, normalize_language, os_part, translatable


def split_device(records: DataFrame) -> DataFrame:
    """Per distinct raw DEVICE: the device and operating system the report uses."""
    return records.select("DEVICE").distinct().select(
        "DEVICE", device_part("DEVICE").alias("DEVICE_OUT"), os_part("DEVICE").alias("SO")
    )


def normalize_language_values(records: DataFrame) -> DataFrame:
    """Per distinct raw LANGUAGE: the report language."""
    return records.select("LANGUAGE").distinct().select("LANGUAGE", normalize_language("LANGUAGE").alias("LANGUAGE_OUT"))


def classify_queries(records: DataFrame) -> DataFrame:
    """Per distinct SEARCH_QUERY: REFERENCE or TEXT."""
    return records.select("SEARCH_QUERY").distinct().select("SEARCH_QUERY", classify_query("SEARCH_QUERY").alias("QUERY_TYPE"))


def device_parse_audit(records: DataFrame) -> DataFrame:
    """Raw devices whose split drops a third segment, has no OS or no device.

    Counting runs per raw value first (partial aggregation), so the checks run
    once per distinct value.
    """
    counts = records.where(F.col("DEVICE").isNotNull()).groupBy("DEVICE").agg(F.count(F.lit(1)).alias("ROWS"))
    dashes = F.length("DEVICE") - F.length(F.replace(F.col("DEVICE"), F.lit("-"), F.lit("")))
    so = os_part("DEVICE")
    dev = device_part("DEVICE")
    issue = (
        F.when(dashes >= 2, F.lit("dropped_segment"))
        .when(so == F.lit(""), F.lit("no_os"))
        .when(dev == F.lit(""), F.lit("empty_device"))
    )
    return counts.select("DEVICE", issue.alias("ISSUE"), "ROWS").where(F.col("ISSUE").isNotNull())


def locale_audit(records: DataFrame) -> DataFrame:
    """Per raw LANGUAGE: the report language, whether it is translatable, and rows."""
    counts = records.groupBy("LANGUAGE").agg(F.count(F.lit(1)).alias("ROWS"))
    out = normalize_language("LANGUAGE")
    return counts.select("LANGUAGE", out.alias("LANGUAGE_OUT"), translatable(out).alias("TRANSLATABLE"), "ROWS")


def exported_cutoff(cutoff: str):
    """A timestamp-without-time-zone literal to compare with EXPORTED_AT."""
    return F.lit(cutoff).cast("timestamp_ntz")


def affected_report_dates(records: DataFrame, cutoff: str) -> DataFrame:
    """Report dates touched by rows exported at or after ``cutoff`` ('YYYY-MM-DD HH:MM:SS').

    The filter on EXPORTED_AT reaches the Parquet scan.
    """
    return (
        records.where(F.col("EXPORTED_AT") >= exported_cutoff(cutoff))
        .groupBy("LOCAL_DATE")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.min("EXPORTED_AT").alias("FIRST_EXPORT"),
            F.max("EXPORTED_AT").alias("LAST_EXPORT"),
        )
    )
