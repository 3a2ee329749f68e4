"""Inputs that must not be lost: overlapping folders, late text values, zero counts, empty stores."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logsift.functions.search import classify_query
from logsift.plans import ingest
from logsift.sources.schema import convert


def test_text_after_many_numeric_searches_is_loaded(spark):
    header = ",".join(n for n, _ in ingest.RECORD_SCHEMA)
    lines = [f"2026-01-01,Spain,mobile-ios,HOME,en_GB,{q},1,1" for q in [*range(100), *["shoes"] * 20]]
    files = spark.createDataFrame([(1, "landing/records/2026-01/a.csv", datetime(2026, 1, 2), "\n".join([header, *lines]).encode())], "file_id long, file_path string, modified_at timestamp_ntz, content binary")
    table, rejects = ingest.ingest_csv(files, "late_text", overrides=dict(ingest.RECORD_SCHEMA))
    assert (table.count(), rejects.count()) == (120, 0)
    assert ingest.infer_schema(files)[5] == ("SEARCH_QUERY", "STRING")


def test_zero_with_a_large_exponent_is_a_number(spark):
    rows = spark.createDataFrame([("0e50",), (" -0.0E+99 ",), ("1e50",), ("0x",)], "v string")
    found = rows.select(classify_query("v"), convert(F.col("v"), "NUMBER").isNotNull()).collect()
    assert [tuple(r) for r in found[:3]] == [("REFERENCE", True), ("REFERENCE", True), ("TEXT", False)] and found[3][0] == "TEXT"
