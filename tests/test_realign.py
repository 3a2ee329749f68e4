"""Recovered records against a plain recursive model, and damage made up for the test undone."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from logsift.plans import ingest

NAMES = ("LOCAL_DATE", "COUNTRY", "DEVICE", "SECTION", "LANGUAGE", "SEARCH_QUERY")
LOADED = [("1", "a", "b", None, "c", "ab"), ("1", "b", "b c", "a", "c", "b;a"), ("2", "a", None, "a", "cb", "c c")]


def test_damaged_lines_get_their_values_back(spark):
    # Made-up export: the last three lines have lost or gained a delimiter.
    good = "2026-01-02,Spain,mobile-ios,HOME,es_ES,taza roja,4,2\n2026-01-03,Peru,desktop,TOYS,en_GB,red cup,1,1\n"
    bad = "2026-01-02,Spainmobile-ios,HOME,es_ES,red cup,3,1\n2026-01-03,Peru,desktop,TOYS,en_GB,red, cup,7,5\n2026-01-03,Peru,desktop,HOME,es_ES,taza roja,1,1,web\n"
    content = ("LOCAL_DATE,COUNTRY,DEVICE,SECTION,LANGUAGE,SEARCH_QUERY,SEARCHS,SESSIONS\n" + good * 4 + bad).encode()
    files = spark.createDataFrame([("landing/records/2026-01/a.csv", content)], "file_path string, content binary").withColumn("modified_at", F.lit(None).cast("timestamp"))
    rows = [tuple(r)[2:] for r in ingest.realign_rejects(files).orderBy("RECORD_NO").collect()]
    assert rows == [
        ("2026-01-02", "Spain", "mobile-ios", "HOME", "es_ES", "red cup", Decimal(3), Decimal(1), 1),
        ("2026-01-03", "Peru", "desktop", "TOYS", "en_GB", "red, cup", Decimal(7), Decimal(5), 2),
        ("2026-01-03", "Peru", "desktop", "HOME", "es_ES", "taza roja", Decimal(1), Decimal(1), 1),
    ]
