"""The Spark CSV parser against the plain Python model, on real and random text."""

import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsift.plans import parse
from logsift.sources import csv as csvsrc
from tests import csv_model


def landed(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "landing_files.parquet"), columns=["file_path", "content"])
    return [(r["file_path"], r["content"]) for r in t.to_pylist()]


def model_records(tables_dir):
    out = {}
    for path, content in landed(tables_dir):
        if not path.lower().endswith(".csv"):
            continue
        text, _, _ = csv_model.clean(content)
        d = csv_model.detect(text)
        out[path] = (d, csv_model.parse(text, d))
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_scan_trim_nulls_match_model(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    model = model_records(tables_dir)
    expect_scan, expect_trim, expect_null = {}, {}, {}
    for path, (_, recs) in model.items():
        for no, rec in enumerate(recs[1:], start=1):
            expect_scan[(path, no)] = [v for _, v in rec]
            expect_trim[(path, no)] = [csv_model.trimmed(t).replace("\n", " ") for t, _ in rec]
            expect_null[(path, no)] = [csv_model.load_value(t) for t, _ in rec]
    for job, expect in [(parse.run_csv_scan, expect_scan), (parse.run_trim_fields, expect_trim),
                        (parse.run_normalize_nulls, expect_null)]:
        got = {(r.SOURCE_FILE, r.RECORD_NO): list(r.FIELDS) for r in job(spark, tables_dir).collect()}
        assert got == expect, job.__name__


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_file_level_reports_match_model(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    files = landed(tables_dir)
    repaired = {r.FILE_PATH: (r.TEXT, r.REPLACEMENTS) for r in parse.run_repair_utf8(spark, tables_dir).collect()}
    nul = {r.FILE_PATH: (bytes(r.CONTENT), r.NUL_BYTES) for r in parse.run_strip_nul(spark, tables_dir).collect()}
    delims = {r.FILE_PATH: r.DELIMITER for r in parse.run_detect_delimiter(spark, tables_dir).collect()}
    enc = {r.FILE_PATH: tuple(r[1:]) for r in parse.run_encoding_error_report(spark, tables_dir).collect()}
    head = {r.FILE_PATH: (r.DELIMITER, list(r.HEADER), r.FIELD_COUNT) for r in parse.run_header_consistency(spark, tables_dir).collect()}
    for path, content in files:
        text, nuls, inserted = csv_model.clean(content)
        assert repaired[path] == (text, inserted)
        assert nul[path] == (content.replace(b"\x00", b""), nuls)
        if not path.lower().endswith(".csv"):
            continue
        d = csv_model.detect(text)
        recs = csv_model.parse(text, d)
        assert delims[path] == d
        lf = sum(1 for rec in recs[1:] for _, v in rec if "\n" in v)
        assert enc[path] == (nuls, inserted, lf, max(len(recs) - 1, 0))
        header = [v.strip(" ") for _, v in recs[0]] if recs else []
        assert head[path] == (d, header, len(header))


alphabet = st.sampled_from(list('ab ,;"\r\n\t') + ["é", "NULL"])


@settings(max_examples=60, deadline=None)
@given(st.lists(alphabet, max_size=40).map("".join), st.sampled_from([",", ";", "\t"]))
def test_random_text_parses_like_model(spark, text, d):
    df = spark.createDataFrame([(text, d)], "TEXT string, DELIMITER string")
    files = df.select(F.lit("f.csv").alias("FILE_PATH"), "DELIMITER",
                      csvsrc.split_records(F.col("TEXT"), F.col("DELIMITER")).alias("RECORDS"))
    rows = csvsrc.record_tokens(files, include_header=True).select(
        "RECORD_NO", "TOKENS", csvsrc.values().alias("V"), csvsrc.load_values().alias("N")).collect()
    got = [(list(r.TOKENS), list(r.V), list(r.N)) for r in sorted(rows, key=lambda r: r.RECORD_NO)]
    recs = csv_model.parse(text, d)
    want = [([t for t, _ in rec], [v for _, v in rec], [csv_model.load_value(t) for t, _ in rec]) for rec in recs]
    assert got == want
