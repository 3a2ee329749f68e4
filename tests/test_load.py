"""The typed load against the Python model: loaded rows, rejects, types and the stage."""

import decimal
import gzip
import os
import re

import pandas as pd
import pytest

from logsift.plans import ingest
from logsift.plans.ingest_incremental import stored_by_day
from logsift.sources.landing import month_files
from logsift.session import read_input, read_table, run_folder, spread
from tests import csv_model
from tests.test_csv_parsing import landed

NUMERAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
CTX = decimal.Context(prec=200)


def to_number(v):
    """(ok, value) for a NUMBER field, as the load converts it."""
    if v is None:
        return True, None
    if not NUMERAL.fullmatch(v):
        return False, None
    d = CTX.create_decimal(v.strip()).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP, context=CTX)
    if len(str(abs(d))) > 38:
        return False, None
    return True, d


def is_input(path):
    return re.fullmatch(r"landing/records/[^/]+/[^/]+", path) and path.lower().endswith(".csv")


def expected(tables_dir):
    rows, rejects = {}, {}
    for path, (d, recs) in csv_model.landed_records(landed(tables_dir)).items():
        if not is_input(path):
            continue
        for no, rec in enumerate(recs[1:], start=1):
            vals = [csv_model.load_value(t) for t, _ in rec]
            line = csv_model.prepared_line([v for _, v in rec], d)
            if len(vals) != 8:
                rejects[(path, no)] = (line, "field_count", None)
                continue
            bad = None
            nums = []
            for name, v in zip(("SEARCHS", "SESSIONS"), vals[6:]):
                ok, n = to_number(v)
                if not ok and bad is None:
                    bad = name
                nums.append(n)
            if bad:
                rejects[(path, no)] = (line, "type", bad)
            else:
                rows[(path, no)] = tuple(vals[:6]) + tuple(nums)
    return rows, rejects


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_loaded_and_rejected_match_model(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want_rows, want_rejects = expected(tables_dir)
    got_rows = {(r.SOURCE_FILE, r.RECORD_NO): tuple(r[2:]) for r in ingest.run_skip_bad_rows(spark, tables_dir).collect()}
    got_rejects = {(r.SOURCE_FILE, r.RECORD_NO): (r.LINE, r.REASON, r.COLUMN_NAME)
                   for r in ingest.run_load_rejects(spark, tables_dir).collect()}
    assert got_rows == want_rows
    assert got_rejects == want_rejects
    for r in ingest.run_load_reconciliation(spark, tables_dir).collect():
        assert r.RECORDS == r.LOADED + r.REJECTED
        assert r.LOADED == sum(1 for k in want_rows if k[0] == r.SOURCE_FILE)


def test_rejects_by_reason_counts_every_reject(spark, odd_dir):
    from collections import Counter

    _, want_rejects = expected(odd_dir)
    want = Counter((path, reason, col) for (path, _), (_, reason, col) in want_rejects.items())
    got = {(r.SOURCE_FILE, r.REASON, r.COLUMN_NAME): r.RECORDS for r in ingest.run_rejects_by_reason(spark, odd_dir).collect()}
    assert got == dict(want)


def test_stage_manifest_describes_the_landed_bytes(spark, odd_dir):
    import hashlib

    files = {r.file_path.rsplit("/", 1)[-1] + ".gz": bytes(r.content)
             for r in month_files(read_table(spark, odd_dir, "landing_files")).collect()}
    got = {r.STAGED_NAME: (r.BYTES, r.SHA256) for r in ingest.run_stage_manifest(spark, odd_dir).collect()}
    assert got == {n: (len(b), hashlib.sha256(b).hexdigest()) for n, b in files.items()}


def test_ingest_replaces_the_table(spark, sf_small):
    first = ingest.run_ingest_csv(spark, sf_small).count()
    second = ingest.run_ingest_csv(spark, sf_small).count()
    assert first == second == len(expected(sf_small)[0])
    assert spark.table("search_logs.records").count() == first


def _csv_files(spark, texts):
    # Small made-up CSV files for the type rules.
    rows = [(f"landing/t/{i:02d}.csv", bytearray(t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, content binary")


@pytest.mark.parametrize("values,want", [
    (["1", "2"], "NUMBER"),
    (["007", "010"], "NUMBER"),
    (["1.5", "2"], "FLOAT"),
    (["true", "False"], "BOOLEAN"),
    (["2024-01-01"], "STRING"),
    (["1", ""], "NUMBER"),
    (["true", ""], "BOOLEAN"),
    (["", ""], "STRING"),
    (["18446744073709551615"], "NUMBER"),
    (["NULL", "4"], "NUMBER"),
    (["1e40"], "FLOAT"),
])
def test_type_rules(spark, values, want):
    text = "x,a\n" + "".join(f"{i},{v}\n" for i, v in enumerate(values))
    assert ingest.infer_schema(_csv_files(spark, [text])) == [("x", "NUMBER"), ("a", want)]


def test_sampled_inference_reads_the_first_file_only(spark):
    first = "a\n" + "".join(f"{i}\n" for i in range(100)) + "abc\n"
    files = _csv_files(spark, [first, "a\nxyz\n"])
    assert ingest.infer_schema(files) == [("a", "STRING")]
    assert ingest.infer_schema(files, sample_rows=100) == [("a", "NUMBER")]
    assert ingest.infer_schema(files, overrides={"a": "STRING"}, sample_rows=100) == [("a", "STRING")]


def test_schema_drift_parses_each_file_once(spark, odd_dir):
    drift = ingest.schema_drift(month_files(read_table(spark, odd_dir, "landing_files")))
    assert drift.inputFiles() and all("/schema-drift/" in f for f in drift.inputFiles())


def test_a_day_of_landed_files_is_read_by_itself(spark, odd_dir):
    landing = read_table(spark, odd_dir, "landing_files")
    stored = stored_by_day(landing, run_folder(spark, "by-day"))
    day = stored.where("LANDED_ON is not null").first()["LANDED_ON"]
    assert stored.count() == landing.count()
    plan = stored.where(stored.LANDED_ON == day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(LANDED_ON" in plan


def test_landed_files_in_one_row_group_are_spread(spark, tmp_path):
    spark.range(8).selectExpr("id file_id", "repeat(uuid(), 20000) content").coalesce(1).write.parquet(f"{tmp_path}/landing_files.parquet")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        parts = read_input(spark, str(tmp_path), "landing_files").rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert max(parts) < 8


def test_many_rows_in_few_splits_are_dealt_to_tasks_of_bounded_size(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(cores * 1000).coalesce(1).write.parquet(f"{tmp_path}/rows")
    parts = spread(spark.read.parquet(f"{tmp_path}/rows"), rows_per_task=250).rdd.glom().map(len).collect()
    assert len(parts) == cores * 4 and sum(parts) == cores * 1000 and max(parts) < 300
