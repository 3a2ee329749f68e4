"""Line-parallel parsing gives the same records as parsing each file whole."""

import io
import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logsift.session import run_folder
from logsift.sources import linewise
from tests import csv_model


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)


def _expected(files):
    out = {}
    for name, content in files.items():
        text, _, _ = csv_model.clean(content)
        d = csv_model.detect(text)
        for no, rec in enumerate(csv_model.parse(text, d)):
            out[(name, no)] = (d, d.join(t for t, _ in rec))
    return out


def _got(spark, folder):
    rows = linewise.read_records(spark, folder, run_folder(spark, "linewise-test")).collect()
    return {(r.SOURCE_FILE.rsplit("/", 1)[-1], r.RECORD_NO): (r.DELIMITER, r.BODY) for r in rows}


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_landed_files_parse_like_whole_files(spark, odd_dir, small_splits):
    t = pq.read_table(os.path.join(odd_dir, "landing_files.parquet"), columns=["file_path", "content"])
    files = {"_" + r["file_path"].replace("/", "__"): r["content"] for r in t.to_pylist()
             if r["file_path"].lower().endswith(".csv")}
    folder = run_folder(spark, "linewise-files").removeprefix("file:")
    _write(folder, files)
    assert _got(spark, folder) == _expected(files)


TRICKY = [
    "",
    "\r",
    "\n\"\"\"aa\n",
    "1,\"a\nb\nc\",2\n3,x\n",
    "1,\"open\nstill open\r\n",
    "a,\"b\"\"\nc\"d,e\r\nf,g",
    "x,24\" tv\n\"q\",\"r\ns\"\n",
]


def _check(spark, texts, split_bytes):
    # Made-up files with quotes and line breaks in odd places.
    files = {f"f{i}.csv": ("h,k\n" + t).encode() for i, t in enumerate(texts)}
    folder = run_folder(spark, "linewise-random").removeprefix("file:")
    _write(folder, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = _got(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == _expected(files)


def test_tricky_files_parse_like_whole_files(spark):
    _check(spark, TRICKY, 8)


alphabet = st.sampled_from(list('ab ,;"\r\n') + ["é", '""'])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(alphabet, max_size=30).map("".join), min_size=1, max_size=3))
def test_random_files_parse_like_whole_files(spark, texts):
    _check(spark, texts, 16)


def test_byte_ranges_of_any_size_give_every_line_once():
    for text in [*TRICKY, "\n\n", "one\n\nlonger line\nend"]:
        data = text.encode()
        want = data.removesuffix(b"\n").split(b"\n") if data else []
        for step in range(1, len(data) + 2):
            got = [line for at in range(0, len(data), step) for line in linewise._lines_from(io.BytesIO(data), at, at + step)]
            assert got == want


def test_lines_are_not_sent_to_one_task_per_file(spark):
    lines = spark.createDataFrame([("a.csv", 0, 0, 'x,"y', False, False), ("a.csv", 0, 1, 'z",1', True, False)], "SOURCE_FILE string, BLOCK long, POS long, LINE string, LAST boolean, NO_LF boolean")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = linewise.detect_delimiters(lines)
        plan = found._jdf.queryExecution().executedPlan().toString()
        # The one join that is left has a row per file on both sides.
        assert plan.count("SortMergeJoin") == 1
        assert [tuple(r) for r in found.collect()] == [("a.csv", ",")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
