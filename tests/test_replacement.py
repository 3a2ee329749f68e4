"""What is loaded or computed again takes the place of all that stood there before."""

import os
from datetime import datetime

from logsift.plans import ingest
from logsift.plans.ingest_incremental import ingest_new_files
from logsift.plans.report import search_report
from logsift.session import read_table, run_folder
from logsift.sources import linewise
from logsift.streaming.ingest import read_loaded, read_quarantine

HEADER = ",".join(n for n, _ in ingest.RECORD_SCHEMA)
PATH = "landing/records/2026-01/a.csv"


def _files(spark, *versions):
    # Made-up search rows: each version is a day and its counts of searches.
    line = "2026-01-01,Spain,mobile-ios,HOME,en_GB,shoes,{},1"
    rows = [(path, datetime(2026, 1, day), "\n".join([HEADER, *(line.format(c) for c in counts)]).encode()) for path, day, counts in versions]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, content binary")


def test_a_file_that_lands_again_replaces_rows_and_rejects(spark):
    state = run_folder(spark, "replacement-test")

    def load(*versions):
        ingest_new_files(_files(spark, *versions), state)
        return [int(r.SEARCHS) for r in read_loaded(spark, f"{state}/records").orderBy("RECORD_NO").collect()], read_quarantine(spark, f"{state}/rejects").count()

    assert load((PATH, 1, [5, "many"])) == ([5], 1)
    assert load((PATH, 2, [5, 6])) == ([5, 6], 0)
    assert load((PATH, 3, ["none"])) == ([], 1)
    assert load((PATH, 5, [8]), (PATH, 4, [7, 7])) == ([8], 0)


def test_given_types_need_no_look_at_the_values(spark, monkeypatch):
    monkeypatch.setattr(ingest, "infer_column_types", None)
    files = _files(spark, (PATH, 1, [1]))
    assert ingest.infer_schema(files, overrides=dict(ingest.RECORD_SCHEMA)) == list(ingest.RECORD_SCHEMA)


def test_only_csv_files_are_read_with_their_byte_order_mark(spark, tmp_path):
    for name, data in {"_a.csv": b"\xef\xbb\xbfx,y\n1,2", "b.CSV": b"z\n", "c.txt": b"no\n", "d.csv": b""}.items():
        (tmp_path / name).write_bytes(data)
    rows = linewise.read_lines(spark, str(tmp_path)).collect()
    assert sorted((os.path.basename(r.SOURCE_FILE), r.POS, r.LINE) for r in rows) == [("_a.csv", 0, "﻿x,y"), ("_a.csv", 1, "1,2"), ("b.CSV", 0, "z")]
