"""Files stored as blocks load like whole files, wherever the blocks end."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logsift.plans import ingest
from logsift.session import run_folder
from logsift.sources import linewise
from tests import csv_model

SCHEMA = "block_id long, file_path string, content binary"

# Made-up exports: quoted line breaks, CRLF, NUL bytes, damaged characters, long fields, with and without a final LF.
FILES = {
    "a/one.csv": b'h,k\r\n1,"a\nb\r\nc"\r\n\x00\xc3\x00\xa9,\xff\n,\n',
    "a/_two.CSV": 'x;y\n"é;\n\n""q""";2\n'.encode() + b"z" * 40 + b';"last\n\nline"',
    "open.csv": b'h,k\n1,"never closed\n\n2,3\n',
    "one-line.csv": b"h,k",
    "feeds.csv": b"\n\n\n",
    "note.txt": b"a,b\n1,2\n",
}


def cut(files, size):
    """Rows of blocks of ``size`` bytes, or of 1 to 9 bytes if it is 0, with the files' blocks mixed."""
    draw, rows = random.Random(2), []
    left = {path: content for path, content in files.items()}
    number = 0
    while left:
        path = draw.choice(sorted(left))
        n = size or draw.randint(1, 9)
        rows.append((number, path, left[path][:n]))
        left[path] = left[path][n:]
        number += draw.choice([1, 3])
        if not left[path]:
            del left[path]
    draw.shuffle(rows)
    return rows


def expected(files):
    out = {}
    for path, content in files.items():
        if path.lower().endswith(".csv"):
            text, _, _ = csv_model.clean(content)
            d = csv_model.detect(text)
            out |= {(path, no): (d, d.join(t for t, _ in rec)) for no, rec in enumerate(csv_model.parse(text, d))}
    return out


@pytest.mark.parametrize("size", [0, 1, 7, 1000])
def test_blocks_may_end_anywhere(spark, size):
    blocks = spark.createDataFrame(cut(FILES, size), SCHEMA).repartition(3)
    rows = linewise.block_records(blocks, run_folder(spark, "blocks-test"), together=3).collect()
    assert {(r.SOURCE_FILE, r.RECORD_NO): (r.DELIMITER, r.BODY) for r in rows} == expected(FILES)
    assert len(rows) == len(expected(FILES))


def test_every_cut_of_one_file_gives_the_same_lines(spark):
    # One file per cut, so that all are read at once.
    content = FILES["a/_two.CSV"]
    files = [(k, (content[:k], content[k:])) for k in range(len(content) + 1)]
    rows = [(2 * k + i, f"{k}.csv", part) for k, parts in files for i, part in enumerate(parts)]
    found = Counter()
    for r in linewise.block_lines(spark.createDataFrame(rows, SCHEMA), run_folder(spark, "blocks-test"), together=1).collect():
        found[r.LINE, r.LAST, r.NO_LF] += 1
    lines = content.decode().split("\n")
    assert found == Counter({(line, k == len(lines) - 1, k == len(lines) - 1): n * len(files) for line, n in Counter(lines).items() for k in [lines.index(line)]})


def test_large_exports_load_like_whole_files(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/export_blocks.parquet").to_pylist()
    whole = {}
    for row in sorted(table, key=lambda r: r["block_id"]):
        whole[row["file_path"]] = whole.get(row["file_path"], b"") + row["content"]
    files = spark.createDataFrame([(p, c) for p, c in whole.items()], "file_path string, content binary")
    rows, rejects = ingest.split_loaded(ingest.classified_records(files, ingest.RECORD_SCHEMA), ingest.RECORD_SCHEMA)
    for _ in range(2):
        loaded = ingest.run_ingest_large_csv(spark, odd_dir)
    assert Counter(map(tuple, loaded.collect())) == Counter(map(tuple, rows.collect()))
    stored = spark.table("search_logs.large_records_rejects")
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, rejects.collect())) and stored.count() > 0
