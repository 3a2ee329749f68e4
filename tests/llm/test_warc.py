"""Archives give back every page, whole or as a reference to an equal one."""

import base64
import gzip
import hashlib
import io

import pytest

from logsift.llm import warc
from logsift.session import run_folder
from logsift.sources.landing import open_uri

SCHEMA = "page_id long, url string, html string, archive string, times long"


@pytest.fixture(scope="module")
def pages():
    """Invented pages: equal ones, empty ones, one with archive syntax in it, and odd urls."""
    texts = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "é😀" * 40_000, "<p>one</p>", "\x00\r\n", "last"]
    rows = [(9 - k, f"http://a.example/{k} x\r\ny", t, "a", 3) for k, t in enumerate(texts)]
    return [*rows, (50, None, "<p>two</p>", None, None), (None, "", "<p>two</p>", None, None), (None, "", "no id", None, None), (None, "", "no id", None, None)]


def expected(pages):
    first = {}
    for i, _, html, *_ in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(html or "", i)
    out = []
    for i, _, html, *_ in pages:
        payload = (html or "").encode()
        found = first[html or ""] == i
        out.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if found else "revisit", None if found else first[html or ""]))
    return out


@pytest.mark.parametrize("size", [1, 1000, warc.ARCHIVE_BYTES])
def test_archives_hold_every_page(spark, pages, size):
    df = spark.createDataFrame(pages, SCHEMA).repartition(2)
    stored = warc.archive_pages(df, run_folder(spark, "warc-test"), archive_bytes=size)
    rows = [tuple(r) for r in warc.read_archives(stored).collect()]
    key = lambda r: tuple((v is None, v or 0) if not isinstance(v, str) else v for v in r)
    # Of two equal pages without an id, one is the response and the other refers to a page without an id.
    want = expected(pages)
    want[-1] = (*want[-1][:3], "revisit", None)
    assert sorted(rows, key=key) == sorted(want, key=key)


def test_each_member_can_be_read_by_itself(spark, pages):
    stored = warc.archive_pages(spark.createDataFrame(pages, SCHEMA).coalesce(1), run_folder(spark, "warc-test"))
    fs, path = open_uri(stored.first()["archive"])
    data = fs.open_input_file(path).read()
    index = [line.split(b" ") for line in fs.open_input_file(f"{path}.idx").read().splitlines()]
    assert len(index) == len(pages) and sum(int(n) for _, n, _ in index) == len(data)
    for at, n, name in reversed(index):
        record = gzip.decompress(data[int(at) : int(at) + int(n)])
        assert record.startswith(b"WARC/1.1\r\n") and b"WARC-Record-ID: <" + name in record


def test_streams_with_one_or_many_members_become_the_same():
    records = [warc.page_record(f"urn:page:{k}:x:{k}", "http://a.example/", b"x" * k, "2026-01-01T00:00:00Z") for k in range(5)]
    results = []
    for data in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        target = io.BytesIO()
        entries = warc.normalise_stream(io.BytesIO(data), target, {"urn:page:3:x:3": "urn:page:1:x:1"})
        results.append((entries, target.getvalue()))
        parts = [gzip.decompress(target.getvalue()[at : at + n]) for _, at, n in entries]
        assert parts[:3] == records[:3] and parts[4] == records[4] and b"WARC-Type: revisit" in parts[3]
    assert results[0] == results[1]
    with pytest.raises(ValueError):
        warc.normalise_stream(io.BytesIO(gzip.compress(records[2][:-8])), io.BytesIO(), {})


def test_no_pages_give_no_archives(spark):
    stored = warc.archive_pages(spark.createDataFrame([], SCHEMA), run_folder(spark, "warc-test"))
    assert stored.count() == 0 and warc.read_archives(stored).count() == 0
