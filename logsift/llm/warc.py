"""Web archives (WARC): pages written as crawlers do, then made fit for random access.

A crawler often writes an archive as one gzip stream, which can only be read from
its start. Here each task writes such files of bounded size, and for every record
notes the digest of its payload. Records whose payload an earlier page already has
are found from these notes. Then each file is inflated once, from start to end, and
every record becomes a gzip member of its own: a response with its payload, or a
revisit that names the response it equals. A sidecar file lists where each member
lies, so that any record can be read by itself.

Files get names of their own in every attempt of a task, and only those that the
written tables name count, so a lost executor leaves no half archive behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.counted import join_counted
from logsift.llm.saved import saved
from logsift.llm.spans import slices
from logsift.session import read_table, run_folder, ship_package
from logsift.sources.landing import open_uri

ARCHIVE_BYTES = 64 << 20  # an archive is closed when its records reach this size
SAME_PAYLOAD = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
NOTES = "archive string, record_id string, page_id long, payload_digest string"


def digest(payload: bytes) -> str:
    """SHA-1 of a payload in base32, as archives state it.

    >>> digest(b"")
    '3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ'
    """
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compose(fields: dict[str, str], block: bytes) -> bytes:
    """One record: its header fields and its block."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record of an inflated archive as header fields and block, or None at its end."""
    line = stream.readline()
    while line == b"\r\n":
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:20]!r}")
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.strip()] = value.strip()
    size = int(fields.pop("Content-Length"))
    block = stream.read(size)
    if len(block) < size:
        raise ValueError("the archive ends inside a record")
    return fields, block


def page_record(record_id: str, url: str | None, payload: bytes, date: str) -> bytes:
    """A response record with ``payload`` as the page's HTML."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    return compose(fields, f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload)


def revisit(fields: dict[str, str], block: bytes, refers_to: str) -> tuple[dict[str, str], bytes]:
    """The record without its payload, referring to one that has the same."""
    changed = fields | {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    return changed, block[: block.index(b"\r\n\r\n") + 4]


def normalise_stream(source: BinaryIO, target: BinaryIO, revisits: dict[str, str]) -> list[tuple[str, int, int]]:
    """Copy an archive's records from ``source``, each as a gzip member of its own; returns (record id, offset, length) for each.

    ``source`` may be one gzip stream or have several members. ``revisits`` gives the
    record ids whose payload is left out, and the record each refers to.
    """
    entries, at = [], 0
    with io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20) as records:
        while record := read_record(records):
            record_id = record[0]["WARC-Record-ID"].strip("<>")
            if record_id in revisits:
                record = revisit(*record, revisits[record_id])
            packer = zlib.compressobj(wbits=31)
            member = packer.compress(compose(*record)) + packer.flush()
            target.write(member)
            entries.append((record_id, at, len(member)))
            at += len(member)
    return entries


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each; returns a note per record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, name, sink, packer = [], 0, "", None, None

        def close() -> pa.RecordBatch:
            sink.write(packer.flush())
            sink.close()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), (pa.string(), pa.string(), pa.int64(), pa.string()))], [x.split()[0] for x in NOTES.split(", ")])

        for batch in slices(batches, "html"):
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html"))):
                if sink is None:
                    name = uuid.uuid4().hex
                    fs, path = open_uri(f"{folder}/{name}.warc.gz")
                    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    sink, packer = fs.open_output_stream(path, compression=None), zlib.compressobj(1, wbits=31)
                record_id = f"urn:page:{'' if page_id is None else page_id}:{name}:{len(held)}"
                payload = (html or "").encode()
                record = page_record(record_id, url, payload, date)
                sink.write(packer.compress(record))
                held.append((f"{folder}/{name}.warc.gz", record_id, page_id, digest(payload)))
                size += len(record)
                if size >= archive_bytes:
                    yield close()
                    held, size, sink = [], 0, None
        if held:
            yield close()

    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return saved(rows.mapInArrow(write, NOTES), "warc")


def find_revisits(notes: DataFrame) -> DataFrame:
    """Records whose payload another one has too, with the id of the record they repeat: archive, record_id, refers_to.

    Of equal payloads the one with the smallest page_id stays; pages without an id come last, and record ids decide ties.
    """
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "record_id")
    groups = saved(notes.groupBy("payload_digest").agg(F.min(order)["record_id"].alias("refers_to"), F.count(F.lit(1)).alias("times")).where("times > 1"), "warc")
    return join_counted(notes, groups, ["payload_digest"], "times", notes.count()).where("record_id != refers_to").select("archive", "record_id", "refers_to")


def normalise_archives(archives: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Rewrite each of ``archives`` (archive) with one gzip member per record and a sidecar index; returns the new archives.

    The index ``<archive>.idx`` has a line per record: offset, length and record id.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                new = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                (source_fs, source), (fs, path) = open_uri(row["archive"]), open_uri(new)
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                changes = {r["record_id"]: r["refers_to"] for r in row["revisits"] or ()}
                with source_fs.open_input_stream(source, compression=None) as stream, fs.open_output_stream(path, compression=None) as target:
                    entries = normalise_stream(stream, target, changes)
                with fs.open_output_stream(f"{path}.idx", compression=None) as index:
                    index.write("".join(f"{at} {length} {record_id}\n" for record_id, at, length in entries).encode())
                yield pa.RecordBatch.from_arrays([pa.array([new])], ["archive"])

    ship_package(archives.sparkSession)
    # An archive has a bounded number of records, and so has the list of its revisits.
    per_archive = revisits.groupBy("archive").agg(F.collect_list(F.struct("record_id", "refers_to")).alias("revisits"))
    jobs = saved(archives.join(per_archive, "archive", "left"), "warc")
    return saved(jobs.repartition(max(1, jobs.count())).mapInArrow(rewrite, "archive string"), "warc")


def read_member(file, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """The record that lies at ``offset`` of an open normalised archive."""
    file.seek(offset)
    return read_record(io.BytesIO(zlib.decompress(file.read(length), 31)))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are those of the full payload, for revisits too. A response whose payload does not match its digest is an error.
    """

    def page(record_id: str) -> int | None:
        number = record_id.strip("<>").split(":")[2]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                fs, path = open_uri(archive)
                rows = []
                with fs.open_input_stream(f"{path}.idx", compression=None) as index, fs.open_input_file(path) as file:
                    for line in index.read().splitlines():
                        at, length, _ = line.split(b" ")
                        fields, block = read_member(file, int(at), int(length))
                        head, _, payload = block.partition(b"\r\n\r\n")
                        stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and digest(payload) != stated:
                            raise ValueError(f"{fields['WARC-Record-ID']} in {archive} is damaged")
                        rows.append((page(fields["WARC-Record-ID"]), int(head.rpartition(b":")[2]), stated, fields["WARC-Type"], page(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None))
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))], names)

    ship_package(archives.sparkSession)
    return archives.repartition(max(1, archives.count())).mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str, date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Store ``pages`` (page_id, url, html; other columns are ignored) as normalised archives below ``folder``; returns their paths.

    Every row becomes a record, repeated rows too. A null html is an empty payload,
    a null url is left out of the record, and a page without an id keeps none.
    ``date`` is the time of the crawl, now if not given. No pages give no archives.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    notes = write_archives(pages, f"{folder}/crawled", date, archive_bytes)
    return normalise_archives(notes.select("archive").distinct(), find_revisits(notes), f"{folder}/normalised")


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold."""
    return read_archives(archive_pages(read_table(spark, tables_dir, "pages"), run_folder(spark, "warc")))
