"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are sorted by the difference-cover method, spread over the cluster:

1. Every window of ``length`` bytes has an anchor, the short string in it with
   the smallest hash. Equal windows have equal anchors, so neighbouring windows
   with one anchor form a segment. Segments are known by the hash of their bytes:
   those that occur more than once repeat each other as a whole, and no text is
   moved for them. Of the others, those whose anchor occurs once hold no repeats.
2. One copy of each different segment that shares its anchor with others is dealt
   out by anchor. A task sorts their suffixes: it names the triples at two of three
   places in sorted order, recurses on the names until they tell strings of
   ``length`` bytes apart, and merges the remaining suffixes in.
3. Neighbours in that order with equal first ``length`` bytes are repeats.

An anchor that very many different segments share, such as one in a frequent line, is
not given to one task. Its windows are taken in bundles of neighbours instead, which are
treated like segments: equal ones repeat each other, and only where different ones share
the bytes that all their windows have in common are single windows compared, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from logsift.llm.saved import saved
from logsift.llm.spans import offsets, ragged, rolling, slices, span_hashes, text_bytes
from logsift.session import read_table, ship_package

GRAM = 64  # bytes in an anchor
BATCH = 1 << 19  # bytes of segments sorted at once
HOT = 2_000  # different segments of one anchor that a task may get; more are counted in bundles of windows
BUNDLE = 8  # neighbouring windows of such an anchor that are counted together


def suffix_ranks(s: np.ndarray, depth: int) -> np.ndarray:
    """For each place of ``s``, how many suffixes are smaller, judged by 3 ** (depth + 1) symbols at least.

    ``s`` may have up to 2 ** 21 places.

    >>> suffix_ranks(np.frombuffer(b"banana", np.uint8), 3).tolist()
    [3, 2, 5, 1, 4, 0]
    """
    n = len(s)
    s = np.concatenate([s.astype(np.int64) + 1, np.zeros(3, np.int64)])
    ones, twos, rest = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3), np.arange(0, n, 3)
    sampled = np.concatenate([ones, twos])
    triples = (s[sampled] << 42) | (s[sampled + 1] << 21) | s[np.minimum(sampled + 2, n + 2)]
    names = np.unique(triples, return_inverse=True)[1]
    if depth and len(names) and names.max() + 1 < len(names):
        names = suffix_ranks(names, depth - 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = names + 1
    rank[n:] = 0
    # Suffixes between the sampled ones, by their first symbol and the sampled suffix after it.
    by_one = lambda at: s[at] << 32 | rank[at + 1]
    by_two = lambda at: np.stack([s[at] << 21 | s[at + 1], rank[at + 2]])
    pack = lambda pair: pair[0] * (n + 5) + pair[1]
    ones, twos = ones[ones < n], twos[twos < n]
    zero1, zero2, key1, key2 = np.sort(by_one(rest)), np.sort(pack(by_two(rest))), np.sort(by_one(ones)), np.sort(pack(by_two(twos)))
    out = np.zeros(n, np.int64)
    out[rest] = np.searchsorted(zero1, by_one(rest)) + np.searchsorted(key1, by_one(rest)) + np.searchsorted(key2, pack(by_two(rest)))
    both = np.sort(rank[np.concatenate([ones, twos])])
    out[ones] = np.searchsorted(both, rank[ones]) + np.searchsorted(zero1, by_one(ones))
    out[twos] = np.searchsorted(both, rank[twos]) + np.searchsorted(zero2, pack(by_two(twos)))
    return out


def segments(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Each segment of the texts in ``data``: hashes of its anchor and of all its bytes, first window, number of windows, place of the anchor."""
    size = len(data) - length + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    places = np.arange(len(data) - GRAM + 1)
    sums = rolling(data)
    grams = span_hashes(sums, places, places + GRAM)
    low = grams & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64)
    span, wide = 1, length - GRAM + 1
    while 2 * span <= wide:  # smallest of 2, 4, 8 ... neighbours
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    least = (np.minimum(low[: size], low[wide - span : wide - span + size]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = text[:size] == text[length - 1 :]
    change = np.ones(size, bool)
    change[1:] = (least[1:] != least[:-1]) | (text[1:size] != text[: size - 1]) | ~inside[:-1]
    first = np.flatnonzero(change & inside)
    stop = np.append(np.flatnonzero(change | ~inside), size)
    n = stop[np.searchsorted(stop, first, "right")] - first
    return grams[least[first]], span_hashes(sums, first, first + n - 1 + length), first, n, least[first]


def bundles(text: bytes, start: int, n: int, place: int, length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Windows ``start`` to ``start + n`` of ``text`` in bundles: hash of the bytes they share, first window, hashes of the windows.

    Bundles are laid out from the anchor at ``place``, so equal windows lie in bundles with equal shared bytes.
    """
    base = max(0, place + GRAM - length)
    sums = rolling(np.frombuffer(text[base : place + length], np.uint8))
    of = lambda a, b: span_hashes(sums, np.atleast_1d(a) - base, np.atleast_1d(b) - base).view(np.int64).tolist()
    for back in range((place - start - n + 1) // BUNDLE, (place - start) // BUNDLE + 1):
        high = place - back * BUNDLE
        first, last = max(start, high - BUNDLE + 1), min(start + n - 1, high)
        windows = np.arange(first, last + 1)
        yield of(high, high - BUNDLE + 1 + length)[0] + back & 0x7FFFFFFFFFFFFFFF, first, of(windows, windows + length)


def repeated_windows(texts: list[bytes], anchors: np.ndarray, length: int) -> list[np.ndarray]:
    """For each segment, which of its windows also stand elsewhere among ``texts``."""
    lengths = np.array([len(t) for t in texts], np.int64)
    data, at = np.frombuffer(b"".join(texts), np.uint8), offsets(lengths)
    hashes = rolling(data)
    whole = span_hashes(hashes, at[:-1], at[1:]) ^ anchors
    _, first, copy, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    # Equal segments repeat each other; one of each is sorted with the others.
    kept = lengths[first]
    joined = np.zeros(int(kept.sum()) + len(first), np.int64)  # a zero ends each segment
    starts = offsets(kept + 1)[:-1]
    joined[ragged(starts, kept)] = data[ragged(at[first], kept)].astype(np.int64) + 1
    windows = ragged(starts, kept - length + 1)
    source = ragged(at[first], kept - length + 1)
    ranks = suffix_ranks(joined, next(d for d in range(1, 40) if 3 ** (d + 1) >= length))
    order = np.argsort(ranks[windows], kind="stable")
    prefix = span_hashes(hashes, source, source + length)[order]
    same = prefix[1:] == prefix[:-1]
    found = np.zeros(len(windows), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    parts = np.split(found, offsets(kept - length + 1)[1:-1])
    return [np.ones(len(parts[c]), bool) if count[c] > 1 else parts[c] for c in copy.tolist()]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2] - edge[::2]


def find_repeats(rows: DataFrame, length: int, hot: int = HOT) -> DataFrame:
    """Runs of windows of ``rows`` (key, a number of each row's own, and text) that also start elsewhere: key, start, n."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = text_bytes(batch.column("text"))
            anchor, same, first, n, place = segments(data, at, length)
            text = np.searchsorted(at, first, "right") - 1
            numbers = [pa.array(x, pa.int32()) for x in (first - at[text], n, place - at[text])]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), *(pa.array(x.view(np.int64)) for x in (anchor, same)), *numbers], ["key", "anchor", "same", "start", "n", "place"])

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out: list[tuple] = []
            for key, text, parts in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "parts"))):
                text = text.encode()
                for p in parts:
                    if p["hot"]:
                        out += [(key, p["anchor"], p["once"], first, None, shared, windows) for shared, first, windows in bundles(text, p["start"], p["n"], p["place"], length)]
                    else:
                        out.append((key, p["anchor"], p["once"], p["start"], text[p["start"] : p["start"] + p["n"] - 1 + length], None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)] if out else [pa.array([], t) for t in kinds], ["key", "anchor", "once", "start", "body", "shared", "windows"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def judged() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            found = [runs(f) for f in repeated_windows(table["body"].to_pylist(), table["anchor"].to_numpy().view(np.uint64), length)]
            many = np.array([len(a) for a, _ in found]) * table["once"].to_numpy()
            found = [f for f, m in zip(found, many.tolist()) if m] or [(np.zeros(0, np.int64),) * 2]
            begin = np.repeat(table["start"].to_numpy(), many) + np.concatenate([a for a, _ in found])
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(table["key"].to_numpy(), many)), pa.array(begin, pa.int32()), pa.array(np.concatenate([n for _, n in found]), pa.int32())], ["key", "start", "n"])

        size = 0
        for batch in slices(batches, "body", BATCH):
            # Segments of one anchor stay together: cut where the anchor changes.
            anchor = batch.column("anchor").to_numpy()
            if size >= BATCH:
                edge = np.flatnonzero(anchor != held[-1].column("anchor")[-1].as_py())
                if len(edge):
                    held.append(batch.slice(0, edge[0]))
                    yield judged()
                    held, size, batch = [], 0, batch.slice(edge[0])
            held.append(batch)
            size += batch.column("body").nbytes
        if size:
            yield judged()

    kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int64()))
    all_parts = rows.where(F.octet_length("text") >= length).mapInArrow(cut, "key long, anchor long, same long, start int, n int, place int")
    place = [F.first(c).alias(c) for c in ("key", "start", "n", "place")]
    groups = saved(all_parts.groupBy("anchor", "same").agg(F.count(F.lit(1)).alias("times"), *place), "repeats")
    whole = all_parts.join(groups.where("times > 1").select("anchor", "same"), ["anchor", "same"]).select("key", "start", "n")

    # One copy of each segment that others resemble.
    different = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("segments")).where("segments > 1")
    part = F.struct("anchor", "start", "n", "place", (F.col("times") == 1).alias("once"), (F.col("segments") > hot).alias("hot"))
    wanted = groups.join(different, "anchor").groupBy("key").agg(F.collect_list(part).alias("parts"))
    cut_out = saved(rows.join(wanted, "key").select("key", "text", "parts").mapInArrow(bodies, "key long, anchor long, once boolean, start int, body binary, shared long, windows array<long>"), "repeats")
    sorted_out = cut_out.where("body is not null").repartition("anchor").sortWithinPartitions("anchor").select("key", "anchor", "once", "start", "body").mapInArrow(compare, "key long, start int, n int")

    # The same for bundles of windows: equal ones as a whole, then the windows of one copy of each.
    bundled = cut_out.where("body is null").withColumn("same", F.xxhash64("windows"))
    bundle = ["anchor", "shared", "same"]
    copies = saved(bundled.groupBy(*bundle).agg(F.count(F.lit(1)).alias("times"), *(F.first(c).alias(c) for c in ("key", "start", "once", "windows"))), "repeats")
    equal = bundled.where("once").join(copies.where("times > 1").select(*bundle), bundle).select("key", "start", F.size("windows").alias("n"))
    alike = copies.groupBy("anchor", "shared").agg(F.count(F.lit(1)).alias("bundles")).where("bundles > 1").select("anchor", "shared")
    single = copies.join(alike, ["anchor", "shared"]).select("key", "shared", (F.col("once") & (F.col("times") == 1)).alias("once"), "start", F.posexplode("windows").alias("at", "window"))
    counted = single.groupBy("shared", "window").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("shared", "window")
    by_hash = single.where("once").join(counted, ["shared", "window"]).select("key", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("n"))
    return whole.unionByName(sorted_out).unionByName(equal).unionByName(by_hash)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Takes doc_id and text, and keeps all columns; adds kept (the remaining
    bytes), n_bytes, n_removed and n_spans (runs removed), which replace columns
    of these names. Matches never cross rows; overlaps and strings within one
    row count, and all is judged on the input. Null texts count as empty and
    lose nothing. Repeated rows repeat each other.
    """
    others = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others if c != "text")).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("key"))
    rows = saved(rows, "repeats")
    ship_package(docs.sparkSession)
    found = find_repeats(rows.select("key", "text"), length).groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, parts in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                text, kept, at, gone, spans = text.encode(), [], 0, 0, 0
                for start, end in sorted((p["start"], p["start"] + p["n"] - 1 + length) for p in parts or ()):
                    if start > at or not spans:
                        kept.append(text[at:start])
                        spans += 1
                        gone -= start
                        gone += end
                    elif end > at:
                        gone += end - at
                    at = max(at, end)
                kept.append(text[at:])
                out.append((b"".join(kept), len(text), gone, spans))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *(pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64())))], ["row", "text", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = StructType([rows.schema["row"], rows.schema["text"]]).add("kept", BinaryType())
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    return rows.join(found, "key", "left").select("row", "text", "runs").mapInArrow(remove, schema).select("row.*", "text", "kept", "n_bytes", "n_removed", "n_spans")


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat."""
    left = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with the remaining text in place of each text; documents of which nothing is left go.

    Characters that a removed string cuts in two go with it, and a null text becomes an empty one. A column n_chars, if there is one, follows the new text.
    """
    cut, others = "�", [c for c in docs.columns if c != "text"]
    left = remove_repeats(docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("doc"), "text"), length)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit(cut), F.lit("")))
    left = left.select("doc", "n_removed", text.alias("text")).where("n_removed = 0 or length(text) > 0")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in others else None}
    return left.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
