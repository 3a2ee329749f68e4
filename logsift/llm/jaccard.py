"""Groups of documents whose word shingles overlap: an exact Jaccard self-join.

Two texts with a Jaccard similarity of at least t miss at most a share 1 - t of
their own shingles, so both hold a common shingle among their first few in any
common order. Rare shingles come first in that order and are indexed singly. Very
frequent shingles would link unrelated texts, so for these the prefix is
extended and pairs of them are indexed (token-combination prefixes). How
frequent a shingle is comes from a counting sketch over all documents.

Texts with equal shingle sets are joined beforehand. Texts that share an index
entry are first compared with one hub per entry; only where that leaves several
groups are members of different groups compared, so the texts of a large group
are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.saved import saved
from logsift.llm.spans import mix, offsets, rolling, slices, span_hashes, text_bytes, words
from logsift.session import read_table, ship_package

SKETCH = 1 << 22  # counters; fixed, whatever the corpus
_PART = 1 << 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text as sorted hashes, one text after another, and their numbers.

    Texts of fewer than ``width`` words are one shingle; those without words have none.
    """
    raw, at = text_bytes(texts)
    starts, ends, counts = words(raw, at)
    hashes = span_hashes(rolling(_LOWER[raw]), starts, ends)
    own = np.repeat(np.arange(len(texts)), counts)
    total = np.zeros(len(own), np.uint64)
    step = np.arange(len(own)) - np.repeat(offsets(counts)[:-1], counts)
    left = np.repeat(counts, counts) - step
    for k in range(width):
        total = mix(total * np.uint64(3) + np.where(left > k, np.append(hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)), np.uint64(k)))
    used = (left >= width) | (step == 0)
    own, total = own[used], total[used]
    order = np.lexsort((total, own))
    own, total = own[order], total[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (total[1:] != total[:-1])
    return total[new], np.bincount(own[new], minlength=len(texts))


def signatures(sets: np.ndarray, counts: np.ndarray, levels: np.ndarray, frequent: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index entries of each set, the set each belongs to, and how many of the set's shingles come before it.

    ``levels`` has a frequency level per sketch counter. For a pair of shingles these are the ones before its first.
    """
    own = np.repeat(np.arange(len(counts)), counts)
    level = levels[(sets >> np.uint64(42)).astype(np.int64)]
    order = np.lexsort((sets, level, own))
    sets, level = sets[order], level[order]
    missed = counts - -(-percent * counts // 100)  # shingles that a similar text may lack
    rank = np.arange(len(own)) - np.repeat(offsets(counts)[:-1], counts)
    often = level >= frequent
    single = (rank <= missed[own]) & ~often
    keys, owners = [sets[single]], [own[single]]
    before = [rank[single]]
    lacking = missed + 1 - np.bincount(own[single], minlength=len(counts))
    at = offsets(counts)
    for k in np.flatnonzero((lacking > 0) & (counts > 1)).tolist():
        first = at[k] + int((~often[at[k] : at[k + 1]]).sum())
        chosen = sets[first : first + int(lacking[k]) + 1]
        a, b = np.triu_indices(len(chosen), 1)
        keys.append(mix(chosen[a] * np.uint64(5) + chosen[b]))
        owners.append(np.full(len(a), k))
        before.append(first - at[k] + a)
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(before)


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (a, b), as id and component.

    Ids take the smallest label among their neighbours, then their label's own label, until nothing changes.
    """
    both = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        next_ = labels.join(near, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        up = labels.select(F.col("id").alias("component"), F.col("component").alias("up"))
        changed = saved(next_.join(up, "component", "left").select("id", F.coalesce(F.least("component", "up"), "component").alias("component"), "before"), "labels")
        labels = changed.drop("before")
        if changed.where("component != before").isEmpty():
            return labels


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text; other columns are ignored) by shingle similarity.

    Two texts link when ``percent`` of the union of their ``width``-word shingles
    is common, at least. Returns one row per row: doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links. A to Z count as lower
    case; words are runs of characters other than ASCII blanks. Null texts and
    those without words link with nothing. Repeated rows link with each other.
    Rows that share a doc_id are told apart. Rows without one link like others;
    a group has a null component_id only if none of its rows has a doc_id.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("uid"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _link(saved(rows, "documents"), width, percent)


def _link(rows: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``link_documents`` for written ``rows`` (uid, doc_id, text) with a different uid each."""
    ship_package(rows.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, names = np.zeros(SKETCH, np.int64), ["uid", "doc_id", "n", "set_id", "part", "counts"]
        for batch in slices(batches):
            sets, n = shingle_sets(batch.column("text"), width)
            sketch += np.bincount((sets >> np.uint64(42)).astype(np.int64), minlength=SKETCH)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(0x5BF03635)))])[offsets(n)]
            yield pa.RecordBatch.from_arrays([batch.column("uid"), batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(mix(sums[1:] - sums[:-1]).view(np.int64)), pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())], names)
        some = [k for k in range(SKETCH // _PART) if sketch[k * _PART : (k + 1) * _PART].any()]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(some), pa.int64())] * 4 + [pa.array(some, pa.int32()), pa.array([sketch[k * _PART : (k + 1) * _PART].tobytes() for k in some], pa.binary())], names)

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in parts:
            for k, counts in zip(frame["part"], frame["counts"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    seen = saved(rows.mapInArrow(measure, "uid long, doc_id long, n long, set_id long, part int, counts binary"), "shingles")
    sets = seen.where("part is null").select("uid", "doc_id", "n", "set_id")
    total = sets.count()
    counts = np.zeros(SKETCH, np.int64)
    for k, found in seen.where("part is not null").select("part", "counts").repartition(SKETCH // _PART, "part").mapInPandas(add, "part int, counts binary").toLocalIterator():
        counts[k * _PART : (k + 1) * _PART] = np.frombuffer(found, np.int64)
    levels = np.minimum(8 * np.log2(1 + counts), 254).astype(np.uint8)
    frequent = int(min(8 * np.log2(1 + max(100, total // 50) + counts.mean()), 255))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, n = shingle_sets(batch.column("text"), width)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5BF03635)))])[offsets(n)]
            keys, owners, before = signatures(found, n, levels, frequent, percent)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(mix(sums[1:] - sums[:-1]).view(np.int64)[owners]), pa.array(before)], ["entry", "set_id", "before"])

    # Index entries of more than one set, with one document and the size of each set.
    # Dealt out by entry, they are shuffled once; equal sets are merged before they are compared.
    entries = rows.mapInArrow(index, "entry long, set_id long, before long").repartition("entry").distinct()
    same = Window.partitionBy("entry")
    shared = entries.select("*", F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high")).where("low != high")
    groups = sets.where("n > 0").groupBy("set_id").agg(F.min("uid").alias("doc"), F.min("doc_id").alias("smallest"), F.first("n").alias("n"))
    members = saved(shared.join(groups, "set_id").select("entry", "doc", "n", "before"), "members")
    wanted = members.select(F.col("doc").alias("uid")).distinct()
    texts = saved(rows.join(wanted, "uid").select("uid", "text"), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            both = [shingle_sets(batch.column(c), width) for c in ("text_a", "text_b")]
            (a, na), (b, nb) = both
            at, to = offsets(na), offsets(nb)
            common = np.array([len(np.intersect1d(a[at[k] : at[k + 1]], b[to[k] : to[k + 1]], assume_unique=True)) for k in range(len(na))], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * (na + nb - common)))

    # What comes before the first common entry is not common: the most that two texts
    # can share, against the least that their union can hold.
    possible = f"100 * least(na - before_a, nb - before_b) >= {percent} * greatest(na + before_b, nb + before_a)"

    def similar(pairs: DataFrame) -> DataFrame:
        sides = [texts.select(F.col("uid").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
        return saved(pairs.select("a", "b").distinct().join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "similar")

    # The hub of an entry is the text with the fewest shingles before it.
    side = lambda rows, s: rows.select("entry", F.col("doc").alias(s), F.col("n").alias(f"n{s}"), F.col("before").alias(f"before_{s}"), *([F.col("c").alias(f"c{s}")] if "c" in rows.columns else []))
    hubs = members.groupBy("entry").agg(F.min(F.struct("before", "doc", "n")).alias("hub")).select("entry", "hub.*")
    first = similar(side(hubs, "a").join(side(members, "b"), "entry").where(f"a != b and {possible}"))
    joined = components(first)
    placed = members.join(joined, members["doc"] == joined["id"], "left").select("entry", "doc", "n", "before", F.coalesce("component", "doc").alias("c"))
    split = placed.groupBy("entry").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low != high").select("entry")
    open_ = saved(placed.join(split, "entry"), "open")
    second = similar(side(open_, "a").join(side(open_, "b"), "entry").where(f"ca < cb and {possible}"))
    final = components(first.unionByName(second))
    of_set = groups.join(final, groups["doc"] == final["id"], "left").select("set_id", "smallest", F.coalesce("component", "doc").alias("component"))
    named = of_set.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return sets.join(of_set.join(named, "component").select("set_id", "component_id"), "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, **similarity) -> DataFrame:
    """One row of ``docs`` per group of linked documents, with all its columns.

    It is the one with the smallest doc_id; rows without a doc_id come last.
    Repeated rows count as linked documents, so one of them stays.
    """
    # Rows are told apart by a number of their own, as doc_ids may repeat or be missing; written, it stays the same.
    rows = saved(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.monotonically_increasing_id().alias("uid")), "documents")
    groups = _link(rows.select("uid", F.col("uid").alias("doc_id"), F.col("document.text").cast("string").alias("text")), **similarity).select(F.col("doc_id").alias("uid"), "component_id")
    doc_id = F.col("document.doc_id").cast("long")
    first = F.min(F.struct(F.col("missing"), F.col("doc_id"), F.col("uid"))).alias("first")
    kept = rows.select("uid", doc_id.alias("doc_id"), doc_id.isNull().alias("missing")).join(groups, "uid").groupBy("component_id").agg(first).select("first.uid")
    return rows.join(kept, "uid", "left_semi").select("document.*")


def run_link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents grouped by a similarity of 0.9 over 3-word shingles."""
    return link_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)
