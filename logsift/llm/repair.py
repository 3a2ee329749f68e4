"""Token ids on disk, compressed by a Re-Pair grammar per shard.

The file format is Parquet with one row per shard of consecutive documents:

* ``part``, ``start_in_part``, ``n_ids``: where the shard stands in the corpus, and its size;
* ``doc_ids``, ``known_ids``, ``lengths``: the documents (and whether each has an id) and their numbers of ids;
* ``rules``: the grammar, two symbols per nonterminal; nonterminal ``k`` is
  written as ``FIRST + k`` and stands for the pair ``rules[2k], rules[2k + 1]``;
* ``expanded``: how many ids each nonterminal stands for, which lets a reader
  find any id without expanding what is before it;
* ``symbols``: the shard's ids after all replacements.

All arrays are little-endian; ids are unsigned 32-bit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.spans import offsets, slices
from logsift.llm.tokens import WordEncoder, default_tokenizer
from logsift.session import read_table, run_folder, ship_package

FIRST = 1 << 24  # the first nonterminal; token ids are below
SHARD_IDS = 1 << 20
SHARDS = "part int, start_in_part long, n_ids long, doc_ids binary, known_ids binary, lengths binary, rules binary, expanded binary, symbols binary"


def compress(ids: np.ndarray, passes: int = 4, pairs: int = 2000, least: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rules, their expansion lengths and the remaining symbols of ``ids``.

    Each pass replaces the most frequent pairs found at least ``least`` times.
    Pairs of one pass have no symbol that starts one and ends another, so
    their occurrences never overlap and all are replaced at once.
    """
    symbols, rules, lengths = ids.astype(np.uint32), [], []
    for _ in range(passes):
        if len(symbols) < 2:
            break
        keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        ordered = np.sort(keys)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(first, len(ordered)))
        often = np.flatnonzero(counts >= least)
        often = often[np.argsort(-counts[often], kind="stable")[:pairs]]
        lefts, rights, chosen = set(), set(), []
        for key in ordered[first[often]].tolist():
            a, b = key >> 32, key & 0xFFFFFFFF
            if a != b and a not in rights and b not in lefts:
                lefts.add(a)
                rights.add(b)
                chosen.append(key)
        if not chosen:
            break
        known = np.array(chosen, np.uint64)
        order = np.argsort(known)
        place = np.minimum(np.searchsorted(known[order], keys), len(known) - 1)
        hit = np.flatnonzero(known[order][place] == keys)
        symbols[hit] = FIRST + len(rules) + order[place[hit]]
        symbols = np.delete(symbols, hit + 1)
        size = lambda s: lengths[s - FIRST] if s >= FIRST else 1
        fresh = [size(k >> 32) + size(k & 0xFFFFFFFF) for k in chosen]
        rules += [(k >> 32, k & 0xFFFFFFFF) for k in chosen]
        lengths += fresh
    return np.array(rules, np.uint32).reshape(-1, 2), np.array(lengths, np.uint32), symbols


def expand(rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (big := symbols >= FIRST).any():
        at = offsets(1 + big)[:-1]
        out = np.empty(len(symbols) + int(big.sum()), np.uint32)
        out[at] = np.where(big, rules[np.where(big, symbols - FIRST, 0), 0], symbols) if len(rules) else symbols
        out[at[big] + 1] = rules[symbols[big] - FIRST, 1]
        symbols = out
    return symbols


def read_ids(shard: dict, start: int, length: int) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of one shard row, expanding only the symbols that hold them."""
    rules, expanded, symbols = (np.frombuffer(shard[k], "<u4") for k in ("rules", "expanded", "symbols"))
    big = symbols >= FIRST
    sizes = np.ones(len(symbols), np.int64)
    sizes[big] = expanded[symbols[big] - FIRST]
    at = offsets(sizes)
    a, b = np.searchsorted(at, start, "right") - 1, np.searchsorted(at, start + length, "left")
    return expand(rules.reshape(-1, 2), symbols[a:b])[start - at[a] :][:length]


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of all ``docs`` (doc_id, text), each followed by ``end_id``, in ascending doc_id order.

    A null text counts as empty. Rows without a doc_id come first; rows with
    equal doc_ids are ordered by a hash of their text.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = WordEncoder.shared(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            rules, expanded, symbols = compress(np.concatenate(ids))
            known = np.array([d is not None for d in doc_ids])
            columns = [np.array([d or 0 for d in doc_ids], "<i8"), known, np.array(lengths, "<i8"), rules, expanded, symbols]
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([held], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in columns)], [x.split()[0] for x in SHARDS.split(", ")])

        for batch in slices(batches):
            found, counts = encoder.encode(batch.column("text"))
            ends = np.insert(found, np.cumsum(counts), end_id)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths += (counts + 1).tolist()
            ids.append(ends)
            held += len(ends)
            if held >= shard_ids:
                yield shard()
                before += held
                doc_ids, lengths, ids, held = [], [], [], 0
        if held:
            yield shard()

    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text").asc()]
    ordered = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    ordered.mapInArrow(shards, SHARDS).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(np.frombuffer(row["rules"], "<u4").reshape(-1, 2), np.frombuffer(row["symbols"], "<u4"))
                lengths = np.frombuffer(row["lengths"], "<i8")
                at = offsets(lengths)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                doc_ids = pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=~np.frombuffer(row["known_ids"], bool))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(lengths), row["part"], np.int32)), doc_ids, pa.array(at[:-1] + row["start_in_part"]), pa.array(lengths), pa.array(crcs, pa.int64())], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    ship_package(spark)
    rows = spark.read.schema(SHARDS).parquet(path).mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row per partition that was written, whatever the number of documents.
    totals = spark.read.schema(SHARDS).parquet(path).groupBy("part").agg(F.max(F.col("start_in_part") + F.col("n_ids")).alias("ids"))
    before = totals.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def run_token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and return what the files hold."""
    path = f"{run_folder(spark, 'token_ids')}/shards"
    write_token_ids(read_table(spark, tables_dir, "documents"), path, default_tokenizer("word_bpe_49k.json"))
    return read_token_ids(spark, path)
