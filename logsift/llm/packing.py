"""Best-fit packing of tokenized documents into training sequences of fixed capacity.

Sum-of-squares rule: each document goes where the squared numbers of open
sequences per remaining gap add up to the least afterwards, which keeps many
different gaps open for what comes next. Long pieces are placed first.

Pieces are dealt at random into groups of bounded size; each group is packed by
one task, so the number of tasks grows with the corpus and a group's only loss
is its few unfilled sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.saved import saved
from logsift.llm.spans import offsets, slices
from logsift.llm.tokens import WordEncoder, default_tokenizer
from logsift.session import read_table, ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces that one task packs.
GROUP_PIECES = 60_000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length. Every length is 1 to ``capacity``.

    >>> bins, at = sum_of_squares(np.array([3, 5, 2]), 5)
    >>> bins.tolist(), at.tolist()
    ([1, 0, 1], [0, 0, 3])
    """
    number, at = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_gap = np.zeros(capacity + 1, np.int64)  # open bins per gap; gap 0 is never counted
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        change = by_gap[: capacity - size + 1] - by_gap[size:]  # half the change of the sum, for gaps from size on
        change[by_gap[size:] == 0] = np.iinfo(np.int64).max
        change[0] -= by_gap[size] > 0  # a gap that is filled is no longer counted
        gap = size + int(change.argmin())
        if by_gap[gap]:  # a new sequence is opened only where no open one has room
            chosen = bins[gap].pop()
            by_gap[gap] -= 1
        else:
            gap, chosen = capacity, made
            made += 1
        number[i], at[i] = chosen, capacity - gap
        if gap > size:
            by_gap[gap - size] += 1
            bins[gap - size].append(chosen)
    return number, at


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, end_id: int) -> DataFrame:
    """Every document's ids, then ``end_id``, in pieces of at most ``capacity`` ids (``PIECES``)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for batch in slices(batches):
            ids, counts = encoder.encode(batch.column("text"))
            rows, at = [], offsets(counts)
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[at[k] : at[k + 1]], np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, p, s, len(x := own[s : s + capacity]), zlib.crc32(x)) for p, s in enumerate(range(0, len(own), capacity))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, end_id: int = 1, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (ids of the document before
    the piece), length, ids_crc32, sequence_id and offset (its place there).
    Only documents longer than a sequence are cut. A null or empty text gives
    one piece with the end id alone; repeated rows are packed each; an empty
    table gives no rows. ``tokenizer`` must drop white space.
    """
    pieces = saved(token_pieces(docs, capacity, tokenizer or default_tokenizer("word_bpe_49k.json"), end_id).withColumn("uid", F.monotonically_increasing_id()), "packing")
    groups = max(1, ceil(pieces.count() / group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("uid")
        bins, at = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(rows["pack_group"].to_numpy(np.int64) << 32) + bins, offset=at)[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("uid"), F.lit(groups)).cast("int")).groupBy("pack_group")
    return grouped.applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
