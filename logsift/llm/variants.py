"""Spelling variants: frequent words and the rarer ones that are one edit away from them.

Two words are near if one inserted, deleted or replaced character turns one into the
other. Such words have almost the same letters: the squared distance of their letter
counts is two at most. So words are dealt into blocks, NumPy products of a block's letter
counts (its Gram matrix) give the squared distances of all its pairs at once, and only
the few pairs that are close enough are compared letter by letter.

A block holds words of two adjacent lengths that share their first or their last half;
one edit leaves one of the halves as it is, so near words always meet in a block. Very
large blocks are cut into tiles, and each pair of tiles is work of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.saved import saved
from logsift.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TILE = 1 << 18  # characters in a tile
FUSED = 512  # words of small blocks that share one product
PAIRS = "word string, other string, other_n long"


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Words of ``docs`` (text) and their numbers: word, n.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, of which A to Z count as lower case.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{min_length},}}+"), 0)
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def near_pairs(words: np.ndarray, block: np.ndarray, tile: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the near pairs among ``words`` of one block and of one or two adjacent lengths.

    With ``tile``, only words of different tiles are paired.
    """
    codes = words.view(np.uint32).reshape(len(words), -1)
    sizes = (codes != 0).sum(axis=1)
    counts = np.zeros((len(words), 33), np.float32)
    at = np.repeat(np.arange(len(words)), codes.shape[1])
    # Letters may share a column; that brings words closer together, never apart.
    np.add.at(counts, (at, np.where(codes == 0, 32, codes % 32).ravel()), 1)
    counts[:, 32] = 0
    squares = np.einsum("ij,ij->i", counts, counts)
    left, right = [], []
    for start in range(0, len(words), FUSED):
        part = slice(start, start + FUSED)
        near = squares[part, None] + squares[start:] - 2 * counts[part] @ counts[start:].T <= 2
        i, j = np.nonzero(near)
        fits = (i < j) & (block[i + start] == block[j + start])
        if tile is not None:
            fits &= tile[i + start] != tile[j + start]
        left.append(i[fits] + start)
        right.append(j[fits] + start)
    i, j = np.concatenate(left), np.concatenate(right)
    i, j = np.where(sizes[i] <= sizes[j], i, j), np.where(sizes[i] <= sizes[j], j, i)
    # The shorter word must be what is left of the other around one place.
    same = codes[i] == codes[j]
    ahead = np.where(same.all(axis=1), codes.shape[1], same.argmin(axis=1))
    longer = sizes[j] > sizes[i]
    shifted = np.zeros_like(same)
    shifted[:, 1:] = codes[i][:, :-1] == codes[j][:, 1:]
    places = np.arange(codes.shape[1])
    rest = np.where(longer[:, None], shifted, same) | (places <= ahead[:, None]) | (places >= sizes[j][:, None])
    edited = rest.all(axis=1) & (longer | (ahead < codes.shape[1]))
    return i[edited], j[edited]


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of words that arrive sorted by length, half, part and tiles, in both directions."""
    held: list[pa.RecordBatch] = []

    def judged() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        length, last, a, b, tile, n = (table[c].to_numpy() for c in ("length", "last", "a", "b", "tile", "n"))
        words, part = np.array(table["word"].to_pylist()), np.array(table["part"].to_pylist())
        starts = np.ones(len(words), bool)
        starts[1:] = (length[1:] != length[:-1]) | (last[1:] != last[:-1]) | (part[1:] != part[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        block, edge = np.cumsum(starts), np.append(np.flatnonzero(starts), len(words))
        left, right, at = [], [], 0
        while at < len(edge) - 1:
            # Small blocks of one length share a product, large ones have their own.
            stop = at + 1
            while stop < len(edge) - 1 and length[edge[stop]] == length[edge[at]] and edge[stop + 1] - edge[at] <= FUSED:
                stop += 1
            here = slice(edge[at], edge[stop])
            mixed = a[edge[at]] != b[edge[at]]
            i, j = near_pairs(words[here].astype(f"<U{length[edge[at]] + 1}"), block[here], tile[here] if mixed and stop == at + 1 else None)
            left.append(i + edge[at])
            right.append(j + edge[at])
            at = stop
        i, j = np.concatenate(left), np.concatenate(right)
        # Pairs of the longer words belong to the next length, pairs that share both halves to their first half.
        size = np.char.str_len(words)
        keep = (size[i] == length[i]) & ((last[i] == 0) | (np.array([x[: k // 2] != y[: k // 2] for x, y, k in zip(words[i].tolist(), words[j].tolist(), length[i].tolist())], bool)))
        i, j = i[keep], j[keep]
        column = table["word"].combine_chunks()
        both, other = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
        return pa.RecordBatch.from_arrays([column.take(both), column.take(other), pa.array(n[other.to_numpy()], pa.int64())], ["word", "other", "other_n"])

    size = 0
    for batch in batches:
        # Blocks stay together: cut where the last word's block begins.
        keys = [batch.column(c) for c in ("length", "last", "part", "a", "b")]
        if size >= 1 << 14:
            ends = [held[-1].column(c)[-1].as_py() for c in ("length", "last", "part", "a", "b")]
            same = np.logical_and.reduce([np.array(k.to_pylist()) == e for k, e in zip(keys, ends)])
            if not same.all():
                edge = int(same.argmin())
                held.append(batch.slice(0, edge))
                yield judged()
                held, size, batch = [], 0, batch.slice(edge)
        held.append(batch)
        size += batch.num_rows
    if size:
        yield judged()


def find_near(words: DataFrame, min_length: int) -> DataFrame:
    """All near pairs of ``words`` (word, n), each in both directions: word, other, other_n."""
    size = F.length("word")
    lengths = F.filter(F.array(size - 1, size), lambda m: m >= min_length)
    halves = words.select("word", "n", F.explode(lengths).alias("length")).select(
        "word", "n", "length",
        F.inline(F.array(
            F.struct(F.lit(0).alias("last"), F.expr("left(word, length div 2)").alias("part")),
            F.struct(F.lit(1).alias("last"), F.expr("right(word, length - length div 2)").alias("part")),
        )),
    )
    keys = ["length", "last", "part"]
    blocks = halves.groupBy(*keys).agg(F.count(F.lit(1)).alias("words")).where("words > 1")
    dealt = halves.join(blocks, keys).withColumn("tiles", F.ceil(F.col("words") * F.col("length") / TILE).cast("int")).withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(*keys, F.least("tile", "with").alias("a"), F.greatest("tile", "with").alias("b"), "tile", "word", "n")
    order = [*keys, "a", "b"]
    ship_package(words.sparkSession)
    return pairs.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, PAIRS)


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words of ``docs`` (text) with the more frequent word that each is probably a variant of.

    Returns one row per word of at least ``min_length`` letters that occurs at least
    ``min_count`` times: word, n (how often), form (of the near words the most
    frequent one, the first in code-point order if several are, when it occurs at
    least ``ratio`` times as often; else null), root (where following the forms
    ends; the word itself without a form), n_near and form_n. Null texts have no
    words, repeated rows count each, and other columns are ignored.
    """
    words = saved(count_words(docs, min_length, min_count), "variants")
    near = find_near(words, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    variant = -F.col("best.less") >= F.col("n") * ratio
    found = saved(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(variant, F.col("best.other")).alias("form"), F.when(variant, -F.col("best.less")).alias("form_n")), "variants")

    # Every form is ``ratio`` times as frequent as its word, so chains of forms are short.
    longest = math.log(max(2, found.agg(F.max("n")).first()[0] or 2), ratio)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "variants")
    return found.join(roots, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
