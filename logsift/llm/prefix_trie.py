"""The prefix trie of a set of conversations, with what sharing each prefix would save.

Conversations that are the same from their first to their last turn are collapsed into
one weighted sequence, which keeps the list of conversations that end there. Sequences
that go on elsewhere are no leaves: an anti-join against all proper prefixes drops them.
Then the prefixes of the remaining distinct sequences are grouped with their weights,
each group being a node of the trie.

A prefix is known by two 64-bit hashes of its turns and their places. They are combined
with XOR, so a conversation of any length is hashed in blocks, in parallel: within blocks
by a window, and over the blocks by a second one. Texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.counted import join_counted
from logsift.llm.saved import saved
from logsift.session import ship_package

BLOCK = 1024  # turns of a conversation that are counted in one go
IDS = 1 << 16  # conversation ids whose list is one row
KEY = ["k1", "k2"]


def running(turns: DataFrame, order: list[str], **sums: tuple) -> DataFrame:
    """Add columns with running totals within each conversation, up to and with each turn.

    ``sums`` gives an aggregate function and a column for each. The rows have conv_id
    and block, and are ordered by ``order``, in which blocks follow one another.
    """
    keys = ["conv_id", "block"]
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    blocks = turns.groupBy(*keys).agg(*(f(c).alias(f"_{name}") for name, (f, c, _) in sums.items()))
    before = blocks.select(*keys, *(F.coalesce(f(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name, (f, _, _) in sums.items()))
    local = turns.select("*", *(f(c).over(within).alias(name) for name, (f, c, _) in sums.items()))
    return local.join(before, keys).select(*turns.columns, *(join(F.col(name), F.col(f"_{name}")).alias(name) for name, (_, _, join) in sums.items()))


def add(a: Column, b: Column) -> Column:
    return a + b


def xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def number_turns(turns: DataFrame, *columns: str) -> DataFrame:
    """Number the rows of each conversation in ``place``, from 1, by turn with nulls first.

    Equal turns are ordered by a hash of role and text. Keeps conv_id, place and ``columns``.
    """
    tie = F.xxhash64("role", "text")
    rows = turns.select(F.col("conv_id"), F.col("turn").alias("_turn"), tie.alias("_tie"), F.floor(F.col("turn") / BLOCK).alias("block"), F.lit(1).alias("_one"), *columns)
    rows = rows.withColumn("block", F.coalesce("block", F.lit(-(1 << 62))))
    order = [F.asc_nulls_first("_turn"), F.col("_tie")]
    return running(rows, order, place=(F.sum, "_one", add)).select("conv_id", F.col("place").cast("long").alias("place"), *columns)


def end_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversation ids of each key, ascending and joined with commas: k1, k2, ends_sha256.

    Lists of ids are put together in bounded pieces, so the task that hashes a very long list only reads its bytes.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k1, k2, piece in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids"))):
                if (k1, k2) != key:
                    if state:
                        done.append((*key, state.hexdigest()))
                    key, state = (k1, k2), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)] if done else [pa.array([], t) for t in kinds], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*key, state.hexdigest()), kinds)], names)

    kinds, names = (pa.int64(), pa.int64(), pa.string()), [*KEY, "ends_sha256"]
    piece = F.floor(F.col("conv_id") / IDS).alias("piece")
    pieces = ends.groupBy(*KEY, piece).agg(F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    ship_package(ends.sparkSession)
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece").mapInArrow(digest, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The distinct prefixes of conversations, one row per node of their trie.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` (conv_id) may list conversations without any turns, which end
    at the root. Turns are ordered by turn, nulls first, and equal ones by a hash of
    role and text; repeated rows are turns each. A null role or text is an empty one.
    Rows without a conv_id belong to no conversation and are left out. Without
    conversations there are no nodes.

    A node's columns: depth (its number of turns, 0 for the root), conv_id (the
    smallest of its conversations), parent_conv_id (that of the node one turn
    shorter), n_convs, n_children, n_leaves (nodes without children at or below it),
    saved_tokens (bytes of the texts that its conversations and those below repeat)
    and ends_sha256 (the hash of the comma-separated ids of those that end here).
    """
    clean = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    hashed = clean.withColumn("h1", F.xxhash64(F.lit(1), "role", "text")).withColumn("h2", F.xxhash64(F.lit(2), "text", "role")).withColumn("bytes", F.octet_length("text").cast("long"))
    placed = saved(number_turns(hashed, "h1", "h2", "bytes"), "trie").withColumn("block", F.floor((F.col("place") - 1) / BLOCK))
    own = [F.xxhash64("place", h).alias(p) for h, p in (("h1", "p1"), ("h2", "p2"))]
    prefixes = running(placed.select("conv_id", "place", "block", "bytes", *own), ["place"], k1=(F.bit_xor, "p1", xor), k2=(F.bit_xor, "p2", xor), upto=(F.sum, "bytes", add))
    prefixes = saved(prefixes, "trie")

    # Whole conversations, collapsed into weighted sequences.
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("place", *KEY, "upto"), "place").alias("end"))
    listed = last.select("conv_id").unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct() if conversations is not None else last.select("conv_id")
    whole = listed.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"end.{c}", F.lit(0)).cast("long").alias(c) for c in ("place", *KEY, "upto")))
    whole = saved(whole, "trie")
    sequences = saved(whole.groupBy("place", *KEY, "upto").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id")), "trie")

    # Their prefixes; a block of turns takes its sequence's weight.
    blocks = prefixes.select("conv_id", "block").distinct()
    weighted = lambda rows, *more: prefixes.join(blocks.join(rows.select("conv_id", "weight", F.col("place").alias("length"), F.col("upto").alias("total"), *more), "conv_id"), ["conv_id", "block"])
    inner = weighted(sequences).where("place < length").select(*KEY).distinct()
    leaves = sequences.where("place > 0").join(inner, KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = saved(sequences.join(leaves, "conv_id", "left").withColumn("leaf", F.coalesce("leaf", F.lit(0))), "trie")

    # A conversation comes first in all nodes from some depth on; there its texts count once.
    firsts = weighted(sequences).groupBy("place", *KEY).agg(F.min(F.struct("conv_id", (F.col("upto") - F.col("bytes")).alias("shared"))).alias("first"))
    shared = firsts.groupBy("first.conv_id").agg(F.min("first.shared").alias("shared"))
    sequences = saved(sequences.join(shared, "conv_id", "left").withColumn("shared", F.coalesce("shared", "upto")), "trie")
    before = F.col("upto") - F.col("bytes")
    saves = F.col("weight") * (F.col("total") - before) - (F.col("total") - F.greatest(before, "shared"))
    parent = [xor(F.col(k), F.col(p)).alias(name) for k, p, name in (("k1", "p1", "up1"), ("k2", "p2", "up2"))]
    sums = [F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum("saves").alias("saved_tokens")]
    inside = weighted(sequences, "leaf", "shared").select("conv_id", F.col("place").alias("depth"), *KEY, *parent, "weight", "leaf", saves.alias("saves"))
    nodes = inside.groupBy("depth", *KEY, "up1", "up2").agg(*sums)
    root = sequences.withColumn("saves", F.col("weight") * F.col("upto") - (F.col("upto") - F.col("shared"))).agg(*sums).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    nodes = saved(nodes.unionByName(root.select(zero.alias("depth"), *(zero.alias(k) for k in KEY), F.lit(None).cast("long").alias("up1"), F.lit(None).cast("long").alias("up2"), "*")), "trie")

    # Each node takes its parent's first conversation; nodes with very many children are broadcast to them.
    children = nodes.where("up1 is not null").groupBy(F.col("up1").alias("k1"), F.col("up2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie")
    parents = nodes.where("n_children > 0").select(F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = join_counted(nodes.withColumnRenamed("n_children", "children"), parents, ["up1", "up2"], "n_children", nodes.count())
    linked = below.withColumnRenamed("children", "n_children").unionByName(nodes.where("up1 is null").withColumn("parent_conv_id", F.lit(None).cast("long")))
    alone = (F.col("depth") == 0) & (F.col("n_children") == 0)
    return linked.join(end_lists(whole.select("conv_id", *KEY)), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.when(alone, 1).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"), "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
