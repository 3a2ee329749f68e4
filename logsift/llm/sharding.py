"""Balanced shards that keep copies of a text together.

Balanced label propagation: every document starts in a shard by hash; then
each group of documents with equal texts moves as a whole to the shard where most
of its copies are, or to the one with the most room if it does not fit there.
Documents without copies make room: they fill what the groups leave, so that
counts are at most one apart. As copies link with nothing but each other, one
turn settles all groups. Only a group that fits into no shard is divided, over
as few as possible.

Everything is counted and numbered by aggregation: only the numbers of documents
per shard, and of groups per shard and size, reach the driver.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.saved import saved
from logsift.session import read_table


def pick(values: list, index: Column) -> Column:
    """The entry of the short list ``values`` at ``index``."""
    return F.element_at(F.array(*map(F.lit, values)), index + 1)


def plan_groups(counts: list[tuple[int, int, int]], quota: list[int]) -> list[tuple]:
    """Where groups go, from (size, preferred shard, number of groups), within ``quota`` documents per shard.

    Returns size, preferred shard, the ranks of the first group and of the one
    after the last, and their shards, each with the share of a group's documents
    that lie in it or an earlier one. Larger groups choose first.

    >>> plan_groups([(3, 0, 2), (2, 1, 1)], [4, 4])
    [(3, 0, 0, 1, [(1.0, 0)]), (3, 0, 1, 2, [(1.0, 1)]), (2, 1, 0, 1, [(0.5, 0), (1.0, 1)])]
    """
    room, plan = list(quota), []
    by_size: dict[int, list] = {}
    for size, target, n in counts:
        by_size.setdefault(size, []).append((target, n))
    for size in sorted(by_size, reverse=True):
        left = []
        for target, n in sorted(by_size[size]):
            if fit := min(n, room[target] // size):
                plan.append((size, target, 0, fit, [(1.0, target)]))
                room[target] -= fit * size
            left.append((target, fit, n))
        for target, at, n in left:
            while at < n:
                best = max(range(len(room)), key=lambda s: room[s])
                if fit := min(n - at, room[best] // size):
                    plan.append((size, target, at, at + fit, [(1.0, best)]))
                    room[best] -= fit * size
                    at += fit
                    continue
                parts, placed = [], 0
                while placed < size:
                    best = max(range(len(room)), key=lambda s: room[s])
                    part = min(size - placed, room[best])
                    room[best] -= part
                    placed += part
                    parts.append((placed / size, best))
                plan.append((size, target, at, at + 1, parts))
                at += 1
    return plan


def place_groups(rows: DataFrame, quota: list[int]) -> DataFrame:
    """Move the rows that have copies to the shard of their group; adds ``kind``: 0 in whole groups, 1 in divided ones, 2 without copies."""
    cells = rows.groupBy("copies", "shard").agg(F.count(F.lit(1)).alias("n"))
    groups = cells.groupBy("copies").agg(F.sum("n").alias("size"), F.max_by("shard", F.struct("n", F.xxhash64("copies", "shard"))).alias("target")).where("size > 1")
    groups = saved(groups.withColumn("block", F.pmod(F.xxhash64("copies"), F.lit(1 + isqrt(sum(quota) // len(quota))))), "sharding")

    # Number the groups of one size and preferred shard, within blocks and over the blocks' sizes.
    alike = ["size", "target"]
    blocks = saved(groups.groupBy(*alike, "block").agg(F.count(F.lit(1)).alias("n")), "sharding")
    before = blocks.select(*alike, "block", (F.sum("n").over(Window.partitionBy(*alike).orderBy("block")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy(*alike, "block").orderBy("copies")) - 1
    ranked = groups.withColumn("within", within).join(before, [*alike, "block"]).select("copies", *alike, (F.col("before") + F.col("within")).alias("rank"))
    counts = [tuple(r) for r in blocks.groupBy(*alike).agg(F.sum("n")).collect()]
    plan = rows.sparkSession.createDataFrame(plan_groups(counts, quota), "size long, target int, first long, stop long, parts array<struct<upto: double, shard: int>>")
    placed = ranked.join(F.broadcast(plan), alike).where("rank >= first and rank < stop").select("copies", "parts")

    drawn = F.pmod(F.xxhash64("uid", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    own = F.get(F.filter("parts", lambda part: drawn < part["upto"]), F.lit(0))["shard"]
    kind = F.when(F.col("parts").isNull(), 2).when(F.size("parts") > 1, 1).otherwise(0)
    return saved(rows.join(placed, "copies", "left").select("doc_id", "size", "text_crc32", "uid", F.coalesce(own, "shard").alias("shard"), kind.alias("kind")), "sharding")


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text; other columns are ignored) into one of ``shards`` shards.

    Returns one row per row: doc_id, size (UTF-8 bytes plus 1), text_crc32, shard
    and slot (its place there, gapless from 0). The shards' counts are at most
    one apart. A null text counts as empty; empty texts are copies of each
    other, and repeated rows are placed each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("copies"), F.monotonically_increasing_id().alias("uid"))
    rows = saved(rows.withColumn("shard", F.pmod(F.xxhash64("uid"), F.lit(shards)).cast("int")), "sharding")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    rows = place_groups(rows, quota)

    # Number the rows of each shard in two steps, within blocks and over the blocks' sizes; rows of whole groups come first, those without copies last.
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.lit(7), "uid"), F.lit(1 + isqrt(total // shards))))
    blocks = ["shard", "kind", "block"]
    sizes = saved(rows.groupBy(*blocks).agg(F.count(F.lit(1)).alias("n")), "sharding")
    before = sizes.select(*blocks, (F.sum("n").over(Window.partitionBy("shard").orderBy("kind", "block")) - F.col("n")).alias("before"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*blocks).orderBy("uid")) - 1).join(before, blocks)
    held = [0] * shards
    for shard, n in sizes.groupBy("shard").agg(F.sum("n")).collect():
        held[shard] = n

    # The surplus of full shards fills the gaps of the others in one line.
    surplus, gaps = ([sum(max(0, sign * (held[k] - quota[k])) for k in range(s)) for s in range(shards)] for sign in (1, -1))
    rank = F.col("before") + F.col("rank")
    over = rank - pick(quota, F.col("shard"))
    place = pick(surplus, F.col("shard")) + over
    taker = sum((F.when(place >= gap, 1).otherwise(0) for gap in gaps[1:]), F.lit(0)) if shards > 1 else F.lit(0)
    return (
        ranked.select("doc_id", "size", "text_crc32", "shard", rank.alias("rank"), over.alias("over"), place.alias("place"), taker.alias("taker"))
        .select(
            "doc_id", "size", "text_crc32",
            F.when(F.col("over") < 0, F.col("shard")).otherwise(F.col("taker")).cast("int").alias("shard"),
            F.when(F.col("over") < 0, F.col("rank")).otherwise(pick(held, F.col("taker")) + F.col("place") - pick(gaps, F.col("taker"))).cast("long").alias("slot"),
        )
    )


def run_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal counts."""
    shards = balanced_shards(read_table(spark, tables_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
