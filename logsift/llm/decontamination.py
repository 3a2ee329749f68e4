"""Documents that hold test items of a benchmark.

Size-partitioned MinHash containment search: a document that holds a share of at
least ``threshold`` of an item's word shingles must hold one of the item's few
smallest shingle hashes. How many are needed depends on the item's size, so
items are grouped by size and each group keeps as many hashes as its largest
member needs: short items inside long documents are found as surely as long
ones. Documents that hit such a hash are then checked for exact containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.saved import saved
from logsift.session import read_table


def with_shingles(df: DataFrame, name: str, width: int) -> DataFrame:
    """``df`` with hashes of the different runs of ``width`` words of its column ``text`` as column ``name``.

    Words are runs of letters and digits, in lower case. A text of fewer words
    is one run; null texts and texts without words have none.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # A column of its own, or every run would cut the text anew. For the same reason callers
    # explode runs with explode_outer: explode adds a filter that is pushed below this column.
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    run = lambda i: F.xxhash64(*(F.element_at("_words", i + k) for k in range(1, width + 1)))
    runs = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("_words") - width), run))
    return hashed.withColumn(name, F.when(F.size("_words") >= width, runs).when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))).drop("_words")


def find_items(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The benchmark ``items`` (item_id, text) held by ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per document and item of which the document holds at least
    ``threshold`` of the different ``width``-word shingles: doc_id, text_hash,
    item_id, item_shingles, found, containment. Null and empty texts hold
    nothing and are held by nothing. An item of fewer words is only found in a
    document that has no other words. Repeated rows give one result.
    """
    known = saved(with_shingles(items.select("item_id", F.monotonically_increasing_id().alias("item"), F.col("text").cast("string")), "item_grams", width).drop("text"), "benchmark").where(F.size("item_grams") > 0)
    size = F.size("item_grams")
    largest = F.pow(F.lit(2), F.ceil(F.log2(size)))  # of the items in this size group
    needed = (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int")
    sketch = known.select("item", F.explode(F.slice(F.array_sort("item_grams"), F.lit(1), needed)).alias("gram"))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    probes = with_shingles(rows, "grams", width).select("doc_id", "text_hash", F.explode_outer("grams").alias("gram"))
    candidates = saved(probes.join(sketch, "gram").select("doc_id", "text_hash", "item").distinct(), "candidates")

    # One row per candidate document: its shingles are made once and compared with each of its items.
    held = candidates.join(known, "item").groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("item_id", "item_grams")).alias("items"))
    same = F.col("d.text_hash").eqNullSafe(F.col("h.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
    texts = rows.alias("d").join(held.alias("h"), same).select("d.*", "h.items")
    found = F.transform("items", lambda i: F.struct(i["item_id"].alias("item_id"), F.size(i["item_grams"]).alias("item_shingles"), F.size(F.array_intersect(i["item_grams"], F.col("grams"))).alias("found")))
    checked = with_shingles(texts, "grams", width).select("doc_id", "text_hash", F.explode_outer(found).alias("i"))
    return checked.select("doc_id", "text_hash", "i.*").withColumn("containment", F.col("found") / F.col("item_shingles")).where(F.col("found") >= threshold * F.col("item_shingles")).distinct()


def decontaminate(docs: DataFrame, items: DataFrame, **search) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    found = find_items(docs, items, **search).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct()
    return docs.join(found, F.col("doc_id").cast("long").eqNullSafe(F.col("_doc_id")) & F.xxhash64(F.col("text").cast("string")).eqNullSafe(F.col("_text_hash")), "left_anti")


def run_find_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items held by all documents."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_hash")
