"""The closest known name for each name that has no exact match, by edit distance.

Names are compared in lower case and without outer spaces. An index of two-letter
sequences finds the known names that have any in common with a name. One edit changes
two of these sequences at most, so a close name always shares some; only where the best
one found is not close enough to rule out the others are all known names compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.joins import join_lookup

BLOCKS = 16  # of known names, for those that must be compared to all


def _plain(name: str) -> Column:
    return F.lower(F.trim(F.col(name), F.lit(" ")))


def _letter_pairs(name: str) -> Column:
    """The two-letter sequences of a name, its ends marked: one more than it has letters."""
    marked = F.concat(F.lit("\n"), F.col(name), F.lit("\n"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda at: F.substring(marked, at, F.lit(2))))


def _best(candidates: DataFrame) -> DataFrame:
    """Per name the closest candidate, the first in code-point order if several are."""
    found = candidates.groupBy("plain").agg(F.min(F.struct(F.levenshtein("plain", "known").alias("DISTANCE"), F.col("original").alias("BEST"))).alias("best"))
    return found.select("plain", "best.BEST", "best.DISTANCE")


def closest_names(names: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """``names`` with BEST, the closest of the names in ``known`` as written there, and DISTANCE.

    Both have a column called ``name``. A distance is the least number of characters to
    insert, delete or replace. Both new columns are null only if no name is known.
    """
    dictionary = known.where(F.col(name).isNotNull()).groupBy(_plain(name).alias("known")).agg(F.min(name).alias("original"))
    wanted = names.select(_plain(name).alias("plain")).where("plain is not null").distinct()
    index = dictionary.select("known", "original", F.explode(_letter_pairs("known")).alias("pair"))
    shared = join_lookup(wanted.select("plain", F.explode(_letter_pairs("plain")).alias("pair")), index, "pair").select("plain", "known", "original").distinct()
    near = _best(shared)
    # A known name that shares no sequence is at least this far away.
    sure = near.where(F.col("DISTANCE") < (F.length("plain") + 1) / 2)
    rest = wanted.join(sure, "plain", "left_anti")
    in_blocks = rest.select("plain", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    everywhere = join_lookup(in_blocks, dictionary.withColumn("block", F.pmod(F.xxhash64("known"), F.lit(BLOCKS)).cast("int")), "block")
    best = sure.unionByName(_best(everywhere)).withColumnRenamed("plain", "_plain")
    return names.join(best, _plain(name) == F.col("_plain"), "left").drop("_plain")
