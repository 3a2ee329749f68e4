"""Joins to one row per key when the rows of each key have been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, lookup: DataFrame, keys: list[str], times: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``lookup``, which has one row per key and in ``times`` how many rows have it.

    ``total`` is the number of all rows. Keys that hold over a thousandth of them,
    of which there are fewer than a thousand, are broadcast; the others are
    shuffled, and none of them weighs much. Null keys match nothing.
    """
    heavy = F.col(times) * 1000 > total
    hot, rest = F.broadcast(lookup.where(heavy).drop(times)), lookup.where(~heavy).drop(times)
    return rows.join(hot, keys).unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(rest, keys))
