"""Joins against lookup tables, broadcasting only sides of a checked size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_lookup(
    left: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | object,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` to a lookup table, broadcasting the lookup only when it is small.

    The row count is checked with a bounded action. Beyond the limit the join
    falls back to a shuffle join, where adaptive execution splits skewed keys.
    """
    side = F.broadcast(lookup) if is_small(lookup, max_rows) else lookup
    return left.join(side, on, how)
