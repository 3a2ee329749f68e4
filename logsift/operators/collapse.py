"""Collapsing repeated search rows by maximum, and finding groups it distorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.search import REPORT_KEYS


def collapse_max(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per distinct key (nulls equal), each measure its own maximum.

    Maxima are taken separately and ignore nulls, so an output row may match
    no input row. Repeated rows and row order change nothing. Partial
    aggregation before the shuffle keeps a hot key to one row per task.
    """
    return df.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def collapse_conflicts(base: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Report groups whose joined rows disagree on (COUNTRY, SEARCHS, SESSIONS).

    One aggregation with partial aggregation, no join back:

    * rows disagree when the smallest and largest (COUNTRY, SEARCHS, SESSIONS)
      structs differ (struct comparison treats nulls as equal);
    * MIXED_MAX: the greatest (SEARCHS, SESSIONS) struct has the greatest
      SEARCHS, and the greatest SESSIONS among rows with that SEARCHS; a row
      reaching both maxima exists exactly when that SESSIONS equals the
      group's maximum SESSIONS.
    * NAMES counts distinct non-null names; a group's names all map to one
      code, so the set is bounded by the country table.
    """
    combo = F.struct("COUNTRY", "SEARCHS", "SESSIONS")
    pair = F.struct("SEARCHS", "SESSIONS")
    g = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.size(F.collect_set("COUNTRY")).cast("bigint").alias("NAMES"),
        F.min(combo).alias("__lo"),
        F.max(combo).alias("__hi"),
        F.max(pair).alias("__top"),
        F.max("SESSIONS").alias("__max_sessions"),
    )
    return g.where(~F.col("__lo").eqNullSafe(F.col("__hi"))).select(
        *keys,
        "ROWS",
        "NAMES",
        (~F.col("__top.SESSIONS").eqNullSafe(F.col("__max_sessions"))).alias("MIXED_MAX"),
    )
