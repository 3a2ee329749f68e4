"""Intermediate results as tables in the shared folder.

A written table cuts the lineage like a checkpoint, is computed once (a reliable
checkpoint computes its rows twice) and outlives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logsift.session import run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared one and read it back."""
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
