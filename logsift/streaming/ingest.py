"""Streaming load of landed CSV files into the typed table, with a quarantine.

Landed files (rows of ``file_path``, ``content``, ``modified_at``) are read
as a Structured Streaming file source, oldest first. Each micro-batch is
parsed, cleaned and typed like the batch load; typed rows go to the table
and rejected records to the quarantine, both partitioned by source file and
written with a dynamic partition overwrite. A replayed micro-batch, or a
file that lands again, therefore replaces that file's rows instead of
adding them: every record is stored exactly once. Each file of a batch also
gets a row without a record number, which readers leave out, so that a file
left with no rows (or no rejects) replaces its earlier ones as well. The query checkpoint
keeps the progress across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.plans.ingest import RECORD_SCHEMA, RECORDS_ROOT, classified_records, split_loaded
from logsift.session import deal, run_folder
from logsift.sources.landing import month_files
from logsift.streaming.report import _exists, _run, _source

LOADED_COLUMNS = ("SOURCE_FILE", "RECORD_NO") + tuple(n for n, _ in RECORD_SCHEMA)
REJECT_COLUMNS = ("SOURCE_FILE", "RECORD_NO", "LINE", "REASON", "COLUMN_NAME")


def _write_by_file(df: DataFrame, files: DataFrame, path: str) -> None:
    (
        df.unionByName(files, allowMissingColumns=True)
        .hint("rebalance", "SOURCE_FILE")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("SOURCE_FILE")
        .parquet(path)
    )


def latest_versions(files: DataFrame, count: int | None = None) -> DataFrame:
    """One row per file_path of ``files``, the one modified last; where their ``count`` is known, few files make few tasks."""
    newest = files.groupBy("file_path").agg(F.max(F.struct("modified_at", "content")).alias("f"))
    return deal(newest.select("file_path", "f.modified_at", "f.content"), count and 3 * count)


def load_landed_batch(files: DataFrame, table: str, quarantine: str, root: str = RECORDS_ROOT, count: int | None = None) -> None:
    """Load one batch of landed files: typed rows to ``table``, rejects to ``quarantine``.

    Of several versions of a file in the batch, the one modified last counts.
    """
    spark = files.sparkSession
    inputs = latest_versions(month_files(files, root), count)
    staged = f"{run_folder(spark, 'landed-batch')}/classified"
    classified_records(inputs, RECORD_SCHEMA).write.mode("overwrite").parquet(staged)
    rows, rejects = split_loaded(spark.read.parquet(staged), RECORD_SCHEMA)
    landed = month_files(files, root).select(F.col("file_path").alias("SOURCE_FILE")).distinct()
    _write_by_file(rows, landed, table)
    _write_by_file(rejects, landed, quarantine)


def clear_files(spark: SparkSession, source_files: list[str], table: str, quarantine: str) -> None:
    """Remove the rows and rejects of ``source_files``."""
    files = spark.createDataFrame([(f,) for f in source_files], "SOURCE_FILE string")
    for path in (table, quarantine):
        stored = spark.read.parquet(path)
        _write_by_file(spark.createDataFrame([], stored.schema), files, path)


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    if not _exists(spark, table):
        schema = ", ".join(["SOURCE_FILE string", "RECORD_NO bigint"] + [
            f"{n} {'decimal(38,0)' if t == 'NUMBER' else 'string'}" for n, t in RECORD_SCHEMA
        ])
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).where("RECORD_NO is not null").select(*LOADED_COLUMNS)


def stream_ingest_landing(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load every landed file now in ``source``; returns the typed table."""

    def load(batch: DataFrame, batch_id: int) -> None:
        load_landed_batch(batch, table, quarantine)

    _run(_source(spark, source, files_per_batch).writeStream.foreachBatch(load), checkpoint)
    return read_loaded(spark, table)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).where("RECORD_NO is not null").select(*REJECT_COLUMNS)

