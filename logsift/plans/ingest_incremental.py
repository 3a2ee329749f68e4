"""Run-after-run loading of newly landed files, each file loaded once.

State is two tables in a folder: the typed rows (partitioned by source
file) with their quarantine, and a load log of ``(file_path, modified_at,
run_id)``. A run loads the batch's files that the log has not seen, or that
landed again with a later ``modified_at``; their rows replace that file's
earlier rows through a dynamic partition overwrite, and the log is appended
only after the rows are written. A run stopped halfway is simply repeated:
files already logged are skipped, and a file loaded but not yet logged is
loaded again over its own rows. Files recorded as withdrawn are never loaded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.plans.ingest import RECORDS_ROOT
from logsift.session import read_input, run_folder
from logsift.sources.landing import month_files
from logsift.streaming.ingest import load_landed_batch, read_loaded
from logsift.streaming.report import _exists

LOG_SCHEMA = "file_path string, modified_at timestamp_ntz, run_id string, loaded_at timestamp"


def read_load_log(spark: SparkSession, log: str) -> DataFrame:
    if not _exists(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def read_withdrawals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Paths of the files that loads leave out."""
    path = f"{state_dir}/withdrawn"
    return spark.read.schema("file_path string").parquet(path).distinct() if _exists(spark, path) else spark.createDataFrame([], "file_path string")


def record_withdrawal(spark: SparkSession, state_dir: str, source_file: str) -> None:
    """Have later loads leave ``source_file`` out."""
    if read_withdrawals(spark, state_dir).where(F.col("file_path") == F.lit(source_file)).isEmpty():
        spark.createDataFrame([(source_file,)], "file_path string").coalesce(1).write.mode("append").parquet(f"{state_dir}/withdrawn")


def ingest_new_files(batch: DataFrame, state_dir: str, root: str = RECORDS_ROOT) -> int:
    """Load the batch's new or re-landed files; returns how many files were loaded."""
    spark = batch.sparkSession
    log = f"{state_dir}/load_log"
    files = month_files(batch, root)
    done = read_load_log(spark, log).groupBy("file_path").agg(F.max("modified_at").alias("__done_at"))
    todo = files.join(done, "file_path", "left").where(
        F.col("__done_at").isNull() | (F.col("modified_at") > F.col("__done_at"))
    ).drop("__done_at").join(read_withdrawals(spark, state_dir), "file_path", "left_anti")
    staged = f"{run_folder(spark, 'ingest-run')}/files"
    todo.write.mode("overwrite").parquet(staged)
    todo = spark.read.parquet(staged)
    n = todo.count()
    if n == 0:
        return 0
    load_landed_batch(todo, f"{state_dir}/records", f"{state_dir}/rejects", count=n)
    run_id = uuid.uuid4().hex
    todo.select("file_path", "modified_at", F.lit(run_id).alias("run_id"), F.current_timestamp().alias("loaded_at")).write.mode(
        "append"
    ).parquet(log)
    return n


def stored_by_day(landing: DataFrame, path: str) -> DataFrame:
    """``landing`` with LANDED_ON, the day of modified_at, stored so that a day is read without the files of others."""
    dated = landing.withColumn("LANDED_ON", F.to_date("modified_at"))
    dated.write.partitionBy("LANDED_ON").parquet(path)
    return landing.sparkSession.read.schema(dated.schema).parquet(path)


def run_ingest_csv_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files day by day of modified_at, then repeat the last day."""
    state = run_folder(spark, "incremental-ingest")
    landing = stored_by_day(month_files(read_input(spark, tables_dir, "landing_files"), RECORDS_ROOT), f"{state}/landed")
    days = [r[0] for r in landing.select("LANDED_ON").distinct().orderBy("LANDED_ON").collect()]
    for d in days + days[-1:]:
        ingest_new_files(landing.where(F.col("LANDED_ON") == F.lit(d)).drop("LANDED_ON"), state)
    return read_loaded(spark, f"{state}/records")
