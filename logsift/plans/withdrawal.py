"""Taking back an export file that was delivered by mistake.

Only what the file supported is computed again: the report groups that its rows
belong to are rebuilt from the rows of all other files, and the days they lie on
are replaced in the stored report. Then the file's rows leave the loaded table. The
withdrawal is recorded first and the rows go last, so a run that stops anywhere can
be repeated: as long as the rows are there, the report is corrected again, and once
they are gone nothing is left to do.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.search import REPORT_COLUMNS, REPORT_KEYS
from logsift.operators.joins import join_lookup
from logsift.operators.translate import PhraseBookBackend
from logsift.plans.incremental import DAY_COLUMN, read_report_store, replace_days, report_day, touched_days, write_report_store
from logsift.plans.ingest import RECORDS_ROOT
from logsift.plans.ingest_incremental import ingest_new_files, record_withdrawal
from logsift.plans.report import collapse_base, finish_report, project_base, search_report
from logsift.session import read_input, read_table, run_folder
from logsift.sources.landing import month_files
from logsift.streaming.ingest import clear_files, read_loaded


def same_group(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """``rows`` whose report keys are (left_semi) or aren't (left_anti) among ``groups``; nulls are equal."""
    other = groups.select(*(F.col(k).alias(f"__{k}") for k in REPORT_KEYS))
    return join_lookup(rows, other, reduce(and_, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in REPORT_KEYS)), how)


def correct_report(store: str, withdrawn: DataFrame, remaining: DataFrame, countries: DataFrame, backend) -> DataFrame:
    """Rebuild the stored report's groups that ``withdrawn`` search rows support from the ``remaining`` ones."""
    spark = withdrawn.sparkSession
    path = run_folder(spark, "withdrawn-groups")
    project_base(withdrawn, countries).select(*REPORT_KEYS).distinct().write.parquet(path)
    groups = spark.read.parquet(path)
    days = groups.select(report_day("LOCAL_DATE").alias(DAY_COLUMN)).distinct()
    rebuilt = finish_report(collapse_base(same_group(project_base(remaining, countries), groups, "left_semi")), backend)
    untouched = same_group(touched_days(spark, store, days), groups, "left_anti")
    replace_days(spark, untouched.select(*REPORT_COLUMNS).unionByName(rebuilt), store, days)
    return read_report_store(spark, store)


def withdraw_file(state_dir: str, store: str, source_file: str, countries: DataFrame, backend) -> DataFrame:
    """Withdraw ``source_file`` from the tables that ``ingest_new_files`` keeps in ``state_dir``, and from the report at ``store``.

    Its rows and rejects go, later loads leave the file out, and the report becomes
    what it would be without the file: rows that only it supports disappear, and
    maxima that came from it fall back. Withdrawing a file again, or one that was
    never loaded, changes nothing. Returns the stored report.
    """
    spark = countries.sparkSession
    record_withdrawal(spark, state_dir, source_file)
    loaded = read_loaded(spark, f"{state_dir}/records")
    own = F.col("SOURCE_FILE") == F.lit(source_file)
    if loaded.where(own).isEmpty():
        return read_report_store(spark, store)
    correct_report(store, loaded.where(own), loaded.where(~own), countries, backend)
    clear_files(spark, [source_file], f"{state_dir}/records", f"{state_dir}/rejects")
    return read_report_store(spark, store)


def latest_file(landing: DataFrame, root: str = RECORDS_ROOT) -> str:
    """The record file that landed last; of several the greatest path."""
    return month_files(landing, root).agg(F.max(F.struct("modified_at", "file_path"))["file_path"]).first()[0]


def run_withdraw_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all record files and store their report, then withdraw the file that landed last, twice."""
    landing = read_input(spark, tables_dir, "landing_files")
    countries = read_table(spark, tables_dir, "countries")
    backend = PhraseBookBackend(read_table(spark, tables_dir, "phrase_book"))
    state = run_folder(spark, "withdrawal")
    ingest_new_files(landing, state)
    write_report_store(search_report(read_loaded(spark, f"{state}/records"), countries, backend), f"{state}/report")
    wrong = latest_file(landing)
    withdraw_file(state, f"{state}/report", wrong, countries, backend)
    return withdraw_file(state, f"{state}/report", wrong, countries, backend)
