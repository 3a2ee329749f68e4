"""How the search report came about over the days of exports.

Rows for a report day go on arriving for weeks. Both jobs reduce the log to the maxima
of each report group per day of exports first; windows over these few rows per group
then give the report as it stood on each day. The history is stored once, and the
report of any day is a filter on it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.search import REPORT_COLUMNS, REPORT_KEYS
from logsift.operators.countries import join_countries
from logsift.operators.translate import PhraseBookBackend
from logsift.plans.report import derive_base, finish_report
from logsift.session import DEFAULT_DATABASE, read_table, tasks_for
from logsift.sinks.tables import replace_table

HISTORY_TABLE = "report_history"
MAXIMA = ("COUNTRY_NAME", "SEARCHS", "SESSIONS")


def daily_maxima(records: DataFrame, countries: DataFrame, tasks: int | None = None) -> DataFrame:
    """Report groups with their maxima per calendar day of EXPORTED_AT (EXPORT_DAY).

    ``tasks`` deals the groups into so many tasks, where all windows over a group run too.
    Their number can follow the size of the log, so that no task sorts more rows as it grows.
    """
    base = derive_base(join_countries(records, countries), extra=("EXPORTED_AT",))
    if tasks:
        base = base.repartition(tasks, *REPORT_KEYS)
    return base.groupBy(*REPORT_KEYS, F.to_date("EXPORTED_AT").alias("EXPORT_DAY")).agg(
        F.max("COUNTRY").alias("COUNTRY_NAME"), F.max("SEARCHS").alias("SEARCHS"), F.max("SESSIONS").alias("SESSIONS")
    )


def report_completeness(records: DataFrame, countries: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per report date and day of exports: what the report held by then, and its share of what it holds in the end.

    A group counts from its first day on, and its searches by as much as each day
    raises its maximum; running sums over these daily differences give the totals.
    """
    group = Window.partitionBy(*REPORT_KEYS).orderBy("EXPORT_DAY")
    so_far = lambda frame: F.coalesce(F.max("SEARCHS").over(frame), F.lit(0))
    rises = daily_maxima(records, countries, tasks).select(
        "LOCAL_DATE", "EXPORT_DAY",
        (F.row_number().over(group) == 1).cast("long").alias("new"),
        (so_far(group.rowsBetween(Window.unboundedPreceding, 0)) - so_far(group.rowsBetween(Window.unboundedPreceding, -1))).alias("more"),
    )
    days = rises.groupBy("LOCAL_DATE", "EXPORT_DAY").agg(F.sum("new").alias("new"), F.sum("more").alias("more"))
    date = Window.partitionBy("LOCAL_DATE")
    until = date.orderBy("EXPORT_DAY").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: F.sum(c).over(until).cast("double") / F.nullif(F.sum(c).over(date).cast("double"), F.lit(0.0))
    return days.select(
        "LOCAL_DATE", "EXPORT_DAY",
        F.sum("new").over(until).alias("GROUPS"),
        F.sum("more").over(until).cast("decimal(38,0)").alias("SEARCHS_TOTAL"),
        share("new").alias("GROUPS_SHARE"), share("more").alias("SEARCHS_SHARE"),
    )


def report_history(records: DataFrame, countries: DataFrame, backend, tasks: int | None = None) -> DataFrame:
    """Every version of every report group, with the days from VALID_FROM to before VALID_TO on which it stood.

    A version ends when a later export raises one of the group's values; VALID_TO is
    null for the version that still stands. Repeated rows change nothing.
    """
    group = Window.partitionBy(*REPORT_KEYS).orderBy("EXPORT_DAY")
    until = group.rowsBetween(Window.unboundedPreceding, 0)
    stood = daily_maxima(records, countries, tasks).select(*REPORT_KEYS, "EXPORT_DAY", *(F.max(m).over(until).alias(m) for m in MAXIMA))
    values = F.struct(*MAXIMA)
    changed = stood.withColumn("changed", (F.row_number().over(group) == 1) | ~values.eqNullSafe(F.lag(values).over(group))).where("changed")
    versions = changed.select(*REPORT_KEYS, *MAXIMA, F.struct(F.col("EXPORT_DAY").alias("VALID_FROM"), F.lead("EXPORT_DAY").over(group).alias("VALID_TO")).alias("valid"))
    # The translation follows from the group's key, so it never starts a version of its own.
    return finish_report(versions, backend, extra=("valid",)).select(*REPORT_COLUMNS, "valid.*")


def store_history(history: DataFrame, database: str = DEFAULT_DATABASE, table: str = HISTORY_TABLE) -> DataFrame:
    """Create or replace the stored history; return it read back."""
    return replace_table(history, table, database)


def report_as_of(history: DataFrame, day: datetime.date | str) -> DataFrame:
    """The report as it stood at the end of ``day``, from its history."""
    at = F.lit(day).cast("date")
    return history.where((F.col("VALID_FROM") <= at) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") > at))).select(*REPORT_COLUMNS)


# -- jobs over a folder of Parquet tables ------------------------------------


def run_report_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, countries = read_table(spark, tables_dir, "search_records"), read_table(spark, tables_dir, "countries")
    tasks = tasks_for(records)
    return report_completeness(records.repartition(tasks), countries, tasks)


def run_report_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the report's history, store it as table ``report_history`` and return it."""
    records, countries = read_table(spark, tables_dir, "search_records"), read_table(spark, tables_dir, "countries")
    backend, tasks = PhraseBookBackend(read_table(spark, tables_dir, "phrase_book")), tasks_for(records)
    return store_history(report_history(records.repartition(tasks), countries, backend, tasks))
