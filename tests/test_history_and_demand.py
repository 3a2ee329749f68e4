"""Completeness, history, trends and typical searches against reference SQL and their laws."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsift.plans import demand, demand_sql, history, history_sql
from logsift.plans.report_sql import SEARCH_REPORT_SQL
from logsift.session import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_queries_match_reference(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(history.run_report_completeness(spark, tables), history_sql.REPORT_COMPLETENESS_SQL, tables)
    assert_same(demand.run_search_trends(spark, tables), demand_sql.SEARCH_TRENDS_SQL, tables)
    assert_same(demand.run_typical_searches(spark, tables), demand_sql.TYPICAL_SEARCHES_SQL, tables)


def test_history_gives_the_report_of_any_day(spark, odd_dir):
    stored = history.run_report_as_of(spark, odd_dir)
    for day in ("2025-12-31", "2026-01-20", "2026-02-28", "2026-04-02"):
        assert_same(history.report_as_of(stored, day), history_sql.report_until(day), odd_dir)
    assert_same(stored.where("VALID_TO is null").drop("VALID_FROM", "VALID_TO"), SEARCH_REPORT_SQL, odd_dir)
    assert stored.where("VALID_TO <= VALID_FROM").isEmpty()


def test_days_are_read_in_three_forms_only(spark):
    texts = {"2026-01-02": True, "2026/01/02": True, "20260102": True, "2026-01/02": False, "2026-1-2": False, "2026-02-30": False, " 2026-01-02": False, "": False}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.date_format(demand.calendar_day("t"), "yyyyMMdd")).collect()
    assert {t: d for t, d in found} == {t: "20260102" if valid else None for t, valid in texts.items()}


def test_history_is_dealt_out_once_whatever_the_session_shuffles_to(spark, sf_small):
    records, countries = read_table(spark, sf_small, "search_records"), read_table(spark, sf_small, "countries")
    found = history.report_history(records, countries, None, 13)
    assert "13), REPARTITION_BY_NUM" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert not re.search(r"hashpartitioning\(.*ENSURE_REQUIREMENTS", plan)
    assert Counter(found.collect()) == Counter(history.report_history(records, countries, None).collect())
