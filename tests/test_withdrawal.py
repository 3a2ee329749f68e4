"""A withdrawn file leaves no trace, however often and wherever the withdrawal stops."""

from collections import Counter
from datetime import datetime

import pytest

from logsift.plans import ingest, withdrawal
from logsift.plans.report import search_report
from logsift.operators.translate import PhraseBookBackend
from logsift.session import read_table

HEADER = ",".join(n for n, _ in ingest.RECORD_SCHEMA)
WRONG, RIGHT = "landing/records/2026-01/wrong.csv", "landing/records/2026-01/right.csv"


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_report_equals_one_over_the_other_files(spark, odd_dir):
    countries = read_table(spark, odd_dir, "countries")
    backend = PhraseBookBackend(read_table(spark, odd_dir, "phrase_book"))
    wrong = withdrawal.latest_file(read_table(spark, odd_dir, "landing_files"))
    others = ingest.run_skip_bad_rows(spark, odd_dir).where(f"SOURCE_FILE <> '{wrong}'")
    assert rows_of(withdrawal.run_withdraw_export(spark, odd_dir)) == rows_of(search_report(others, countries, backend))


def searches(report):
    return {(r.LOCAL_DATE[-2:], r.SEARCH_QUERY): int(r.SEARCHS) for r in report.collect()}
