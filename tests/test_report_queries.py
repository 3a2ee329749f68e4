"""The report queries against their reference SQL on the small and odd tables."""

import pytest

from logsift.plans import insights, report
from logsift.plans import report_sql as sql
from tests.compare import assert_same

CASES = [
    (report.run_search_report, sql.SEARCH_REPORT_SQL),
    (report.run_search_report_untranslated, sql.SEARCH_REPORT_UNTRANSLATED_SQL),
    (report.run_report_preview, sql.REPORT_PREVIEW_SQL),
    (report.run_preview_limit, sql.PREVIEW_LIMIT_SQL),
    (report.run_project_base, sql.PROJECT_BASE_SQL),
    (report.run_join_countries, sql.JOINED_SQL),
    (report.run_materialize_query, sql.SEARCH_REPORT_SQL),
    (report.run_table_scan, sql.TABLE_SCAN_SQL),
    (insights.run_split_device, sql.SPLIT_DEVICE_SQL),
    (insights.run_normalize_language, sql.NORMALIZE_LANGUAGE_SQL),
    (insights.run_classify_query, sql.CLASSIFY_QUERY_SQL),
    (insights.run_translation_eligibility, sql.TRANSLATION_ELIGIBILITY_SQL),
    (insights.run_translate_column, sql.TRANSLATE_COLUMN_SQL),
    (insights.run_translation_pairs, sql.TRANSLATION_PAIRS_SQL),
    (insights.run_translation_misses, sql.TRANSLATION_MISSES_SQL),
    (insights.run_collapse_max, sql.COLLAPSE_MAX_SQL),
    (insights.run_collapse_conflicts, sql.COLLAPSE_CONFLICTS_SQL),
    (insights.run_unmatched_countries, sql.UNMATCHED_COUNTRIES_SQL),
    (insights.run_country_code_conflicts, sql.COUNTRY_CODE_CONFLICTS_SQL),
    (insights.run_device_parse_audit, sql.DEVICE_PARSE_AUDIT_SQL),
    (insights.run_locale_audit, sql.LOCALE_AUDIT_SQL),
    (insights.run_affected_report_dates, sql.AFFECTED_REPORT_DATES_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, reference):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), reference, tables_dir)
