"""Sketch estimates and heavy hitters against exact answers computed with DuckDB."""

import pytest

from logsift.plans import insights
from logsift.plans import report_sql as sql
from tests.compare import duckdb_rows

EXACT_DISTINCT = f"""
SELECT LOCAL_DATE, COUNTRY_ISO, count(DISTINCT SEARCH_QUERY) AS D, count(*) AS ROWS
FROM ({sql.JOINED_SQL}) GROUP BY LOCAL_DATE, COUNTRY_ISO
"""

EXACT_TEXTS = f"""
SELECT LANGUAGE_OK, count(DISTINCT SEARCH_QUERY) AS D, count(*) AS ROWS
FROM ({sql.PROJECT_BASE_SQL}) WHERE LANGUAGE_OK IS NOT NULL AND SEARCH_QUERY IS NOT NULL GROUP BY LANGUAGE_OK
"""

EXACT_TOTALS = f"""
SELECT LANGUAGE, SEARCH_QUERY, coalesce(sum(SEARCHS), 0) AS T
FROM ({sql.PROJECT_BASE_SQL}) WHERE SEARCH_QUERY IS NOT NULL GROUP BY LANGUAGE, SEARCH_QUERY
"""


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_distinct_queries_within_ten_percent(spark, request, which):
    d = request.getfixturevalue(which)
    _, exact = duckdb_rows(EXACT_DISTINCT, d)
    want = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = {(r.LOCAL_DATE, r.COUNTRY_ISO): (r.DISTINCT_QUERIES_EST, r.ROWS)
           for r in insights.run_approx_distinct_queries(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, (est, rows) in got.items():
        true, true_rows = want[k]
        assert rows == true_rows
        assert abs(est - true) <= 0.1 * true


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_distinct_texts_exact_below_one_hundred(spark, request, which):
    d = request.getfixturevalue(which)
    _, exact = duckdb_rows(EXACT_TEXTS, d)
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r.SOURCE_LANG: (r.DISTINCT_TEXTS_EST, r.ROWS) for r in insights.run_approx_translation_pairs(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, (est, rows) in got.items():
        true, true_rows = want[k]
        assert rows == true_rows
        assert est == true if true < 100 else abs(est - true) <= 0.1 * true


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_heavy_hitters_keep_the_laws(spark, request, which):
    d = request.getfixturevalue(which)
    _, exact = duckdb_rows(EXACT_TOTALS, d)
    totals, per_lang = {}, {}
    for lang, q, t in exact:
        totals[(lang, q)] = t
        per_lang[lang] = per_lang.get(lang, 0) + t
    got = {(r.LANGUAGE, r.SEARCH_QUERY): r.TOTAL_EST for r in insights.run_heavy_hitter_queries(spark, d).collect()}
    for lang in per_lang:
        assert sum(1 for k in got if k[0] == lang) <= 20
    for k, est in got.items():
        assert abs(est - totals[k]) <= 0.05 * totals[k]
        assert totals[k] >= 0.005 * per_lang[k[0]]
    for k, t in totals.items():
        if per_lang[k[0]] > 0 and t >= 0.05 * per_lang[k[0]]:
            assert k in got
