"""Reference SQL (DuckDB dialect) for the report queries.

Each constant states, over views named like the input tables, the rows its
query must return. The tests run them on DuckDB and compare with Spark.
"""

_LANGS = "('zh','nl','en','fr','de','hi','it','ja','ko','pl','pt','ru','es','sv')"
_NUMERAL = r"'^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z'"

_IS_NUMBER = f"(coalesce(regexp_matches(SEARCH_QUERY, {_NUMERAL}), false) AND TRY_CAST(SEARCH_QUERY AS DECIMAL(38,0)) IS NOT NULL)"
_QUERY_TYPE = f"CASE WHEN {_IS_NUMBER} THEN 'REFERENCE' ELSE 'TEXT' END"
_LANG = "lower(trim(split_part(LANGUAGE, '_', 1), ' '))"

JOINED_SQL = """
SELECT r.LOCAL_DATE, r.COUNTRY, r.DEVICE, r.SECTION, r.LANGUAGE, r.SEARCH_QUERY,
       r.SEARCHS, r.SESSIONS, r.EXPORTED_AT, c.COUNTRY_ISO
FROM search_records r JOIN countries c ON c.COUNTRY = r.COUNTRY
"""

PROJECT_BASE_SQL = f"""
WITH j AS ({JOINED_SQL}),
b AS (
  SELECT LOCAL_DATE, COUNTRY_ISO, COUNTRY,
         split_part(DEVICE, '-', 1) AS DEVICE, split_part(DEVICE, '-', 2) AS SO,
         SECTION AS UNIVERSO, {_LANG} AS LANGUAGE, {_QUERY_TYPE} AS QUERY_TYPE,
         SEARCH_QUERY, SEARCHS, SESSIONS
  FROM j)
SELECT LOCAL_DATE, COUNTRY_ISO, COUNTRY, DEVICE, SO, UNIVERSO, LANGUAGE, QUERY_TYPE, SEARCH_QUERY,
       CASE WHEN QUERY_TYPE = 'TEXT' AND LANGUAGE IN {_LANGS} THEN LANGUAGE END AS LANGUAGE_OK,
       SEARCHS, SESSIONS
FROM b
"""

_PHRASES = f"""
SELECT source_lang, text, max(translated) AS translated FROM phrase_book
WHERE translated IS NOT NULL AND text IS NOT NULL AND source_lang IN {_LANGS}
GROUP BY source_lang, text
"""

SEARCH_REPORT_SQL = f"""
WITH b AS ({PROJECT_BASE_SQL}), p AS ({_PHRASES})
SELECT LOCAL_DATE, COUNTRY_ISO, max(COUNTRY) AS COUNTRY_NAME, DEVICE, SO, UNIVERSO, LANGUAGE, QUERY_TYPE,
       SEARCH_QUERY, max(coalesce(p.translated, b.SEARCH_QUERY)) AS SEARCH_QUERY_TRANSLATED,
       max(SEARCHS) AS SEARCHS, max(SESSIONS) AS SESSIONS
FROM b LEFT JOIN p ON p.source_lang = b.LANGUAGE_OK AND p.text = b.SEARCH_QUERY
GROUP BY LOCAL_DATE, COUNTRY_ISO, DEVICE, SO, UNIVERSO, LANGUAGE, QUERY_TYPE, SEARCH_QUERY
"""

SEARCH_REPORT_UNTRANSLATED_SQL = f"""
WITH b AS ({PROJECT_BASE_SQL})
SELECT LOCAL_DATE, COUNTRY_ISO, max(COUNTRY) AS COUNTRY_NAME, DEVICE, SO, UNIVERSO, LANGUAGE, QUERY_TYPE,
       SEARCH_QUERY, SEARCH_QUERY AS SEARCH_QUERY_TRANSLATED, max(SEARCHS) AS SEARCHS, max(SESSIONS) AS SESSIONS
FROM b
GROUP BY LOCAL_DATE, COUNTRY_ISO, DEVICE, SO, UNIVERSO, LANGUAGE, QUERY_TYPE, SEARCH_QUERY
"""

_PREVIEW_ORDER = (
    "EXPORTED_AT NULLS FIRST, LOCAL_DATE NULLS FIRST, COUNTRY NULLS FIRST, DEVICE NULLS FIRST, "
    "SECTION NULLS FIRST, LANGUAGE NULLS FIRST, SEARCH_QUERY NULLS FIRST, SEARCHS NULLS FIRST, "
    "SESSIONS NULLS FIRST, COUNTRY_ISO NULLS FIRST"
)

PREVIEW_LIMIT_SQL = f"""
SELECT * FROM ({JOINED_SQL}) ORDER BY {_PREVIEW_ORDER} LIMIT 50
"""

REPORT_PREVIEW_SQL = SEARCH_REPORT_SQL.replace(
    f"WITH j AS ({JOINED_SQL})", f"WITH j AS ({PREVIEW_LIMIT_SQL})"
)

CLASSIFY_QUERY_SQL = f"""
SELECT DISTINCT SEARCH_QUERY, {_QUERY_TYPE} AS QUERY_TYPE FROM search_records
"""

SPLIT_DEVICE_SQL = """
SELECT DISTINCT DEVICE, split_part(DEVICE, '-', 1) AS DEVICE_OUT, split_part(DEVICE, '-', 2) AS SO
FROM search_records
"""

NORMALIZE_LANGUAGE_SQL = f"""
SELECT DISTINCT LANGUAGE, {_LANG} AS LANGUAGE_OUT FROM search_records
"""

TRANSLATION_ELIGIBILITY_SQL = f"""
WITH d AS (SELECT DISTINCT SEARCH_QUERY, LANGUAGE FROM search_records),
e AS (SELECT SEARCH_QUERY, LANGUAGE, {_LANG} AS LANGUAGE_NORM, {_QUERY_TYPE} AS QUERY_TYPE FROM d)
SELECT SEARCH_QUERY, LANGUAGE, LANGUAGE_NORM,
       CASE WHEN QUERY_TYPE = 'TEXT' AND LANGUAGE_NORM IN {_LANGS} THEN LANGUAGE_NORM END AS LANGUAGE_OK,
       (QUERY_TYPE = 'TEXT' AND coalesce(LANGUAGE_NORM IN {_LANGS}, false) AND SEARCH_QUERY IS NOT NULL) AS ELIGIBLE
FROM e
"""

TRANSLATE_COLUMN_SQL = f"""
WITH e AS ({TRANSLATION_ELIGIBILITY_SQL}), p AS ({_PHRASES})
SELECT e.SEARCH_QUERY, e.LANGUAGE, e.LANGUAGE_OK, coalesce(p.translated, e.SEARCH_QUERY) AS SEARCH_QUERY_TRANSLATED
FROM e LEFT JOIN p ON p.source_lang = e.LANGUAGE_OK AND p.text = e.SEARCH_QUERY
"""

TRANSLATION_PAIRS_SQL = f"""
SELECT LANGUAGE_OK AS SOURCE_LANG, SEARCH_QUERY AS TEXT, count(*) AS ROWS,
       CAST(coalesce(sum(SEARCHS), 0) AS DECIMAL(38,0)) AS SEARCHS_TOTAL
FROM ({PROJECT_BASE_SQL})
WHERE LANGUAGE_OK IS NOT NULL AND SEARCH_QUERY IS NOT NULL
GROUP BY LANGUAGE_OK, SEARCH_QUERY
"""

TRANSLATION_MISSES_SQL = f"""
SELECT t.* FROM ({TRANSLATION_PAIRS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM phrase_book p
                  WHERE p.source_lang = t.SOURCE_LANG AND p.text = t.TEXT AND p.translated IS NOT NULL)
"""

COLLAPSE_MAX_SQL = """
SELECT LOCAL_DATE, COUNTRY, DEVICE, SECTION, LANGUAGE, SEARCH_QUERY,
       max(SEARCHS) AS SEARCHS, max(SESSIONS) AS SESSIONS, max(EXPORTED_AT) AS EXPORTED_AT
FROM search_records
GROUP BY LOCAL_DATE, COUNTRY, DEVICE, SECTION, LANGUAGE, SEARCH_QUERY
"""

UNMATCHED_COUNTRIES_SQL = """
SELECT COUNTRY, count(*) AS ROWS, CAST(coalesce(sum(SEARCHS), 0) AS DECIMAL(38,0)) AS SEARCHS_TOTAL
FROM search_records r
WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.COUNTRY = r.COUNTRY)
GROUP BY COUNTRY
"""

COUNTRY_CODE_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT COUNTRY, COUNTRY_ISO FROM countries WHERE COUNTRY IS NOT NULL AND COUNTRY_ISO IS NOT NULL)
SELECT 'code_with_names' AS KIND, COUNTRY_ISO AS VALUE, list_sort(list(COUNTRY)) AS OTHERS
FROM p GROUP BY COUNTRY_ISO HAVING count(*) >= 2
UNION ALL
SELECT 'name_with_codes' AS KIND, COUNTRY AS VALUE, list_sort(list(COUNTRY_ISO)) AS OTHERS
FROM p GROUP BY COUNTRY HAVING count(*) >= 2
"""

COLLAPSE_CONFLICTS_SQL = f"""
WITH b AS ({PROJECT_BASE_SQL}),
g AS (
  SELECT LOCAL_DATE, COUNTRY_ISO, DEVICE, SO, UNIVERSO, LANGUAGE, QUERY_TYPE, SEARCH_QUERY,
         count(*) AS ROWS, count(DISTINCT COUNTRY) AS NAMES,
         count(DISTINCT (COUNTRY, SEARCHS, SESSIONS)) AS COMBOS,
         max(SEARCHS) AS MS, max(SESSIONS) AS MSE
  FROM b GROUP BY ALL)
SELECT g.LOCAL_DATE, g.COUNTRY_ISO, g.DEVICE, g.SO, g.UNIVERSO, g.LANGUAGE, g.QUERY_TYPE, g.SEARCH_QUERY,
       g.ROWS, g.NAMES,
       NOT EXISTS (SELECT 1 FROM b
                   WHERE b.LOCAL_DATE IS NOT DISTINCT FROM g.LOCAL_DATE AND b.COUNTRY_ISO IS NOT DISTINCT FROM g.COUNTRY_ISO
                     AND b.DEVICE IS NOT DISTINCT FROM g.DEVICE AND b.SO IS NOT DISTINCT FROM g.SO
                     AND b.UNIVERSO IS NOT DISTINCT FROM g.UNIVERSO AND b.LANGUAGE IS NOT DISTINCT FROM g.LANGUAGE
                     AND b.QUERY_TYPE IS NOT DISTINCT FROM g.QUERY_TYPE AND b.SEARCH_QUERY IS NOT DISTINCT FROM g.SEARCH_QUERY
                     AND b.SEARCHS IS NOT DISTINCT FROM g.MS AND b.SESSIONS IS NOT DISTINCT FROM g.MSE) AS MIXED_MAX
FROM g WHERE g.COMBOS >= 2
"""

DEVICE_PARSE_AUDIT_SQL = """
WITH d AS (
  SELECT DEVICE, length(DEVICE) - length(replace(DEVICE, '-', '')) AS DASHES,
         split_part(DEVICE, '-', 1) AS DEVICE_OUT, split_part(DEVICE, '-', 2) AS SO
  FROM search_records WHERE DEVICE IS NOT NULL)
SELECT DEVICE,
       CASE WHEN DASHES >= 2 THEN 'dropped_segment' WHEN SO = '' THEN 'no_os' ELSE 'empty_device' END AS ISSUE,
       count(*) AS ROWS
FROM d WHERE DASHES >= 2 OR SO = '' OR DEVICE_OUT = ''
GROUP BY DEVICE, DASHES, SO
"""

LOCALE_AUDIT_SQL = f"""
SELECT LANGUAGE, {_LANG} AS LANGUAGE_OUT, coalesce({_LANG} IN {_LANGS}, false) AS TRANSLATABLE, count(*) AS ROWS
FROM search_records GROUP BY LANGUAGE
"""

AFFECTED_REPORT_DATES_SQL = """
SELECT LOCAL_DATE, count(*) AS ROWS, min(EXPORTED_AT) AS FIRST_EXPORT, max(EXPORTED_AT) AS LAST_EXPORT
FROM search_records WHERE EXPORTED_AT >= TIMESTAMP '2026-03-01 00:00:00'
GROUP BY LOCAL_DATE
"""

TABLE_SCAN_SQL = "SELECT * FROM search_records"
