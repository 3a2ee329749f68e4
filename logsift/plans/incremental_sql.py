"""Reference SQL (DuckDB dialect) for the incremental and streaming results.

Each incremental job must end where a full rebuild would, so most reference
queries are the full report; the others state the diff and the pair feeds.
"""

from logsift.plans.report_sql import _LANGS, JOINED_SQL, SEARCH_REPORT_SQL

_CUTOFF = "TIMESTAMP '2026-03-01 00:00:00'"

_OLD_REPORT = SEARCH_REPORT_SQL.replace(
    "FROM search_records r", f"FROM (SELECT * FROM search_records WHERE EXPORTED_AT < {_CUTOFF}) r"
)

REPORT_DIFF_SQL = f"""
WITH o AS ({_OLD_REPORT}), n AS ({SEARCH_REPORT_SQL})
SELECT coalesce(n.LOCAL_DATE, o.LOCAL_DATE) AS LOCAL_DATE, coalesce(n.COUNTRY_ISO, o.COUNTRY_ISO) AS COUNTRY_ISO,
       coalesce(n.DEVICE, o.DEVICE) AS DEVICE, coalesce(n.SO, o.SO) AS SO, coalesce(n.UNIVERSO, o.UNIVERSO) AS UNIVERSO,
       coalesce(n.LANGUAGE, o.LANGUAGE) AS LANGUAGE, coalesce(n.QUERY_TYPE, o.QUERY_TYPE) AS QUERY_TYPE,
       coalesce(n.SEARCH_QUERY, o.SEARCH_QUERY) AS SEARCH_QUERY,
       CASE WHEN o.__k IS NULL THEN 'added' WHEN n.__k IS NULL THEN 'removed' ELSE 'changed' END AS CHANGE,
       o.SEARCHS AS OLD_SEARCHS, n.SEARCHS AS NEW_SEARCHS
FROM (SELECT *, 1 AS __k FROM o) o
FULL OUTER JOIN (SELECT *, 1 AS __k FROM n) n
  ON o.LOCAL_DATE IS NOT DISTINCT FROM n.LOCAL_DATE AND o.COUNTRY_ISO IS NOT DISTINCT FROM n.COUNTRY_ISO
 AND o.DEVICE IS NOT DISTINCT FROM n.DEVICE AND o.SO IS NOT DISTINCT FROM n.SO
 AND o.UNIVERSO IS NOT DISTINCT FROM n.UNIVERSO AND o.LANGUAGE IS NOT DISTINCT FROM n.LANGUAGE
 AND o.QUERY_TYPE IS NOT DISTINCT FROM n.QUERY_TYPE AND o.SEARCH_QUERY IS NOT DISTINCT FROM n.SEARCH_QUERY
WHERE o.__k IS NULL OR n.__k IS NULL
   OR o.COUNTRY_NAME IS DISTINCT FROM n.COUNTRY_NAME
   OR o.SEARCH_QUERY_TRANSLATED IS DISTINCT FROM n.SEARCH_QUERY_TRANSLATED
   OR o.SEARCHS IS DISTINCT FROM n.SEARCHS OR o.SESSIONS IS DISTINCT FROM n.SESSIONS
"""

_ELIGIBLE = f"""
WITH j AS ({JOINED_SQL}),
b AS (
  SELECT SEARCH_QUERY, EXPORTED_AT, lower(trim(split_part(LANGUAGE, '_', 1), ' ')) AS LANG,
         (coalesce(regexp_matches(SEARCH_QUERY, '^ *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *\\z'), false)
          AND TRY_CAST(SEARCH_QUERY AS DECIMAL(38,0)) IS NOT NULL) AS IS_NUMBER
  FROM j)
SELECT LANG AS SOURCE_LANG, SEARCH_QUERY AS TEXT, EXPORTED_AT FROM b
WHERE NOT IS_NUMBER AND LANG IN {_LANGS} AND SEARCH_QUERY IS NOT NULL
"""

STREAM_TRANSLATION_PAIRS_SQL = f"""
SELECT SOURCE_LANG, TEXT, min(EXPORTED_AT) AS FIRST_SEEN FROM ({_ELIGIBLE}) GROUP BY SOURCE_LANG, TEXT
"""

TRANSLATION_CACHE_UPSERT_SQL = f"""
WITH p AS (SELECT SOURCE_LANG, TEXT, min(CAST(EXPORTED_AT AS DATE)) AS BATCH_DAY FROM ({_ELIGIBLE}) GROUP BY SOURCE_LANG, TEXT),
t AS (SELECT source_lang, text, max(translated) AS translated FROM phrase_book
      WHERE translated IS NOT NULL GROUP BY source_lang, text)
SELECT p.SOURCE_LANG, p.TEXT, coalesce(t.translated, p.TEXT) AS TRANSLATED, p.BATCH_DAY
FROM p LEFT JOIN t ON t.source_lang = p.SOURCE_LANG AND t.text = p.TEXT
"""
