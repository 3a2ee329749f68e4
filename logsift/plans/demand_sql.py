"""Reference SQL (DuckDB dialect) for trends and typical searches."""

from logsift.plans.report_sql import SEARCH_REPORT_SQL

SEARCH_TRENDS_SQL = f"""
WITH r AS (SELECT *, coalesce(try_strptime(LOCAL_DATE, '%Y-%m-%d'), try_strptime(LOCAL_DATE, '%Y/%m/%d'), try_strptime(LOCAL_DATE, '%Y%m%d')) AS READ_DATE FROM ({SEARCH_REPORT_SQL})),
d AS (
  SELECT CAST(READ_DATE AS DATE) AS DAY, COUNTRY_ISO, SEARCH_QUERY_TRANSLATED AS SEARCH_ES,
         coalesce(sum(SEARCHS), 0) AS SEARCHS, count(DISTINCT LANGUAGE) AS LANGUAGES
  FROM r WHERE READ_DATE IS NOT NULL AND SEARCH_QUERY_TRANSLATED IS NOT NULL GROUP BY ALL)
SELECT d.DAY, d.COUNTRY_ISO, d.SEARCH_ES, d.SEARCHS, d.LANGUAGES,
       coalesce((SELECT sum(p.SEARCHS) FROM d p WHERE p.COUNTRY_ISO IS NOT DISTINCT FROM d.COUNTRY_ISO
                 AND p.SEARCH_ES = d.SEARCH_ES AND p.DAY BETWEEN d.DAY - 7 AND d.DAY - 1), 0) AS PREVIOUS_7_DAYS
FROM d
"""

TYPICAL_SEARCHES_SQL = f"""
WITH p AS (
  SELECT COUNTRY_ISO, SEARCH_QUERY_TRANSLATED AS SEARCH_ES, coalesce(sum(SEARCHS), 0) AS SEARCHS
  FROM ({SEARCH_REPORT_SQL}) WHERE SEARCH_QUERY_TRANSLATED IS NOT NULL GROUP BY ALL),
e AS (
  SELECT *, CAST(sum(SEARCHS) OVER (PARTITION BY COUNTRY_ISO) AS DOUBLE) * CAST(sum(SEARCHS) OVER (PARTITION BY SEARCH_ES) AS DOUBLE)
            / CAST(sum(SEARCHS) OVER () AS DOUBLE) AS EXPECTED FROM p),
s AS (SELECT *, SEARCHS * ln(SEARCHS / EXPECTED) AS SCORE FROM e WHERE SEARCHS > EXPECTED)
SELECT COUNTRY_ISO, row_number() OVER (PARTITION BY COUNTRY_ISO ORDER BY SCORE DESC, SEARCH_ES) AS RANK, SEARCH_ES, SEARCHS, EXPECTED, SCORE
FROM s QUALIFY RANK <= 20
"""
