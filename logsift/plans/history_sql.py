"""Reference SQL (DuckDB dialect) for the report's history and completeness."""

from logsift.plans.report_sql import PROJECT_BASE_SQL, SEARCH_REPORT_SQL

_KEYS = ("COUNTRY_ISO", "DEVICE", "SO", "UNIVERSO", "LANGUAGE", "QUERY_TYPE", "SEARCH_QUERY")

# The report's base rows with the day on which each was exported.
_EXPORTED = PROJECT_BASE_SQL.replace("SEARCH_QUERY, SEARCHS, SESSIONS\n  FROM j", "SEARCH_QUERY, SEARCHS, SESSIONS, CAST(EXPORTED_AT AS DATE) AS EXPORT_DAY\n  FROM j").replace(
    "SEARCHS, SESSIONS\nFROM b", "SEARCHS, SESSIONS, EXPORT_DAY\nFROM b"
)

# Each day's report is built from all rows exported until then.
REPORT_COMPLETENESS_SQL = f"""
WITH e AS ({_EXPORTED}),
days AS (SELECT DISTINCT LOCAL_DATE, EXPORT_DAY FROM e),
groups AS (
  SELECT d.LOCAL_DATE, d.EXPORT_DAY, coalesce(max(e.SEARCHS), 0) AS SEARCHS
  FROM days d JOIN e ON e.LOCAL_DATE IS NOT DISTINCT FROM d.LOCAL_DATE AND e.EXPORT_DAY <= d.EXPORT_DAY
  GROUP BY d.LOCAL_DATE, d.EXPORT_DAY, {", ".join(f"e.{k}" for k in _KEYS)}),
totals AS (SELECT LOCAL_DATE, EXPORT_DAY, count(*) AS GROUPS, sum(SEARCHS) AS TOTAL FROM groups GROUP BY ALL),
ends AS (SELECT LOCAL_DATE, max_by(GROUPS, EXPORT_DAY) AS GROUPS, max_by(TOTAL, EXPORT_DAY) AS TOTAL FROM totals GROUP BY ALL)
SELECT t.LOCAL_DATE, t.EXPORT_DAY, t.GROUPS, t.TOTAL AS SEARCHS_TOTAL,
       t.GROUPS / x.GROUPS AS GROUPS_SHARE, CAST(t.TOTAL AS DOUBLE) / nullif(CAST(x.TOTAL AS DOUBLE), 0) AS SEARCHS_SHARE
FROM totals t JOIN ends x ON x.LOCAL_DATE IS NOT DISTINCT FROM t.LOCAL_DATE
"""


def report_until(day: str) -> str:
    """The report over the rows exported on ``day`` or earlier."""
    return SEARCH_REPORT_SQL.replace("FROM search_records r", f"FROM (SELECT * FROM search_records WHERE CAST(EXPORTED_AT AS DATE) <= DATE '{day}') r")
