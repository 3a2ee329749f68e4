"""Physical plans keep the shapes that matter at scale."""

from logsift.plans import insights, report
from logsift.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_is_hash_aggregated_with_broadcast_lookups(spark, sf_small):
    plan = _plan(report.run_search_report_untranslated(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "HashAggregate(keys=[LOCAL_DATE" in plan
    assert "SortAggregate(key=[LOCAL_DATE" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cutoff_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(insights.run_affected_report_dates(spark, sf_small))
    assert "PushedFilters: [IsNotNull(EXPORTED_AT), GreaterThanOrEqual(EXPORTED_AT" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(insights.run_unmatched_countries(spark, sf_small))
    assert "ReadSchema: struct<COUNTRY:string,SEARCHS:decimal(38,0)>" in plan
