"""Properties of the report: repeats, order and partitioning change nothing; keys are unique."""

from pyspark.sql import functions as F

from logsift.functions.search import REPORT_KEYS
from logsift.operators.translate import BatchBackend, PhraseBookBackend
from logsift.plans import report
from logsift.session import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeats_order_and_partitions_change_nothing(spark, odd_dir):
    records = read_table(spark, odd_dir, "search_records")
    countries = read_table(spark, odd_dir, "countries")
    backend = PhraseBookBackend(read_table(spark, odd_dir, "phrase_book"))
    base = _rows(report.search_report(records, countries, backend))
    doubled = records.unionByName(records).repartition(7).orderBy(F.rand(3))
    assert _rows(report.search_report(doubled, countries, backend)) == base
    assert _rows(report.search_report(records.repartition(1), countries, backend)) == base


def test_report_keys_are_unique(spark, odd_dir):
    out = report.run_search_report_untranslated(spark, odd_dir)
    assert out.count() == out.select(*REPORT_KEYS).distinct().count()


def test_batch_backend_sees_only_distinct_eligible_pairs(spark, odd_dir):
    records = read_table(spark, odd_dir, "search_records")
    countries = read_table(spark, odd_dir, "countries")
    seen = spark.sparkContext.accumulator(0)

    def factory():
        def fn(langs, texts):
            seen.add(len(texts))
            return "[" + langs + ">es] " + texts
        return fn

    out = report.search_report(records, countries, BatchBackend(factory))
    rows = out.collect()
    report_pairs = {(r.LANGUAGE, r.SEARCH_QUERY) for r in rows
                    if r.QUERY_TYPE == "TEXT" and r.SEARCH_QUERY is not None and r.SEARCH_QUERY_TRANSLATED != r.SEARCH_QUERY}
    assert seen.value == len(report_pairs)
    for r in rows:
        if (r.LANGUAGE, r.SEARCH_QUERY) in report_pairs:
            assert r.SEARCH_QUERY_TRANSLATED == f"[{r.LANGUAGE}>es] {r.SEARCH_QUERY}"
