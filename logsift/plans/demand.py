"""What is searched for in each country, whatever the language: trends and typical searches.

Both start from the translated report, so repeated rows of the log count once. Its rows
are summed per country and Spanish search text before anything else is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.operators.joins import join_lookup
from logsift.operators.translate import PhraseBookBackend
from logsift.plans.report import search_report
from logsift.session import read_input, read_table

# YYYY-MM-DD, YYYY/MM/DD or YYYYMMDD.
DATE_PATTERN = r"\A([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})\z"


def calendar_day(text: Column | str) -> Column:
    """The date that a report date's text states, or null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DATE_PATTERN), F.regexp_replace(c, DATE_PATTERN, "$1-$3-$4").try_cast("date"))


def _total(column: str = "SEARCHS") -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,0)")


def search_trends(report: DataFrame, days: int = 7) -> DataFrame:
    """Searches per day, country code and Spanish text, beside those of the ``days`` calendar days before.

    Report rows without a valid date or a translated text are left out.
    """
    texts = report.select(calendar_day("LOCAL_DATE").alias("DAY"), "COUNTRY_ISO", F.col("SEARCH_QUERY_TRANSLATED").alias("SEARCH_ES"), "SEARCHS", "LANGUAGE")
    daily = texts.where("DAY is not null and SEARCH_ES is not null").groupBy("DAY", "COUNTRY_ISO", "SEARCH_ES").agg(
        _total().alias("SEARCHS"), F.count_distinct("LANGUAGE").alias("LANGUAGES")
    )
    before = Window.partitionBy("COUNTRY_ISO", "SEARCH_ES").orderBy(F.unix_date("DAY")).rangeBetween(-days, -1)
    return daily.withColumn("PREVIOUS_7_DAYS" if days == 7 else f"PREVIOUS_{days}_DAYS", F.coalesce(F.sum("SEARCHS").over(before), F.lit(0)).cast("decimal(38,0)"))


def typical_searches(report: DataFrame, most: int = 20) -> DataFrame:
    """Per country code, the ``most`` Spanish texts that are searched for there more than anywhere else.

    SCORE weighs a text's searches by how far they exceed EXPECTED, the country's share
    of all searches for that text. Ranking keeps the best of each task before it shuffles.
    """
    pairs = report.where("SEARCH_QUERY_TRANSLATED is not null").groupBy("COUNTRY_ISO", F.col("SEARCH_QUERY_TRANSLATED").alias("SEARCH_ES")).agg(_total().alias("SEARCHS"))
    countries = pairs.groupBy(F.col("COUNTRY_ISO").alias("iso")).agg(F.sum("SEARCHS").cast("double").alias("country"))
    countries = countries.withColumn("all", F.sum("country").over(Window.partitionBy()))  # a row per country
    with_text = pairs.withColumn("text", F.sum("SEARCHS").over(Window.partitionBy("SEARCH_ES")).cast("double"))
    joined = join_lookup(with_text, countries, F.col("COUNTRY_ISO").eqNullSafe(F.col("iso")))
    scored = joined.where("all > 0").withColumn("EXPECTED", F.col("country") * F.col("text") / F.col("all")).where(F.col("SEARCHS").cast("double") > F.col("EXPECTED"))
    scored = scored.withColumn("SCORE", F.col("SEARCHS").cast("double") * F.ln(F.col("SEARCHS").cast("double") / F.col("EXPECTED")))
    rank = F.row_number().over(Window.partitionBy("COUNTRY_ISO").orderBy(F.desc("SCORE"), "SEARCH_ES"))
    return scored.withColumn("RANK", rank).where(F.col("RANK") <= most).select("COUNTRY_ISO", "RANK", "SEARCH_ES", "SEARCHS", "EXPECTED", "SCORE")


# -- jobs over a folder of Parquet tables ------------------------------------


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    backend = PhraseBookBackend(read_table(spark, tables_dir, "phrase_book"))
    return search_report(read_input(spark, tables_dir, "search_records", heavy=True), read_table(spark, tables_dir, "countries"), backend)


def run_search_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_trends(_report(spark, tables_dir))


def run_typical_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typical_searches(_report(spark, tables_dir))
