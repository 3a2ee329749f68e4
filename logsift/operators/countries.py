"""Country lookups: the report's join and the checks on the country table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.joins import join_lookup


def join_countries(
    records: DataFrame,
    countries: DataFrame,
    country: str = "COUNTRY",
    extra: tuple[str, ...] = (),
    known_small: bool = False,
) -> DataFrame:
    """Inner equi-join of search rows to country codes on the exact country name.

    Case, spaces and accents count and null matches nothing. Each matching
    countries row yields one output row, so repeated or ambiguous names
    multiply search rows. Output: every ``records`` column plus COUNTRY_ISO
    (and the ``extra`` columns of ``countries``). ``known_small`` says the
    caller has already checked the country table's size.
    """
    lookup = countries.select(F.col(country).alias("__country"), "COUNTRY_ISO", *extra).where(
        F.col("__country").isNotNull()
    )
    cond = records[country] == F.col("__country")
    # A caller that has already bounded the country table broadcasts it as is.
    joined = records.join(F.broadcast(lookup), cond, "inner") if known_small else join_lookup(records, lookup, cond, "inner")
    return joined.select(*[records[c] for c in records.columns], F.col("COUNTRY_ISO"), *extra)


def unmatched_countries(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Country names of the log with no code, and the rows and searches lost.

    Grouping runs before the anti-join, so the join sees one row per name.
    """
    per_name = records.groupBy("COUNTRY").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.coalesce(F.sum("SEARCHS"), F.lit(0).cast("decimal(38,0)")).alias("SEARCHS_TOTAL"),
    )
    names = countries.select("COUNTRY").where(F.col("COUNTRY").isNotNull()).distinct()
    matched = join_lookup(per_name, names.withColumnRenamed("COUNTRY", "__c"), F.col("COUNTRY") == F.col("__c"), "left_anti")
    return matched.select("COUNTRY", "ROWS", F.col("SEARCHS_TOTAL").cast("decimal(38,0)").alias("SEARCHS_TOTAL"))


def country_code_conflicts(countries: DataFrame) -> DataFrame:
    """Codes with several names and names with several codes.

    Over distinct non-null (name, code) pairs. OTHERS is sorted by code point.
    """
    pairs = countries.where(F.col("COUNTRY").isNotNull() & F.col("COUNTRY_ISO").isNotNull()).select(
        "COUNTRY", "COUNTRY_ISO"
    ).distinct()

    def side(kind: str, value: str, other: str) -> DataFrame:
        return (
            pairs.groupBy(value)
            .agg(F.array_sort(F.collect_set(other)).alias("OTHERS"))
            .where(F.size("OTHERS") >= 2)
            .select(F.lit(kind).alias("KIND"), F.col(value).alias("VALUE"), "OTHERS")
        )

    return side("code_with_names", "COUNTRY_ISO", "COUNTRY").unionByName(side("name_with_codes", "COUNTRY", "COUNTRY_ISO"))
