"""URL filtering by written rules and by path templates learned per host.

Rules decide the urls they fit. The other urls are judged by a tree of their
host's parent domains, the host and its path prefixes, in which segments that
vary (numbers, or a position with many values) are wildcards. From the leaves
upwards, a branch whose labelled share of bad urls does not differ from its
parent's is merged into it. A template is rejected when nearly all of its
labelled urls are bad, and there are enough of them.

The urls that rules decide serve as labels, and labelled pages may be added. A
rule is one decision however many urls it fits, and says little about urls that
its author left out, so it counts as one labelled url of each branch.

Rules alone are too few to reject a template. The words of a url are evidence of
its own: those that name a topic nobody wants in training data count as bad, and
the other open urls of the same branch as good. One such word decides nothing; a
branch in which nearly all urls have one is rejected, with its urls that have none.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.saved import saved
from logsift.session import read_table

# Verdict, host and path. A rule fits its host and all subdomains, and paths that start with its own.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

# Words that name unwanted topics. They count as whole words only, so that "adsorption" or "Essex" are none.
WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "jackpot", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")


def rule_for(host: Column, path: Column, rules: tuple) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith(f".{r[1]}")) & path.startswith(r[2])
    named = lambda r: F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict"))
    return reduce(lambda rest, r: F.when(fits(r), named(r)).otherwise(rest), ordered[::-1], F.lit(None))


def branches(host: Column, segments: Column) -> Column:
    """The branches that hold a url, from its whole path up to the host and its parent domains of two names or more."""
    paths = F.transform(F.sequence(F.size(segments), F.lit(0), F.lit(-1)), lambda k: F.concat_ws("/", host, F.slice(segments, F.lit(1), k)))
    names = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(2), F.size(names) - 1), lambda k: F.concat_ws(".", F.slice(names, k, F.size(names))))
    return F.when((F.size(names) > 2) & ~host.rlike(r"^[\d.]+(:\d+)?$"), F.concat(paths, parents)).otherwise(paths)


def filter_urls(pages: DataFrame, rules: tuple = RULES, labels: DataFrame | None = None, many: int = 20, purity: float = 0.8, weight: float = 5.0, words: tuple = WORDS) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (page_id, url; other columns are ignored).

    Returns one row per row: page_id, host, path, rule, verdict (allow or block)
    and template, the branch that the url is judged by, or null if none that
    holds it has a label. ``labels`` (page_id, bad) may add labelled pages, which
    count more than the ``words`` (lower case, letters only) of their urls. A
    position with over ``many`` different segments is a wildcard. A template is
    blocked if bad / (labelled + ``weight``) is at least ``purity``, so never
    without evidence and whatever other hosts hold. Null urls and those without
    ``://`` have an empty host and path.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    part = lambda k: F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", k)
    cut = pages.select("page_id", F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"), part(2).alias("path"))
    ruled = cut.withColumn("r", rule_for(F.col("host"), F.col("path"), rules)).select("*", "r.*").drop("r")
    bad = (F.col("verdict") == "block").cast("int")
    told = F.lit(False)
    if labels is not None:
        own = labels.where("page_id is not null").groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("labelled_bad"))
        ruled = ruled.join(own, "page_id", "left")
        bad, told = F.coalesce(bad, "labelled_bad"), F.col("labelled_bad").isNotNull()
    plain = F.regexp_replace(F.regexp_replace("path", r"^/|/$", ""), r"\d+", "*")
    worded = F.lower(F.concat_ws("/", "host", "path")).rlike(rf"(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})") if words else F.lit(False)
    rows = saved(ruled.select("page_id", "host", "path", "rule", "verdict", bad.alias("bad"), plain.alias("plain"), (worded & ~told).alias("worded")), "urls")

    # The tree: labels per host and path, in which positions that vary too much become wildcards, then one row per branch.
    # A url with an unwanted word is a label by itself, whether or not a rule fits it.
    evidence = rows.select("host", "plain", "worded", F.when(~F.col("worded"), F.col("rule")).alias("rule"), F.when(F.col("worded"), 1).otherwise(F.col("bad")).alias("bad"))
    leaves = saved(evidence.groupBy("host", "plain", "rule").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"), F.count_if("worded").alias("worded"), F.count_if(F.col("bad").isNull()).alias("others")), "urls")
    spread = leaves.select("host", F.posexplode(F.split("plain", "/")).alias("at", "segment")).groupBy("host", "at").agg(F.approx_count_distinct("segment").alias("n"))
    wide = spread.where(F.col("n") > many).groupBy("host").agg(F.collect_list("at").alias("wide"))
    segments = F.transform(F.split("plain", "/"), lambda segment, at: F.when(F.array_contains("wide", at), "*").otherwise(segment))
    held = leaves.join(wide, "host", "left").withColumn("branches", branches(F.col("host"), segments))
    tree = saved(held.select("*", F.posexplode("branches").alias("level", "branch")).select("host", "plain", "rule", "n", "bad", "worded", "others", "level", "branch", F.get("branches", F.col("level") + 1).alias("parent")), "urls")
    by_rule = tree.groupBy("branch", "parent", "rule").agg(*(F.sum(c).alias(c) for c in ("n", "bad", "worded", "others")))
    once = lambda c: F.sum(F.when(F.col("rule").isNull(), F.col(c)).otherwise(F.least(c, F.lit(1)))).alias(c)
    labelled = by_rule.groupBy("branch", "parent").agg(once("n"), once("bad"), F.sum("worded").alias("worded"), F.sum("others").alias("others"))
    good = F.when(F.col("worded") > 0, F.col("others")).otherwise(0)
    counts = saved(labelled.select("branch", "parent", (F.col("n") + good).alias("n"), F.coalesce("bad", F.lit(0)).alias("bad")).where("n > 0"), "urls")
    # A branch stays apart from its parent if their shares lie two standard errors apart.
    above = counts.select(F.col("branch").alias("parent"), (F.col("bad") / F.col("n")).alias("share"))
    apart = F.abs(F.col("bad") - F.col("share") * F.col("n")) > 2 * F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) * F.col("n"))
    templates = counts.join(above, "parent", "left").where(F.col("parent").isNull() | apart).select("branch", (F.col("bad") / (F.col("n") + weight) >= purity).alias("impure"))
    judged = tree.join(templates, "branch").groupBy("host", "plain").agg(F.min(F.struct("level", "branch", "impure")).alias("template"))
    found = rows.join(judged, ["host", "plain"], "left")
    return found.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("template.impure"), "block").otherwise("allow")).alias("verdict"), F.col("template.branch").alias("template"))


def run_filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the url of every page."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
