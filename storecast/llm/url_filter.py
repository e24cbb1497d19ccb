"""Filtering pages by URL: host and path rules first, then a list of known URLs.

The listed URLs, in canonical form, make a blocked Bloom filter. Only pages that
pass it are joined with the list itself, which removes the false positives, so a
page that is not listed is hardly ever shuffled. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm import bloom
from storecast.llm.exact_dedup import fold_case

#: Query parameters that say where a visitor came from, not which page it is.
TRACKING = "(utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.coalesce(fold_case(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What stands after the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.``, path without a last slash, and the query without tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, f"(^|&){TRACKING}", ""), "^&", "")
    plain = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.when(query == "", plain).otherwise(F.concat(plain, F.lit("?"), query))


def matching_rule(host_: Column, path_: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a host and path, and its verdict; nulls if none does.

    A rule is a verdict and a host with a path, such as ``("block", "example.org/ads/")``.
    It fits the host and its subdomains, on paths that start with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host_ == name) | host_.endswith(f".{name}")) & path_.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Judge every page (page_id, url): returns page_id, host, path, rule, verdict and listed.

    The verdict is that of the longest rule that fits; without one, a page is blocked
    if ``listed`` (url) has its canonical URL and allowed otherwise. Null URLs and
    those without ``://`` have an empty host and path, match no rule and are allowed.
    Each page row comes back once, repeated rows as often as they are there.
    """
    known = (
        listed.select(canonical(F.col("url")).alias("listed_url"))
        .where("listed_url <> ''")
        .withColumn("key", F.xxhash64("listed_url"))
        .groupBy("listed_url", "key")  # finer than the join's key, so that a hot URL can be split there
        .agg(F.lit(True).alias("listed"))
    )
    judged = pages.select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), canonical(F.col("url")).alias("page_url")
    ).withColumn("page_key", F.xxhash64("page_url"))
    judged = bloom.probe(judged, "page_key", bloom.build(known, "key"), "maybe")
    hits = judged.where("maybe").join(known.drop("key"), F.col("page_url") == F.col("listed_url"), "left")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        judged.where("NOT maybe")
        .withColumn("listed", F.lit(False))
        .unionByName(hits.drop("listed_url"))
        .select(
            "page_id", "host", "path", rule.alias("rule"),
            F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
            F.coalesce("listed", F.lit(False)).alias("listed"),
        )
    )
