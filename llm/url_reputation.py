"""URL filter: explicit rules first, then the empirical-Bayes reputation of the host.

Labelled page outcomes are counted for each host, registered domain and suffix.
A beta-binomial prior shrinks the share of bad pages of a domain towards its
suffix and that of a host towards its domain, so a host with few labelled pages
is judged mostly by its neighbours. A page goes when the lower bound of its
host's share of bad pages is above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table

#: (verdict, host and path start); a rule holds for the host and its subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Labelled pages that the level above is worth.
PRIOR_PAGES = 20.0
#: Share of bad pages expected of a suffix before any label.
FIRST_SHARE = 0.1
#: Standard deviations from the mean to the bound, and the highest share of bad pages at that bound.
DEVIATIONS, LIMIT = 1.645, 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def _shrunk(bad: str, n: str, prior: Column) -> Column:
    return (F.col(bad) + PRIOR_PAGES * prior) / (F.col(n) + PRIOR_PAGES)


def host_reputation(pages: DataFrame) -> DataFrame:
    """(host, bad_share, bad_share_bound) from pages (host, bad), where a null ``bad`` is no label.

    Hosts are summed before they are joined, so a hot host costs one row. The
    registered domain is a host's last two labels and the suffix its last one.
    Without any label, all shares are FIRST_SHARE and no bound exceeds the limit.
    """
    bad = F.col("bad").cast("long")
    hosts = pages.groupBy("host").agg(F.count(bad).alias("n"), F.coalesce(F.sum(bad), F.lit(0)).alias("bad"))
    hosts = hosts.select(
        "*", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix")
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("domain_n"), F.sum("bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_bad").alias("suffix_bad"))
    suffixes = suffixes.select("suffix", _shrunk("suffix_bad", "suffix_n", F.lit(FIRST_SHARE)).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", _shrunk("domain_bad", "domain_n", F.col("suffix_share")).alias("domain_share")
    )
    share = _shrunk("bad", "n", F.col("domain_share"))
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + PRIOR_PAGES + 1))
    return hosts.join(domains, "domain").select(
        "host", share.alias("bad_share"), (share - DEVIATIONS * deviation).alias("bad_share_bound")
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page, and its host's bound.

    Takes page_id and url; other columns are ignored. The longest rule that fits
    decides. Its verdicts are also the labels the reputation is learned from: a
    page that a rule blocks is bad, any other page stood unblocked and is good.
    A null url, or one without a host, has an empty host with the reputation of such pages.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(pages.select("host", F.coalesce(F.col("found.verdict") == "block", F.lit(False)).alias("bad")))
    by_host = F.when(F.col("bad_share_bound") > LIMIT, "block").otherwise("allow")
    return pages.join(known, "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "bad_share_bound"
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every crawled page."""
    return judge_urls(table(spark, data_dir, "pages"))
