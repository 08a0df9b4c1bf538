"""Judging web addresses by rules and by the reputation of their host.

Rules name a host and the start of a path; the longest fitting rule decides.
Where none fits, the host's record does.  Each page counts as a labelled
outcome, bad if a rule blocks it.  The share of bad pages is estimated from
the top down by empirical Bayes: a suffix such as ``com`` starts from the rate
of all pages, a registered domain from its suffix's estimate and a host from
its domain's, each level adding its own pages to a beta prior.  A page is
blocked if its host's rate is above a limit with high certainty, so a host with
few pages follows its domain, and one bad page doesn't block it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstats.llm.storage import stored
from shelfstats.sources.tables import read_table

#: Host, path start and verdict of each rule.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Second-level labels under which, with a two-letter country, names are registered.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
PRIOR_PAGES = 20.0
BAD_RATE = 0.5
DEVIATIONS = 1.645
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or null.

    A rule fits its host and the host's subdomains where the path starts with its own.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [F.when((F.concat(F.lit("."), host).endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in ordered]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, none)


def suffix_of(host: Column) -> Column:
    """The part of a host under which names are registered, such as ``com`` or ``co.uk``."""
    shared = "|".join(SHARED_LABELS)
    two = F.regexp_extract(host, rf"(?:^|\.)((?:{shared})\.[a-z]{{2}})$", 1)
    return F.when(two != "", two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column, suffix: Column) -> Column:
    """The suffix and the one label before it."""
    return F.when(F.instr(suffix, ".") > 0, F.substring_index(host, ".", -3)) \
        .otherwise(F.substring_index(host, ".", -2))


def host_reputation(outcomes: DataFrame, prior_pages: float = PRIOR_PAGES,
                    deviations: float = DEVIATIONS) -> DataFrame:
    """Return ``host, pages, bad_rate, surely_above`` from ``host, bad`` for each labelled page.

    ``surely_above`` is the lower posterior bound of the host's rate of bad
    pages, ``deviations`` standard deviations below its mean.  Outcomes with a
    null ``bad`` are not labelled and don't count.
    """
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("pages"),
                                          F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
             .withColumn("suffix", suffix_of(F.col("host")))
             .withColumn("domain", domain_of(F.col("host"), F.col("suffix"))))
    hosts = stored(hosts, "host-outcomes")

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))

    def shrunk(rows: DataFrame, prior: Column) -> DataFrame:
        return rows.withColumn("rate", (F.col("bad") + prior_pages * prior) / (F.col("pages") + prior_pages))

    domains = summed(hosts, "suffix", "domain")
    suffixes = summed(domains, "suffix")
    everything = Window.partitionBy()
    overall = (F.sum("bad").over(everything) + 1) / (F.sum("pages").over(everything) + 2)
    suffixes = shrunk(suffixes.withColumn("overall", overall), F.col("overall")) \
        .select("suffix", F.col("rate").alias("prior"))
    domains = shrunk(domains.join(suffixes, "suffix"), F.col("prior")) \
        .select("suffix", "domain", F.col("rate").alias("prior"))
    rated = shrunk(hosts.join(domains, ["suffix", "domain"]), F.col("prior"))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + prior_pages + 1))
    return rated.select("host", "pages", F.col("rate").alias("bad_rate"),
                        F.greatest(F.lit(0.0), F.col("rate") - deviations * spread).alias("surely_above"))


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES, bad_rate: float = BAD_RATE) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` and the host's bound, one row for each page.

    A null address, or one without ``://``, has an empty host and path; the
    empty host has a record like any other.  Other columns are ignored.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"))
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    bad = F.coalesce(F.col("fit.verdict") == "block", F.lit(False))
    record = stored(host_reputation(ruled.select("host", bad.alias("bad")))
                    .select("host", "surely_above"), "host-reputation")
    own = F.when(F.col("surely_above") > bad_rate, "block").otherwise("allow")
    return ruled.join(record, "host", "left").select(
        F.col("page_id").alias(page_id), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", own).alias("verdict"), "surely_above")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page's address, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
