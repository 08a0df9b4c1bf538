"""Address parts and rules against plain Python, and how reputation follows a host's pages."""

from __future__ import annotations

import re

import pytest

from shelfstats.llm import hosts

#: Addresses made up for the test.
URLS = ["http://a.net/x", "https://B.Example.NET/en/1?q=/de/", "http://example.com/de/",
        "http://notexample.com/de/", "http://x.org/fr/a#b", "http://x.org", "http://x.net?u=://y",
        "no scheme", "", None, "http://", "://host/p\nq", "http://NET/", "ftp://ÄB.com/É",
        "http://www.example.com/de", "http://example.net/en", "http://u@a.co.uk:80/fr/"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in hosts.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, None))
    return host, path, rule, verdict


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(URLS)],
                                  "page_id int, url string, host string, bad int")
    rows = {r.page_id: r for r in hosts.judge_urls(pages).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == (verdict or "allow")


@pytest.mark.parametrize(("host", "suffix", "domain"), [
    ("a.b.example.com", "com", "example.com"), ("x.shop.co.uk", "co.uk", "shop.co.uk"),
    ("com", "com", "com"), ("", "", ""), ("co.uk", "co.uk", "co.uk")])
def test_registered_domain(spark, host, suffix, domain):
    from pyspark.sql import functions as F
    row = spark.range(1).select(hosts.suffix_of(F.lit(host)).alias("s")) \
        .select("s", hosts.domain_of(F.lit(host), F.col("s")).alias("d")).first()
    assert tuple(row) == (suffix, domain)


def test_reputation_shrinks_towards_the_domain(spark):
    rows = ([("bad.evil.com", True)] * 400 + [("new.evil.com", True)] + [("good.com", False)] * 3000
            + [("new.good.com", True)] + [("other.com", None)])
    got = {r.host: r for r in hosts.host_reputation(
        spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert got["bad.evil.com"].surely_above > 0.9
    assert got["new.evil.com"].surely_above > 0.5
    assert got["new.good.com"].surely_above < 0.1
    assert got["other.com"].pages == 0


def test_empty_table(spark):
    assert hosts.judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0
