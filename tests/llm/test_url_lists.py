"""Listings at fetch time against brute force, on URLs and entries made up for the test."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnmart.llm.url_lists import listed_captures, url_host

DAY = datetime(2024, 1, 1)


@pytest.mark.parametrize("url,host", [
    ("http://A.Example.com/x", "a.example.com"), ("https://me:pw@b.org:80?q", "b.org"), ("c.org/x", ""), (None, ""),
    ("ftp://d.net.", "d.net"), ("http:///x", ""), ("", "")])
def test_hosts(spark, url, host):
    assert spark.createDataFrame([(url,)], "url string").select(url_host(F.col("url"))).first()[0] == host


def test_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    domains = ["com", "a.com", "b.a.com", "c.org", "D.org"]
    entries = [(domains[rng.integers(5)], ["spam", "adult"][rng.integers(2)], bool(rng.integers(2)), DAY + timedelta(days=int(rng.integers(60))))
               for _ in range(80)] + [(None, "spam", True, DAY), ("c.org", None, True, DAY), ("c.org", "spam", None, DAY), ("c.org", "spam", True, None)]
    captures = [(i, f"http://{['x.b.a.com', 'a.com', 'c.org', 'd.org', 'e.net'][rng.integers(5)]}/{i}", DAY + timedelta(days=int(rng.integers(70))))
                for i in range(300)] + [(900, None, DAY), (901, "http://a.com", None), (902, "none", DAY)]

    def categories(url, at):
        host, found = (url or "").partition("://")[2].partition("/")[0], set()
        for category in ("spam", "adult"):
            for domain in {d.lower() for d, *_ in entries if d}:
                past = [(t, not on) for d, c, on, t in entries if d and d.lower() == domain and c == category and on is not None
                        and t is not None and at is not None and t <= at]
                if past and not max(past)[1] and f".{host}".endswith(f".{domain}"):
                    found.add(category)
        return sorted(found)

    found = listed_captures(spark.createDataFrame([(*c, "x") for c in captures], "capture_id long, url string, fetched_at timestamp, domain string"),
                            spark.createDataFrame(entries, "domain string, category string, listed boolean, changed_at timestamp"))
    got = {r.capture_id: r.categories for r in found.collect()}
    assert got == {i: categories(url, at) for i, url, at in captures}
    assert 50 < sum(map(bool, got.values())) < 300
