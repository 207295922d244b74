import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebill.llm.url_lists import filter_captures, host_of


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize(
    "url, host",
    [
        ("https://User:pw@News.Example.COM:8080/a?b#c", "news.example.com"),
        ("//example.com.", "example.com"),
        ("http://[2001:DB8::1]/", "[2001:db8::1]"),
        ("http://me@[2001:470::9]:80/", "[2001:470::9]"),
        ("mailto:me", None),
        ("", None),
        (None, None),
    ],
)
def test_host(spark, url, host):
    assert spark.createDataFrame([(url,)], "u string").select(host_of(F.col("u"))).first()[0] == host


def test_entries_count_while_they_are_active(spark):
    changes = [
        ("ads", "Example.com", "add", day(10)),
        ("ads", "example.com", "remove", day(20)),
        ("ads", "example.com", "add", day(30)),
        ("spam", "a.example.com", "add", day(0)),
        ("spam", "a.example.com", "add", day(5)),
        ("spam", "gone.org", "add", day(5)),
        ("spam", "gone.org", "remove", day(5)),
        (None, "b.org", "add", day(0)),
    ]
    entries = spark.createDataFrame(changes, "list string, host string, action string, at timestamp")
    urls = ["http://example.com/x", "http://a.example.com", "http://notexample.com", "http://gone.org", "http://b.org", "bad", None]
    rows = [(i, url, day(n), "x") for i, url in enumerate(urls) for n in (0, 9, 10, 19, 20, 30, 99)] + [(9, urls[0], None, "x")]
    got = filter_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, list string"), entries)
    found = {(r.page_id, (r.fetched_at - day(0)).days): (r.list, r.entry) for r in got.where("blocked").collect()}
    ads = ("ads", "example.com")
    want = {(0, n): ads for n in (10, 19, 30, 99)} | {(1, n): ads for n in (10, 19, 30, 99)}
    want |= {(1, n): ("spam", "a.example.com") for n in (0, 9, 20)}
    assert found == want and got.count() == len(rows)
    assert filter_captures(got.where("false"), entries.where("false")).count() == 0


def test_addresses_have_no_parents(spark):
    entries = spark.createDataFrame([("spam", h, "add", day(0)) for h in ("2.3.4", "1.2.3.4", "[2001:db8::1]", "1]")], "list string, host string, action string, at timestamp")
    urls = ["http://1.2.3.4/", "http://9.2.3.4/", "http://[2001:db8::1]/", "http://[2001:470::9]/", "http://a.2.3.4.org/"]
    rows = spark.createDataFrame([(i, url, day(1)) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id for r in filter_captures(rows, entries).where("blocked").collect()} == {0, 2}
