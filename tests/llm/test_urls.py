"""URL verdicts against a plain loop over the rules, and cascades against sets."""

from minekit.llm.urls import RULES, cascade, contains, host_and_path, judge_urls
from pyspark.sql import functions as F

URLS = [None, "", "no scheme/es/", "://", "http://", "HTTP://WWW.Example.ORG/es/1?x=/en/1", "http://example.org/en/12", "http://example.org/en/2",
        "http://example.org", "http://org/", "http://notexample.org/es/", "https://a.b.c.com/fr/x#y", "x://com/de/", "x://com/DE/", "http://com?/de/",
        "http://example.org#/es/", "a://b://example.org/es/", "http://É.com/de/é", "http://example.org./es/", "http://example.net/de/", "http://" + "a." * 3000 + "org/x", "x://y.com/de/\n?q"]


def expected(url, rules=RULES):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_a_loop_over_the_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 3)], "page_id long, url string, host string")
    for r in judge_urls(pages).collect():
        assert tuple(r.judged) == expected(r.url), r.url


def test_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages).collect() == []
    one = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert tuple(judge_urls(one, rules=[]).first().judged) == ("a.org", "/", None, "allow")


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 23 == 0).alias("listed"))
    levels = cascade(keys)
    assert len(levels) > 2
    assert keys.where(contains(levels, F.col("key")) != F.col("listed")).count() == 0


def test_host_and_path_are_native(spark):
    host, path = host_and_path(F.col("url"))
    plan = spark.createDataFrame([("x://Y/z",)], "url string").select(host, path)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
