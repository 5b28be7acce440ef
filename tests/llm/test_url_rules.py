import itertools
import re

from seatlens.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("a.example.com", "", "block"), ("a.example.com", "/x", "allow"), ("org", "/", "block"), ("org", "/", "allow"),
]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_url_gets_the_longest_rule(spark):
    hosts = ["com", "example.com", "WWW.Example.com", "b.www.example.com", "xexample.com", "a.example.com", "b.a.example.com", "aa.example.com", "net", "x.net", "org", "É.org", "example.com.", "", "example.com:80", "zz"]
    tails = ["", "/", "/en", "/en/", "/en/a?b=://c.com/", "?q", "#top", "/es/1#x", "/x/y"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)] + [None, "", "no scheme", "http:/x", "://", "a://b://c.com/"]
    pages = spark.createDataFrame([(i, u, "<p>", "clash") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, html string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls + urls[:3])}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), "block").collect()] == [(1, "a.com", "/", None, "block")]
