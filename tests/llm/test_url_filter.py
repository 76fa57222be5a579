import re

import numpy as np

from rivulet.llm import url_filter
from rivulet.llm.url_filter import DigestArray, filter_urls, questions

# Addresses and rules are made up for the tests.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("bad.org", "", "block"), ("BAD.org", "/é/ok", "allow"), ("twice.org", "/", "allow"),
         ("twice.org", "/", "block"), (None, "/", "block"), ("null.org", None, "block")]
URLS = ["http://a.com/x", "https://WWW.Example.com/en/1?q=/", "http://example.com/en/", "http://m.example.com/en/9#x",
        "http://example.com/en", "http://notexample.com/en/", "http://x.net/es/2", "http://x.net?a=/es/", "http://com",
        "http://bad.org", "ftp://a.bad.org/é/ok/1", "http://bad.org./", "http://twice.org/", "nothing", "", None, "://", "http:///en/",
        "a://b://com/", "http://null.org/1", "x\ny://net/es/" + "z" * 100_000, "http://" + "a." * 3000 + "com/"]


def by_brute_force(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = max((len(h + (p or "")), v, h.lower() + (p or "")) for h, p, v in [("", "", "allow")] + [r for r in RULES if r[0]]
               if not h or (host and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")))
    return host, path, best[2] or None, best[1]


def judged(spark, urls, **options):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return {r.page_id: tuple(r)[1:] for r in filter_urls(pages, rules, **options).collect()}


def test_equals_brute_force(spark, monkeypatch):
    expected = {i: by_brute_force(u) for i, u in enumerate(URLS * 2)}
    assert judged(spark, URLS * 2) == expected
    monkeypatch.setattr(url_filter, "PART_RULES", 2)  # several files
    assert judged(spark, URLS * 2) == expected


def test_no_pages_and_no_rules(spark):
    assert judged(spark, []) == {}
    pages = spark.createDataFrame([("p", "http://a.com/")], "page_id string, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in filter_urls(pages, none, default="block").collect()] == [("p", "a.com", "/", None, "block")]


def test_colliding_keys_are_told_apart():
    texts = [f"rule{i}" for i in range(20)]
    data = DigestArray.layout([i % 3 for i in range(20)], texts, [i % 2 == 0 for i in range(20)])
    array = DigestArray(np.frombuffer(data, np.uint8))
    places = array.find(np.array([i % 3 for i in range(20)] + [1, 7]), texts + ["rule2", "rule1"])
    assert [array.text(p).decode() for p in places[:20]] == texts
    assert [bool(array.blocks[p]) for p in places[:20]] == [i % 2 == 0 for i in range(20)]
    assert places[20:].tolist() == [-1, -1]


def test_specific_questions_come_first():
    assert questions("a.b", "/x", [0, 1, 2, 3]) == ["a.b/x", "a.b/", "a.b", "b/x", "b/", "b"]
