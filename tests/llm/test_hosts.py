"""URL rules and the link graph on invented pages."""

import numpy as np

from sellerlens.llm.hosts import judge_urls, spread

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SCHEMA = "page_id long, url string, html string, host string, verdict string"


def judged(spark, pages):
    rows = [(i, url, html, "clash", "clash") for i, (url, html) in enumerate(pages)]
    return {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}


def test_the_longest_fitting_rule_wins(spark):
    urls = ["http://a.NET/x", "https://www.Example.net/en/1?q#f", "http://example.net/de/", "http://badexample.com/de/", "x://example.com/de/z", "http://b.org/fr/", "http://b.org?/fr/", "http://a.net", None, "nothing", "a://b://c/"]
    got = judged(spark, [(u, None) for u in urls])
    assert [got[i].rule for i in range(len(urls))] == ["net/", "example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None, None, None, None]
    assert (got[1].host, got[1].path, got[6].host, got[6].path) == ("www.example.net", "/en/1", "b.org", "")
    assert (got[8].host, got[9].path, got[10].host, got[10].path) == ("", "", "b:", "//c/")


def test_links_carry_trust_forward_and_distrust_back(spark):
    got = judged(spark, [
        ("http://good.org/fr/", '<a href="https://liked.com/x"><A HREF=//liked.com>'),
        ("http://liked.com/", '<a href="http://bad.net/">'),
        ("http://bad.net/", '<a href="http://victim.com/">'),
        ("http://spam.com/", "<a class=x href='http://worse.net/?a'>"),
        ("http://far.com/", "<a href=http://spam.com>"),
        ("http://victim.com/", None),
        ("http://worse.net/", None),
    ])
    assert [got[i].verdict for i in range(6)] == ["allow", "allow", "block", "block", "block", "allow"]


def test_distrust_reaches_every_host_that_links_to_a_blocked_one(spark):
    farm = [(f"http://farm{i}.com/", "<a href=http://bad.net/>") for i in range(1000)]
    mostly_good = "<a href=http://bad.net/>" + "".join(f"<a href=http://fine{i}.com/>" for i in range(9))
    got = judged(spark, [*farm, ("http://bad.net/", None), ("http://blog.com/", mostly_good)])
    assert {got[i].verdict for i in range(1000)} == {"block"}
    assert got[1001].verdict == "allow"


def test_ranks_solve_their_equation(spark):
    draw = np.random.default_rng(5)
    share = draw.random((6, 6)) * (draw.random((6, 6)) < 0.5)
    share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-9)
    edges = spark.createDataFrame([(str(i), str(j), float(share[i, j])) for i, j in zip(*np.nonzero(share))], "host string, target string, share double")
    ranks = spread(edges, spark.createDataFrame([("0", 1.0), ("3", 0.5)], "host string, seed double"), 0.3, 1e-9)
    want = np.linalg.solve(np.eye(6) - 0.7 * share.T, 0.3 * np.array([1, 0, 0, 0.5, 0, 0]))
    got = {r.host: r["rank"] for r in ranks.collect()}
    assert np.allclose([got.get(str(i), 0.0) for i in range(6)], want, atol=1e-6)


def test_ranks_of_hosts_that_link_to_each_other_settle(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "host string, target string, share double")
    ranks = spread(edges, spark.createDataFrame([("a", 1.0)], "host string, seed double"), 0.15, 1e-5)
    assert {r.host: round(r["rank"], 3) for r in ranks.collect()} == {"a": 0.541, "b": 0.459}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
