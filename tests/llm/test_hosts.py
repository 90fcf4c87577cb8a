"""Page verdicts against plain Python, on pages and links made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from loganomaly.llm.hosts import host_links, judge_pages, spread

RULES = [("net", "/", "block"), ("good.net", "/en/", "allow"), ("bad.org", "/", "block"), ("org", "/x", "allow"), ("org", "/x", "block")]


def _judge(url: str | None) -> tuple:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].encode().lower().decode(), found[2]) if found else ("", "")
    fit = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fit)[:1:-1] if fit else (None, None))


def test_rules_and_odd_addresses(spark):
    urls = [
        None, "", "no address", "http://", "http:///x", "HTTP://WWW.Good.NET/en/1?x=/de/", "http://good.net/fr/", "http://good.net/en",
        "http://net", "http://net/", "http://internet/", "http://a.org?q=http://b.net/", "http://a.org/xyz#top", "http://a.org/y",
        "http://bad.org/xx", "http://notbad.org/", "//good.net/en/", "http://ÄB.net/ß\n/z", "http://a.org/y", "http://a.org/y",
    ]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host_rules string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r["page_id"]: r for r in judge_pages(pages, rules).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = _judge(url)
        r = found[i]
        assert (r["host"], r["path"], r["rule"], r["host_rules"]) == (host, path, rule, "x"), url
        assert r["verdict"] == (verdict or "allow"), url
    assert judge_pages(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_pages(pages, rules.limit(0)).collect()} == {"allow"}


def test_links_between_hosts(spark):
    html = """<A class=x HREF='https://B.com/1'>1</a><a href="//c.com">2</a><a href=http://b.com/2>3</a>
        <a href="/here">4</a><a href="http://a.com/">5</a><img href="http://d.com/">"""
    pages = spark.createDataFrame([("http://a.com/", html), ("http://a.com/2", html), (None, html), ("http://b.com/", None)], "url string, html string")
    assert {tuple(r) for r in host_links(pages).collect()} == {("a.com", "b.com"), ("a.com", "c.com")}


def test_spreading_equals_the_solved_equations(spark):
    rng = random.Random(8)
    n = 12
    edges = {(i, j) for i, j in ((rng.randrange(n), rng.randrange(n)) for _ in range(30)) if i != j}
    move = np.zeros((n, n))
    for i, j in edges:
        move[j, i] = 1
    start = np.array([[1.0, 0], [0, 1.0], [0.5, 0.25]] + [[0, 0]] * (n - 3))
    forward, backward = move / np.maximum(move.sum(0), 1), (move / np.maximum(move.sum(1, keepdims=True), 1)).T
    want = np.column_stack([np.linalg.solve(np.eye(n) - 0.85 * m, start[:, k]) for k, m in enumerate((forward, backward))])
    links = spark.createDataFrame([(f"h{i}", f"h{j}") for i, j in edges], "source string, target string")
    seeds = spark.createDataFrame([(f"h{i}", *map(float, start[i])) for i in range(3)], "host string, trust double, distrust double")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in spread(links, seeds).collect()}
    assert all(np.allclose(found.get(f"h{i}", (0, 0)), want[i], atol=0.02) for i in range(n))


def test_hosts_are_judged_by_their_links(spark):
    def page(host, *targets):
        return f"http://{host}/", "".join(f'<a href="http://{t}/">go</a>' for t in targets)
    pages = spark.createDataFrame(
        [page("farm.com", "spam.bad.org"), page("ring.com", "farm.com"), page("spam.bad.org"), page("news.com", "blog.com"), page("blog.com")],
        "url string, html string")
    rules = spark.createDataFrame([("bad.org", "/", "block")], "host string, path string, verdict string")
    found = {r["host"]: r["verdict"] for r in judge_pages(pages, rules).collect()}
    assert found == {"farm.com": "block", "ring.com": "block", "spam.bad.org": "block", "news.com": "allow", "blog.com": "allow"}
