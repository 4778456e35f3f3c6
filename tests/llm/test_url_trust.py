"""URL rules against a plain version, and trust and distrust on a small link graph made up here."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shoplens.llm.url_trust import RULES, host_links, judge_urls

URLS = [
    None, "", "no host", "http://a.com", "http://a.com/x?y#z", "HTTP://WWW.Example.COM/en/1", "http://m.example.com/en/1", "http://example.com/EN/",
    "https://x.net/es/", "https://x.net/es", "http://notcom/", "http://com/", "//a.com/", "x://y://z.net/fr/", "http://É.net/fr/a\nb", "http://b.com?q=/en/",
    "http://a.example.com:80/en/", "http://x.net/fr/1", "http://x.net/de/1", "http://x.net/fr/2", "http://.net/es/", "http://a.com/x?y#z",
]


def plain(url):
    rest = (url or "").split("://", 1)
    if len(rest) < 2:
        return "", "", None, None
    host = re.split("[/?#]", rest[1])[0]
    path = re.split("[?#]", rest[1][len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fit = [(len(r.host + r.path), r.host + r.path, r.verdict) for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, *(max(fit)[1:] if fit else (None, None))


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(URLS)], "page_id long, url string, html string").withColumn("trust", F.lit("x"))
    rows = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == (verdict or rows[i].verdict) and rows[i].verdict in ("allow", "block")
    assert rows[18].verdict == "block"  # most pages of that host are blocked
    assert rows[0].verdict == rows[10].verdict == "allow"


def test_links_carry_trust_forward_and_distrust_backward(spark):
    link = lambda *urls: " ".join(f'<a HREF="{u}">' for u in urls) + ' <img src=/local.png>'
    pages = spark.createDataFrame([
        (1, "http://good.com/", link("http://friend.org/a")), (2, "http://friend.org/", None), (3, "http://bad.net/es/", link("http://victim.org/")),
        (4, "http://farm.org/", link("http://bad.net/es/", "http://BAD.net/fr/")), (5, "http://victim.org/", ""), (6, "http://blog.farm.org/", ""),
    ], "page_id long, url string, html string")
    rows = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert {i: r.verdict for i, r in rows.items()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "block"}
    assert rows[2].trust > 0.8 and not rows[5].distrust


def test_links_with_and_without_scheme(spark):
    html = """<a href="//Cdn.org/a://b.org/"> <img src=//cdn.org?x> <a href='https://c.org/'> <a href="/d//e.org"> <a href="///f"> <a href="//a.org/">"""
    pages = spark.createDataFrame([("a.org", html)], "host string, html string")
    links = host_links(pages, pages.select("host")).collect()
    assert {(r.source, r.target): r.links for r in links} == {("a.org", "cdn.org"): 2, ("a.org", "c.org"): 1}


def test_links_alone_block_no_host(spark):
    link = lambda *hosts: " ".join(f"<a href=http://{h}/>" for h in hosts)
    # One page in five is blocked by a rule on both hosts, one of which lies under the other; next to them, on hosts without links.
    hosts = {"shop.net": "", "www.shop.net": "", "alone.net": "", "a.net": link("b.net", "c.net"), "b.net": link("a.net", "c.net"), "c.net": link("a.net", "b.net")}
    rows = [(f"http://{h}/{'es' if k == 0 else 'de'}/{k}", html) for h, html in hosts.items() for k in range(5)]
    # No rule speaks of these two. A quarter of the links to a blocked host come from the first.
    rows += [("http://quiet.org/", link("bad.net")), ("http://www.quiet.org/", ""), ("http://bad.net/es/", "")]
    rows += [(f"http://other{k}.org/", link("bad.net")) for k in range(3)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    found = judge_urls(pages, RULES).collect()
    assert {r.host for r in found if r.verdict == "block" and not r.rule} == set()
    distrust = {r.host: r.distrust for r in found}
    assert all(abs(distrust[h] - 0.2) < 0.01 for h in hosts)
    assert distrust["bad.net"] == 1 and abs(distrust["quiet.org"] - 0.85 / 4) < 0.01


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
