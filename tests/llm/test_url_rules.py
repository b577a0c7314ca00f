"""URL rules against each rule tried on each URL."""

import os
from itertools import product

import duckdb
import pytest

from paysentinel.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, page_verdicts, url_rule_list


def test_most_specific_rule_decides(spark):
    # Addresses made up for this test.
    rules = [("net", "/", "allow"), ("shop.net", "/a", "block"), ("shop.net", "/a", "allow"), ("b.shop.net", "", "allow"), ("op.net", "/", "block"), ("t", "/aaaaaaaaa", "allow"), (None, "/", "block"), ("", "/", "block"), ("net", None, "block")]
    hosts, paths = ["shop.net", "SHOP.net", "b.shop.net", "c.b.shop.net", "xshop.net", "net", "", "a..net", "shop.net:80"], ["", "/", "/a", "/ab/c?x=/a", "/A", "#/a", "/é/a"]
    urls = [f"http://{h}{p}" for h, p in product(hosts, paths)] + [None, "", "shop.net/a", "ftp://shop.net/a://b", "http://shop.net/a\nb"] * 2
    pages = spark.createDataFrame([(i, u, "mine", "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string, host string")
    found = {r.page_id: r for r in judge_urls(pages, url_rule_list(spark, rules), default="unknown").collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fitting = [(len(h) + len(p or ""), len(h), v == "block", h + (p or ""), v) for h, p, v in rules if h and ("." + host).endswith("." + h) and path.startswith(p or "")]
        best = max(fitting, default=(0, 0, 0, None, "unknown"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *best[3:]), url


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/b")], "page_id long, url string")
    rules = url_rule_list(spark, [("org", "/", "block")])
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.org", "/b", None, "allow")]


@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_page_verdicts_match_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{os.path.join(folder, 'pages.parquet')}')")
        expected = con.execute(PAGE_VERDICTS_SQL).fetchall()
    assert sorted(map(tuple, page_verdicts(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
