import os

import duckdb

from appmotif.llm.urls import BLOCKED_WORDS, RULES, URL_RULES_SQL, filter_urls, page_urls


def judge(url, rules):
    """Plain Python version: host, path, longest rule and verdict."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = "".join(c.lower() if c < "\x80" else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    if fits:
        verdict, rule_host, rule_path = max(fits, key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0]))
        return host, path, rule_host + rule_path, verdict
    words = "".join(c if "a" <= c <= "z" else " " for c in host).split()
    return host, path, None, "block" if not host or set(words) & set(BLOCKED_WORDS) else "allow"


URLS = [None, "", "no address", "http://", "https://org/", "http://org", "http://Sub.Example.ORG/es/x?a=/b", "http://xorg/",
        "http://notexample.org/es/", "http://example.org/en/12#://com/de/", "a://b://example.org/es/", "HTTP://COM/fr",
        "http://x.com/de/?q", "http://x.com?/de/", "http://casino-win.example.net/", "http://casinowin.net/", "http://É.org/É",
        "http://x.org\n/es/", "http://" + "a." * 5000 + "org/" + "p" * 50000, "http://.org/", "http://org./", "ftp://u:p@example.org:80/es/"]


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)] + [(4, URLS[4], "x", "y"), (None, None, None, None)],
                                  "page_id long, url string, host string, rule string")
    # Two rules of one length, one rule with both verdicts, and rules with a null.
    more = RULES + [("allow", "b.c", "/xy"), ("block", "a.b.c", "/"), ("allow", "x.com", "/de/"), ("block", "x.com", "/de/")]
    rules = spark.createDataFrame(more + [("block", None, "/"), (None, "com", "/")], "verdict string, host string, path string")
    rows = filter_urls(pages, rules).collect()
    assert len(rows) == len(URLS) + 1
    for row in rows:
        want = judge(URLS[row.page_id] if row.page_id is not None else None, more)
        assert (row.host, row.path, row.rule, row.verdict) == want
    one = spark.createDataFrame([(1, "http://a.b.c/xyz")], "page_id long, url string")
    assert filter_urls(one, rules).first().rule == "a.b.c/" and filter_urls(one.where("false"), rules).count() == 0
    assert filter_urls(one, rules.where("false")).first().verdict == "allow"


def test_pages(spark, small_dir):
    rows = {r.page_id: r for r in page_urls(spark, small_dir).collect()}
    db = duckdb.connect()
    db.sql(f"CREATE VIEW pages AS FROM '{os.path.join(small_dir, 'pages.parquet')}'")
    want = db.sql(URL_RULES_SQL).fetchall()
    assert len(rows) == len(want) == db.sql("SELECT count(*) FROM pages").fetchall()[0][0]
    for page, host, path, rule, verdict in want:
        row = rows[page]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or judge("x://" + host + path, [])[3])


def test_plan_has_no_python(spark, small_dir):
    plan = page_urls(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "html" not in plan.split("== Physical Plan ==")[1]
