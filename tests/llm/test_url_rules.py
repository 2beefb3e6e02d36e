"""URL verdicts against the rules' plain meaning."""

import re

from postlens.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("a.org", "/x", "block"), ("a.org", "/x", "allow"), ("a.org", "/x", "allow")]
URLS = [None, "", "no address", "http://Example.COM/en/1?q=/", "https://www.example.com/en/", "http://m.www.example.com/en/a/b/c", "x://com",
        "http://com/", "http://badexample.com/en/x", "http://q.net/es/1", "http://q.net/es", "http://q.net/de/es/", "http://a.org/x",
        "http://a.org/x/y", "http://a.org/x#t", "http://user:1@b.com:80/", "http://" + "a." * 300 + "com/" + "b/" * 500, "a://b.com/://c.net/es/"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h))
            and (path.startswith(p) if p.endswith("/") else path == p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_verdicts(spark):
    rows = [(i, u, "kept") for i, u in enumerate(URLS + URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES + [(None, "/", "block")], "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == len(rows) and {r.host for r in found} == {"kept"}
    for r in found:
        assert tuple(r.judged) == plain(r.url), r.url
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).where("judged.verdict = 'allow'").count() == len(rows)
