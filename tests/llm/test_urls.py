"""URL verdicts against a plain scan of all rules."""

from tidewire.llm import urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("a.com", "/de/x", "allow"), ("net", "", "block"), ("net", "", "allow"), (None, "/", "block")]
URLS = [None, "", "no scheme", "http://", "http://Example.ORG/es/1", "https://b.example.org/en/12?x=/es/", "ftp://notexample.org/es/1",
        "http://x.com/fr/", "http://x.a.com/de/xy", "http://x.a.com/de/y", "http://com/de/", "x://net", "x://a.net#/q",
        "http://org", "http://org?/", "://org/", "http://a://org/es/", "http://ÄÉ.org/", "http://" + "a." * 3000 + "org/" + "p" * 50_000]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES
            if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts_match_a_plain_scan(spark, small_dir):
    stored = [r[0] for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("url").collect()]
    rows = [(u, "clash") for u in (*URLS, *URLS, *stored)]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = urls.judge_urls(spark.createDataFrame(rows, "url string, rule string"), rules).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.url, r.host, r.path, r.rule, r.verdict) for r in got), key=key) == sorted(((u, *plain(u)) for u, _ in rows), key=key)


def test_no_rules_and_no_rows(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert urls.judge_urls(pages, rules).first().verdict == "allow"
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
