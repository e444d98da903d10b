from urllib.parse import urlsplit

from dqloop.llm.url_filter import host, judge, labelled_urls, path, train

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
# Made-up urls.
URLS = [
    "https://a.example.net/en/3", "http://EXAMPLE.net/de/3", "http://other.net", "http://internet/en/", "https://x.example.com/de/1?q=1",
    "https://x.example.com/en/1#top", "http://site.org/fr/", "http://site.org/fr", "no scheme", "", None, "x://", "http://h?q=a://b/c", "http://É.org/fr/1",
    "http://best-cheap-pills.example.com/en/1", "https://www.casino-bonus.example.org/en/7", "https://blog.library.example.org/en/7",
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    ends = lambda text, stops: min([text.index(c) for c in stops if c in text], default=len(text))
    h = rest[: ends(rest, "/?#")]
    p = rest[len(h) :]
    p, h = p[: ends(p, "?#")], "".join(c.lower() if c.isascii() else c for c in h)
    fits = [r for r in RULES if (h == r[1] or h.endswith("." + r[1])) and p.startswith(r[2])]
    return h, p, max(fits, key=lambda r: len(r[1] + r[2]), default=None)


def test_rules_and_model(spark):
    rows = [(i, u, "old") for i, u in enumerate(URLS)]
    frame = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    found = {r.page_id: r for r in judge(frame, RULES, train(labelled_urls(spark))).collect()}
    for i, url in enumerate(URLS):
        h, p, rule = plain(url)
        assert (found[i].host, found[i].path, found[i].rule) == (h, p, rule and rule[1] + rule[2])
        if rule:
            assert found[i].verdict == rule[0]
    assert [found[i].verdict for i in (14, 15, 16)] == ["block", "block", "allow"]
    assert judge(frame.limit(0), RULES, train(labelled_urls(spark))).collect() == []


def test_host_agrees_with_the_standard_library(spark):
    frame = spark.createDataFrame([(u,) for u in URLS if u and u.startswith("http")], "url string")
    for r in frame.select("url", host("url").alias("h"), path("url").alias("p")).collect():
        assert (r.h, r.p) == (urlsplit(r.url).netloc.translate({c: c + 32 for c in range(65, 91)}), urlsplit(r.url).path)


def test_held_out_accuracy(spark):
    labelled = labelled_urls(spark)
    rows = sorted(labelled.collect(), key=lambda r: r.url)
    train_rows, test_rows = [r for i, r in enumerate(rows) if i % 4], rows[::4]
    model = train(spark.createDataFrame(train_rows))
    found = {r.url: r.verdict for r in judge(spark.createDataFrame(test_rows), [], model).collect()}
    right = sum(found[r.url] == ("block" if r.label else "allow") for r in test_rows)
    assert right >= 0.65 * len(test_rows)
