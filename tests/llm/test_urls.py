import os

from kairos.llm import urls


def judged(spark, rows, rules=None):
    pages = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], "page_id long, url string, bad boolean, host string")
    got = urls.judge_urls(pages, rules).select("page_id", "judged.*").collect()
    assert len(got) == len(rows)
    return {r.page_id: r for r in got}


def test_parsing_and_rules(spark):
    cases = [
        (None, "", "", None), ("no scheme/x", "", "", None), ("HTTP://Example.ORG", "example.org", "", None),
        ("http://Example.org/ES/x", "example.org", "/ES/x", "org/"), ("https://a.example.org/es/1?q=/de/", "a.example.org", "/es/1", "example.org/es/"),
        ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1"), ("x://myexample.org/es/", "myexample.org", "/es/", "org/"),
        ("http://a.com/de/#x", "a.com", "/de/", "com/de/"), ("http://a.com/fr/http://b.org/", "a.com", "/fr/http://b.org/", "com/fr/"),
        ("http://a.com?x=/de/", "a.com", "", None), ("http://a.com#/de/", "a.com", "", None), ("http://É.com/en/\n", "É.com", "/en/\n", None),
        ("http://deep.net/" + "a/" * 5000, "deep.net", "/" + "a/" * 5000, None),
    ]
    got = judged(spark, [(c[0], None) for c in cases])
    for i, (_, host, path, rule) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (urls.RULES[rule] if rule else got[i].verdict)
        assert got[i].verdict in ("allow", "block")


def test_templates_with_bad_pages_are_blocked(spark):
    rows = [(f"http://h.net/news/{i}", False) for i in range(60)] + [(f"http://h.net/ads/{i}", True) for i in range(60)]
    rows += [(f"http://h.net/user/name{i}x/photo", i % 2 == 0) for i in range(40)]
    rows += [("http://h.net/ads/999.html", None), ("http://h.net/news/77", None), ("http://new.net/", None)]
    got = judged(spark, rows, {})
    assert got[len(rows) - 3].verdict == "block" and got[len(rows) - 2].verdict == "allow"
    assert {got[i].verdict for i in range(60)} == {"allow"} and {got[i].verdict for i in range(60, 120)} == {"block"}
    assert {got[i].template for i in range(120, 160)} == {"/user/*/photo"}


def test_empty_table(spark):
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string, bad boolean")).count() == 0


def test_query_keeps_every_page(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = urls.page_verdicts(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert got.filter("verdict IS NULL").count() == 0


def test_branches_are_told_apart_at_any_depth(spark):
    rows = [(f"http://x.example/a/b/c/d/e/{kind}/{i}.html", kind == "spam") for kind in ("spam", "news") for i in range(100)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "url string, bad boolean"), {}).collect()
    assert len(judged) == 200 and all((r.judged.verdict == "block") == r.bad for r in judged)


def test_similar_siblings_share_an_estimate(spark):
    rows = [(f"http://x.example/{name}/{i}", i < bad) for name, n, bad in (("one", 40, 38), ("two", 40, 36), ("news", 300, 3), ("blog", 40, 0)) for i in range(n)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "url string, bad boolean"), {}).select("url", "judged.*").collect()
    share = {r.url.split("/")[3]: r.bad_share for r in judged}
    assert share["one"] == share["two"] > 0.8 and share["news"] == share["blog"] < 0.1
