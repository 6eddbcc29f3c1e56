"""Main texts of web pages. All pages are made up for these tests."""

import random

from kairos.llm.articles import common_lines, extract_main_text, page_lines

SCHEMA = "page_id long, url string, html string"


def texts(spark, rows, schema=SCHEMA):
    return {row["page_id"]: row["main_text"] for row in extract_main_text(spark.createDataFrame(rows, schema)).collect()}


def longest(a, b):
    """Length of the longest common subsequence, by its definition."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines_are_a_longest_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        a = rng.sample(range(40), rng.randint(0, 25))
        b = rng.sample(range(40), rng.randint(0, 25))
        found = common_lines(a, b)
        assert [x for x in a if x in found] == [x for x in b if x in found]
        assert len(found) == longest(a, b)


def test_only_the_article_is_kept():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><p>Site</p></header>
      <nav><ul><li>Home</ul></nav><form><article><header><h1>A &amp; B</h1></header><script>if (a<b) "</p>"</script>
      <p>One\n  <b>two</b>three<br>four<p>five<div class="cookie-notice"><div>We use</div> cookies</div>six
      <aside>Also read</aside><section id="comments"><p>First!</p></section></article><p>beside</p></form><footer>End</footer>"""
    assert page_lines(page) == (["A & B", "One twothree", "four", "five", "six"], True)
    assert page_lines(None) == page_lines("") == ([], False)
    assert page_lines("<p>cut off</p><arti") == (["cut off"], False)
    assert page_lines("<nav>never closed<main>text") == (["text"], True)


def test_lines_shared_with_the_nearest_pages_are_deleted(spark):
    page = lambda i: f"<div>Top of the site</div><p>Story {i} tells of matter {i * 7} and of nothing else at all</p><div>Call us</div>"
    rows = [(i, f"http://a.example/{i:03d}", page(i)) for i in range(1200)] + [(-1, "http://b.example/001", page(1))]
    got = texts(spark, rows)
    assert all(got[i] == f"Story {i} tells of matter {i * 7} and of nothing else at all" for i in range(1200))
    assert got[-1].startswith("Top of the site")


def test_named_articles_lose_only_what_many_neighbours_repeat(spark):
    quoted = {5, 6, 30}
    page = lambda i: (f"<article><p>Story {i} tells of matter {i * 7} and more of it than before</p><p>Follow our news</p>"
                      + "<p>To be or not to be</p>" * (i in quoted) + "</article>")
    got = texts(spark, [(i, f"http://a.example/{i:03d}", page(i)) for i in range(40)])
    for i in range(40):
        assert got[i] == f"Story {i} tells of matter {i * 7} and more of it than before" + " To be or not to be" * (i in quoted)


def test_copies_keep_their_text(spark):
    page = "<article><p>The same story under many addresses</p></article>"
    got = texts(spark, [(i, f"http://a.example/{i:03d}", page + "<!-- %d -->" % i) for i in range(50)])
    assert set(got.values()) == {"The same story under many addresses"}


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "no address", "<p>text</p>", None), (None, "http://a.example/", "", "y"),
            (None, "http://a.example/", "", "y"), (3, "http://a.example/long", "<p>" + "word " * 200_000 + "</p>", "z")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")
    got = extract_main_text(frame.selectExpr("*", "1 as host", "2 as page", "3 as template", "4 as row"))
    assert got.columns == ["page_id", "url", "host", "page", "template", "row", "main_text"]
    found = sorted((row["page_id"] or 0, len(row["main_text"])) for row in got.collect())
    assert found == [(0, 0), (0, 0), (1, 0), (2, 4), (3, 999_999)]
    assert extract_main_text(frame.limit(0)).count() == 0
