import random

import numpy as np

from headway.llm import pages
from headway.llm.pages import ARTICLE, CHROME, OPEN, extract_text, shared_lines, text_lines, url_key

MENU = '<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="box">Site of the year</div>'
ARTICLE_PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>' + MENU
    + '<div class="ad">Buy</div><article><header><h1>Head &amp; more</h1></header><p>One <b>bo</b>ld\n line<br>next<p>Two &lt;b&gt; &#233;'
    '<div id="comments"><p>First!</p></div><form><p>Mail</p></form><!-- x <p>no</p> --><p>Site of the year</p></article><footer>&copy; me</footer>'
)


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r["page_id"]: r["text"] for r in extract_text(pages).collect()}


def test_article_without_chrome(spark):
    wanted = "Head & more\nOne bold line next\nTwo <b> é\nSite of the year"
    rows = [(1, "http://h.org/a/1", ARTICLE_PAGE, "x"), (2, "http://h.org/a/2?x=1", ARTICLE_PAGE, "x"), (3, None, ARTICLE_PAGE, "x")]
    assert texts(spark, [*rows, (4, "http://h.org/b", None, None), (5, "http://h.org/b", "", None)]) == {1: wanted, 2: wanted, 3: wanted, 4: "", 5: ""}


def test_pages_without_article_lose_what_the_nearest_page_shares(spark):
    page = "<body>{}<div>Welcome</div><p>Text {}</p><div>Imprint</div></body>"
    rows = [(k, f"https://h.org/news/{k}.html", page.format(MENU, k), None) for k in range(30)] + [(99, "https://other.org/", page.format("", 99), None)]
    found = texts(spark, rows)
    assert all(found[k] == f"Text {k}" for k in range(30))
    assert found[99] == "Welcome\nText 99\nImprint"


def test_copies_are_not_compared_with_each_other(spark):
    page = "<body><div>Welcome to all</div>{}<div>Imprint</div></body>"
    parts = [[f"Part {k} of text {t} tells of river {k * t} and stone" for k in range(8)] for t in range(3)]
    html = [page.format("".join(f"<p>{x}</p>" for x in text)) for text in parts]
    near = html[0].replace("Part 3", "Changed part 3")
    rows = [(k, f"http://h.org/a?crawl={k}", html[0], None) for k in range(20)] + [(20, "http://h.org/a/new", near, None), (21, "http://h.org/b", html[1], None)]
    found = texts(spark, [*rows, (30, "http://two.org/a?1", html[2], None), (31, "http://two.org/a?2", html[2], None)])
    assert all(found[k] == "\n".join(parts[0]) for k in range(20))
    assert found[20] == "\n".join(parts[0]).replace("Part 3", "Changed part 3") and found[21] == "\n".join(parts[1])
    assert found[30] == found[31] == "\n".join(["Welcome to all", *parts[2], "Imprint"])


def test_comparison_decides_inside_and_outside_of_articles(spark):
    page = "<body><div><p>Long text {0} beside a teaser</p><p>More of text {0}</p></div><article>Teaser {0}</article><main><p>We use cookies</p><p>Main {0}</p></main></body>"
    found = texts(spark, [(k, f"http://h.org/{k}", page.format(k), None) for k in range(3)] + [(9, "http://alone.org/", page.format(9), None)])
    assert all(found[k] == f"Long text {k} beside a teaser\nMore of text {k}\nTeaser {k}\nMain {k}" for k in range(3))
    assert found[9].startswith("Long text 9 beside a teaser")


def test_kinds_of_odd_markup():
    assert text_lines('<p class=ad>x<p>y') == [("x", CHROME), ("y", OPEN)]
    assert text_lines('<main>a<div><div class="side-menu"><div>b</div></div>c</div></main>d') == [("a", ARTICLE), ("b", CHROME), ("c", ARTICLE), ("d", OPEN)]
    assert text_lines('a < b <p title="x>y">c</p> <!-- open') == [("a < b", OPEN), ("c", OPEN)]
    assert text_lines("<" * 3000 + "p") == [("<" * 3000 + "p", OPEN)]


def test_names_that_only_mention_chrome():
    for name in ("layout with-sidebar", "no-sidebar", "share-price", "headings"):
        assert text_lines(f'<div class="{name}"><article>Text</article></div>') == [("Text", ARTICLE)]
    for name in ("sidebar", "x site-footer", "cookieBanner", "comment_list", "ad-slot-3"):
        assert text_lines(f'<div class="{name}"><article>Text</article></div>') == [("Text", CHROME)]
    assert text_lines('<div class="sidebar"><main>Text</main>Menu</div>') == [("Text", ARTICLE), ("Menu", CHROME)]


def test_elements_without_text():
    assert text_lines("<object-view>Hello</object-view><p>World</p>") == [("Hello", OPEN), ("World", OPEN)]
    assert text_lines("a<svg><text>x</text></SVG >b<svg/>c<select>d<p>e") == [("abcd", OPEN), ("e", OPEN)]
    assert text_lines("a<script>if (x</p>)") == [("a", OPEN)]


def test_articles_keep_paragraphs_that_other_articles_have_too(spark):
    page = "<main><p>We use cookies</p><p>Text {0}</p>{1}</main>"
    found = texts(spark, [(k, f"http://h.org/{k}", page.format(k, "<p>A known saying</p>" * (k % 3 > 0)), None) for k in range(30)])
    assert all(found[k] == f"Text {k}" + "\nA known saying" * (k % 3 > 0) for k in range(30))


def test_empty_table(spark):
    assert texts(spark, []) == {}


def test_long_pages_are_aligned_in_parts(monkeypatch):
    monkeypatch.setattr(pages, "MOST_PAIRS", 6)
    test_shared_lines_are_a_longest_common_subsequence()


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        length = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                length[i + 1, j + 1] = length[i, j] + 1 if x == y else max(length[i, j + 1], length[i + 1, j])
        rest = iter(b)
        chosen = [x for x, s in zip(a, shared_lines(a, b)) if s]
        assert len(chosen) == length[-1, -1] and all(x in rest for x in chosen)


def test_url_keys():
    assert url_key("HTTPS://H.org/a%20b/?q#f") == ("h.org", "a b")
    assert url_key(None) == url_key("") == ("", "")
