"""Main text of made-up web pages."""

import random

from tidemark.llm import page_text

SCHEMA = "page_id long, url string, html string, text string"


def longest_common(a, b):
    lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
    return lengths[-1][-1]


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(500):
        a, b = ([rng.randint(0, 6) for _ in range(rng.randint(0, 20))] for _ in range(2))
        pairs = page_text.aligned(a, b)
        assert len(pairs) == longest_common(a, b) and all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    # Long enough to be halved: the first list is the second one without its odd numbers.
    evens, numbers = list(range(0, 50_000, 2)), list(range(50_000))
    assert page_text.aligned(evens, numbers) == [(i, 2 * i) for i in range(25_000)]


def read(html):
    return page_text.main_text(page_text.text_lines(html))


def test_markup_tells_the_article_from_its_surroundings():
    assert read('<div class="no-sidebar"><nav>menu</nav><article><header><h1>A &lt;title&gt;</h1></header>'
                '<script>"</p>"</script><p>some <b>bo</b>ld\n text<br>here<!-- > --><p>more<div class="ad">buy<div>now'
                '</div></div>end<section id="comments"><article>I agree</article></section></article>after</div>'
                ) == "A <title>\nsome bold text here\nmore\nend"
    assert read('<main>text<form>name</form> a < b &amp;amp;</main><footer>(c)') == "text\na < b &amp;"
    assert read('<p class="cookie-notice">accept<p>the text') == "the text"
    assert read('<p>text<a href="x>open quote</a> rest') == 'textopen quote rest'
    assert [read(html) for html in ("", "<nav>menu</nav>", "<!-- open", '<a "', "<script>open")] == [""] * 5
    assert len(read("<p>word</p>" * 50_000).split("\n")) == 50_000
    assert read('<a "' * 50_000 + ">") == ""


def test_pages_without_an_article_element_lose_what_neighbours_share(spark):
    def page(text, notice="Open daily"):
        return f"<div>{notice}</div><div>{text}</div><div>Write to us</div>"

    quoted = "<nav>menu</nav><article><p>Quoted</p><p>own {}</p></article>"
    rows = [(1, "http://a.example/x/1", page("first story")), (2, "http://A.example:80/x/2?q#f", page("second story")),
            (3, "http://a.example/y/1", page("third story", "Closed")), (4, "http://b.example/x/1", page("alone")),
            (5, "http://c.example/1", page("copied")), (6, "http://c.example/2", page("copied")),
            (7, "http://d.example/1", quoted.format(1)), (8, "http://d.example/2", quoted.format(2)),
            (9, None, page("no address")), (10, "http://a.example/x/3", None), (None, "not an address", ""),
            (1, "http://a.example/x/1", page("first story"))]
    pages = spark.createDataFrame([(*row, "replaced") for row in rows], SCHEMA)
    found = page_text.extract_text(spark, pages.repartition(4))
    assert found.columns == pages.columns
    assert sorted(((r.page_id, r.text) for r in found.collect()), key=str) == sorted([
        (1, "first story"), (1, "first story"), (2, "second story"), (3, "Closed\nthird story"),
        (4, "Open daily\nalone\nWrite to us"), (5, "Open daily\ncopied\nWrite to us"),
        (6, "Open daily\ncopied\nWrite to us"), (7, "Quoted\nown 1"), (8, "Quoted\nown 2"),
        (9, "Open daily\nno address\nWrite to us"), (10, ""), (None, "")], key=str)
    assert page_text.extract_text(spark, pages.limit(0)).count() == 0
