"""Anchor extraction and link resolution on small hand-written pages."""

import html.parser

import pytest
from pyspark.sql import functions as F

from linkweave.functions import urls as U
from linkweave.operators.anchors import drop_empty_links, extract_anchors
from linkweave.operators.counts import count_links
from linkweave.operators.resolve import resolve_links_prefix, resolve_links_standard

# Edge cases of tag and attribute syntax with the hrefs an HTML tokenizer reports.
EXTRACTION_CASES = [
    ("<A HREF=/u>", ["/u"]),
    ("<a href='/s'>", ["/s"]),
    ('<a href="/x"></a><a href="/x"></a>', ["/x", "/x"]),
    ('<a title="a>b" href="/g">', ["/g"]),
    ('<a title="x href=/no" href="/yes">', ["/yes"]),
    ('<a href="/q?a=1&amp;b=2">', ["/q?a=1&b=2"]),
    ('<a href="/für">', ["/für"]),
    ('<a href="">', [""]),
    ('<a name="n">', [None]),
    ('<a data-href="/d">', [None]),
    ('<!-- <a href="/c"> -->', []),
    ("<script>\"<a href='/j'>\"</script>", []),
    ('<img alt="<a href=/i>">', []),
    ('<article><link href="/l"><area href="/m">', []),
    ("<a\nhref=/nl>", ["/nl"]),
    ('<p>unclosed <a href="/open">x', ["/open"]),
    ('<a href=" /sp ">', [" /sp "]),
    ('<a href="&#39;&#x41;&lt;">', ["'A<"]),
    ('<style>a{x:"<a href=/st>"}</style><a href=/after>', ["/after"]),
]


class _Anchors(html.parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            values = [v for k, v in attrs if k == "href"]
            # An attribute written without a value counts as ''.
            self.hrefs.append((values[0] or "") if values else None)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def _hrefs(spark, html_text):
    df = extract_anchors(_pages(spark, [(1, "https://h.test/a/b", html_text)]))
    return [r.href for r in df.orderBy("pos").collect()]


@pytest.mark.parametrize("markup,expected", EXTRACTION_CASES)
def test_extraction_cases(spark, markup, expected):
    assert _hrefs(spark, markup) == expected


def test_extraction_agrees_with_html_parser(spark):
    for markup, _ in EXTRACTION_CASES:
        parser = _Anchors()
        parser.feed(markup)
        parser.close()
        assert _hrefs(spark, markup) == parser.hrefs, markup


def test_null_and_empty_html_give_no_rows(spark):
    df = extract_anchors(_pages(spark, [(1, "https://h.test/", None), (2, "https://h.test/", "")]))
    assert df.count() == 0


def test_positions_are_document_order_and_not_renumbered(spark):
    df = extract_anchors(_pages(spark, [(1, "https://h.test/", '<a href="/1"><a name=x><a href="/3">')]))
    kept = drop_empty_links(df).orderBy("pos").collect()
    assert [(r.pos, r.href) for r in kept] == [(1, "/1"), (3, "/3")]


# (base url, href, prefix-mode link, standard-mode link)
RESOLUTION_CASES = [
    ("https://h.test/a/b", "/x", "https://h.test/x", "https://h.test/x"),
    ("https://h.test/a/b", "#f", "https://h.test/a/b#f", "https://h.test/a/b#f"),
    ("https://h.test/a/b", "http://o.test/", "http://o.test/", "http://o.test/"),
    ("https://h.test/a/b", "help.html", "help.html", "https://h.test/a/help.html"),
    ("https://h.test/a/b", "../x", "../x", "https://h.test/x"),
    ("https://h.test/a/b", ".", ".", "https://h.test/a/"),
    ("https://h.test/a/b", "?q=1", "?q=1", "https://h.test/a/b?q=1"),
    ("https://h.test/a/b", "//o.test/x", "https://h.test//o.test/x", "https://o.test/x"),
    ("https://h.test/a/b", "mailto:u@h.test", "mailto:u@h.test", "mailto:u@h.test"),
    ("https://h.test/a/b", "javascript:go()", "javascript:go()", ""),
    ("https://h.test", "/x", "https://h.test/x", "https://h.test/x"),
    ("https://h.test/", "/x", "https:h.test/x", "https://h.test/x"),
    ("https://h.test/a?p=2", "/x", "https://h.test?p=2/x", "https://h.test/x"),
    ("https://h.test/a#top", "/x", "https://h.test#top/x", "https://h.test/x"),
    ("https://h.test/a#top", "#f", "https://h.test/a#top#f", "https://h.test/a#f"),
    ("https://h.test/a;v=1", "/x", "https://h.test;v=1/x", "https://h.test/x"),
    ("https://en.h.test/en", "/x", "https:/.h.test/x", "https://en.h.test/x"),
]

# RFC 3986 section 5.4 examples, base http://a/b/c/d;p?q.
RFC_CASES = [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"),
    ("/g", "http://a/g"), ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"),
    ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"), ("g#s", "http://a/b/c/g#s"),
    (";x", "http://a/b/c/;x"), ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"),
    ("./", "http://a/b/c/"), ("..", "http://a/b/"), ("../", "http://a/b/"), ("../g", "http://a/b/g"),
    ("../..", "http://a/"), ("../../g", "http://a/g"), ("../../../g", "http://a/g"),
    ("/./g", "http://a/g"), ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."),
    (".g", "http://a/b/c/.g"), ("./../g", "http://a/b/g"), ("./g/.", "http://a/b/c/g/"),
    ("g/./h", "http://a/b/c/g/h"), ("g/../h", "http://a/b/c/h"), ("g;x=1/./y", "http://a/b/c/g;x=1/y"),
    ("g?y/./x", "http://a/b/c/g?y/./x"), ("g#s/../x", "http://a/b/c/g#s/../x"),
]


def test_resolution_both_modes(spark):
    df = spark.createDataFrame([(u, h) for u, h, _, _ in RESOLUTION_CASES],
                               "url string, href string").withColumn("base_url", F.col("url"))
    out = resolve_links_prefix(resolve_links_standard(df, out="std"), out="pre").collect()
    got = {(r.url, r.href): (r.pre, r.std) for r in out}
    for url, href, prefix, standard in RESOLUTION_CASES:
        assert got[(url, href)] == (prefix, standard), (url, href)


def test_rfc3986_examples(spark):
    base = "http://a/b/c/d;p?q"
    df = spark.createDataFrame([(base, h) for h, _ in RFC_CASES], "base_url string, href string")
    got = {r.href: r.link for r in df.select("href", U.resolve_reference(
        F.col("base_url"), F.col("href")).alias("link")).collect()}
    for href, expected in RFC_CASES:
        assert got[href] == expected, href


def test_base_href_and_whitespace(spark):
    page = '<base href="/root/"><a href=" x\n">'
    df = resolve_links_standard(extract_anchors(_pages(spark, [(1, "https://h.test/a/b", page)])))
    assert [r.link for r in df.collect()] == ["https://h.test/root/x"]


def test_counts_laws(spark):
    pages = _pages(spark, [
        (1, "https://h.test/p", '<a href="/x"><a href="/x"><a href="/x"><a href="#f">'),
        (2, "https://h.test/q", '<a href="https://h.test/x"><a href="">'),
        (3, "https://h.test/q", '<a href="https://h.test/x">'),
    ])
    links = resolve_links_standard(drop_empty_links(extract_anchors(pages))) \
        .filter(F.col("link") != "")
    counts = {r.link: r["count"] for r in count_links(links).collect()}
    assert counts == {"https://h.test/x": 5, "https://h.test/p#f": 1}
    assert sum(counts.values()) == links.count()
    again = {r.link: r["count"] for r in count_links(links.repartition(3)).collect()}
    assert again == counts


def test_flagship_sizes_on_pages_table(spark, data_root):
    from linkweave.plans.pages import count_links as prefix_counts, link_count_from_pages
    for scale, rows, total in (("sf0.001", 279, 281), ("sf0.01", 1327, 1413)):
        df = link_count_from_pages(spark, f"{data_root}/{scale}")
        got = df.agg(F.count("*"), F.sum("count")).first()
        assert (got[0], got[1]) == (rows, total)
    prefix = prefix_counts(spark, f"{data_root}/sf0.01").agg(F.count("*")).first()[0]
    assert prefix == 1377
