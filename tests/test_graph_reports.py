"""Reports on the page link graph, recomputed in Python from the edge table."""

import re
from collections import Counter, defaultdict

import duckdb
import pytest

from linkweave.operators.edges import current_page_links, link_edges
from linkweave.operators.fetchlog import current_pages
from linkweave.plans import graph


def _host(url):
    m = re.match(r"(?s)^[hH][tT][tT][pP][sS]?://([^/?#]*)", url or "")
    if not m:
        return None
    h = re.sub(r"^.*@", "", m.group(1))
    h = re.match(r"^(\[[^\]]*\])", h).group(1) if h.startswith("[") else re.sub(r":[^:]*$", "", h)
    return h.lower() or None


@pytest.fixture(scope="module")
def graph_data(spark, data_root):
    folder = f"{data_root}/sf0.01"
    log = spark.read.parquet(f"{folder}/fetch_log.parquet")
    edges = [(r.src_url, r.link, r.n) for r in link_edges(current_page_links(log)).collect()]
    pages = {r.url for r in current_pages(log).collect()}
    return folder, edges, pages


def _strip(link):
    return link.split("#", 1)[0]


def test_orphans_and_reciprocal(spark, graph_data):
    folder, edges, pages = graph_data
    pp = {(s, _strip(l)) for s, l, _ in edges if _strip(l) in pages and s != _strip(l)}
    orphans = pages - {d for _, d in pp}
    assert {r.url for r in graph.orphan_pages(spark, folder).collect()} == orphans
    pairs = {(min(a, b), max(a, b)) for a, b in pp if (b, a) in pp}
    assert {(r.url_a, r.url_b) for r in graph.reciprocal_links(spark, folder).collect()} == pairs


def test_inlinks_and_top_per_host(spark, graph_data):
    folder, edges, _ = graph_data
    pages_per, occ = Counter(), Counter()
    for s, l, n in edges:
        pages_per[l] += 1
        occ[l] += n
    got = {r.link: (r.n_pages, r.n_occurrences) for r in graph.inlink_page_counts(spark, folder).collect()}
    assert got == {l: (pages_per[l], occ[l]) for l in occ}
    by_host = defaultdict(list)
    for l, c in occ.items():
        if _host(l):
            by_host[_host(l)].append((-c, l))
    expected = {(h, i + 1, l, -c) for h, items in by_host.items()
                for i, (c, l) in enumerate(sorted(items)[:3])}
    got = {(r.host, r.rank, r.link, r["count"]) for r in graph.top_links_per_host(spark, folder).collect()}
    assert got == expected


def test_frontier_and_broken_links(spark, graph_data, data_root):
    folder, edges, _ = graph_data
    con = duckdb.connect()
    known = {u for (u,) in con.execute(
        f"SELECT url FROM '{folder}/fetch_log.parquet' UNION SELECT url FROM '{folder}/crawl_seeds.parquet'"
    ).fetchall()}
    latest = dict(con.execute(
        f"SELECT url, arg_max((status, http_status), (fetched_at, fetch_id)) "
        f"FROM '{folder}/fetch_log.parquet' GROUP BY url").fetchall())
    cand_pages, cand_occ = defaultdict(set), Counter()
    for s, l, n in edges:
        if re.match(r"(?i)^https?:", l):
            c = _strip(l)
            cand_pages[c].add(s)
            cand_occ[c] += n
    expected = {(c, len(cand_pages[c]), cand_occ[c]) for c in cand_occ if c not in known}
    got = {(r.link, r.n_pages, r.n_occurrences) for r in graph.new_link_frontier(spark, folder).collect()}
    assert got == expected
    broken = set()
    for s, l, n in edges:
        state = latest.get(_strip(l))
        if state and state[0] in ("http_error", "network_error", "invalid_url"):
            broken.add((s, l, state[0], state[1], n))
    got = {(r.src_url, r.link, r.target_status, r.target_http_status, r.n)
           for r in graph.broken_link_report(spark, folder).collect()}
    assert got == broken


def _python_edges(folder):
    """Edges recomputed with Python's codecs, html.parser and urljoin."""
    import html.parser
    from urllib.parse import urljoin

    from tests.test_graph_decode_sketch import _AnchorParser, _python_decode

    rows = duckdb.sql(f"""SELECT url, final_url, content_type, body FROM (
      SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) rn
      FROM '{folder}/fetch_log.parquet')
      WHERE rn = 1 AND status IN ('ok', 'http_error') AND body IS NOT NULL""").fetchall()
    keep = re.compile(r"(?i)^(http|https|ftp|file|jar|mailto):")
    edges = Counter()
    for url, final_url, content_type, body in rows:
        if not final_url or not re.match(r"^[a-zA-Z][a-zA-Z0-9+.\-]*:", final_url):
            continue  # no absolute base: every link is ''
        _, text = _python_decode(bytes(body), content_type)
        bases = []

        class Base(html.parser.HTMLParser):
            def handle_starttag(self, tag, attrs):
                values = [v for k, v in attrs if k == "href"]
                if tag == "base" and values and not bases:
                    bases.append(values[0] or "")

        parser = Base(convert_charrefs=True)
        parser.feed(text)
        parser.close()
        base = urljoin(final_url, bases[0].strip(" \t\n\r\f")) if bases else final_url
        for href in _AnchorParser().feed(text):
            if href:
                link = urljoin(base, href.strip(" \t\n\r\f"))
                if keep.match(link):
                    edges[(url, link)] += 1
    return edges


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_link_edges_match_python_pipeline(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = Counter({(r.src_url, r.link): r.n for r in graph.link_edges(spark, folder).collect()})
    assert got == _python_edges(folder)
