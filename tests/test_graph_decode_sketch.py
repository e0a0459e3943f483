"""Jobs without a SQL statement, checked against brute-force Python."""

import codecs
import re
from collections import Counter, deque

import duckdb
import pytest
from pyspark.sql import functions as F

from linkweave.functions.charset import KNOWN_CHARSETS, _normalize
from linkweave.operators import graph as G
from linkweave.plans import linkfiles

EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "d"), ("f", "f2"), ("g", "a")]
NODES = sorted({x for e in EDGES for x in e} | {"lonely"})


def _brute_rank(nodes, edges, d=0.85, tol=1e-12):
    n = len(nodes)
    out = {u: [v for s, v in edges if s == u] for u in nodes}
    r = {u: 1.0 / n for u in nodes}
    while True:
        dangling = sum(r[u] for u in nodes if not out[u])
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u in nodes:
            for v in out[u]:
                new[v] += d * r[u] / len(out[u])
        change = sum(abs(new[u] - r[u]) for u in nodes)
        r = new
        if change < tol:
            return r


def test_page_rank_matches_power_iteration(spark):
    nodes = spark.createDataFrame([(u,) for u in NODES], "url string")
    edges = spark.createDataFrame(EDGES, "src_url string, dst_url string")
    got = {r.url: r.rank for r in G.page_rank(nodes, edges).collect()}
    expected = _brute_rank(NODES, EDGES)
    assert got.keys() == expected.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u in NODES:
        assert got[u] == pytest.approx(expected[u], abs=1e-10)


def test_connected_components_match_union_find(spark):
    parent = {u: u for u in NODES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in EDGES:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for u in NODES:
        groups.setdefault(find(u), []).append(u)
    expected = {u: min(g) for g in groups.values() for u in g}
    nodes = spark.createDataFrame([(u,) for u in NODES], "node string")
    edges = spark.createDataFrame(EDGES, "a string, b string")
    got = {r.node: r.component for r in G.connected_components(nodes, edges).collect()}
    assert got == expected


def test_hop_distances_match_bfs(spark):
    starts = ["e"]
    dist = {s: 0 for s in starts}
    queue = deque(starts)
    while queue:
        u = queue.popleft()
        for s, v in EDGES:
            if s == u and v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = G.hop_distances(spark.createDataFrame([(s,) for s in starts], "url string"),
                          spark.createDataFrame(EDGES, "src_url string, dst_url string"))
    assert {r.url: r.hops for r in got.collect()} == dist


def _python_decode(body, content_type):
    """Brute-force version of the charset rule, with Python's codecs."""
    def known(name):
        return name and _normalize(name) in KNOWN_CHARSETS

    if body[:3] == b"\xef\xbb\xbf":
        return "utf-8", body[3:].decode("utf-8", "replace")
    m = re.search(r"""(?i)(?:^|;)\s*charset\s*=\s*["']?\s*([^"';\s]+)""", content_type or "")
    if m and known(m.group(1)):
        name = m.group(1).lower()
        return name, codecs.decode(body, name, "replace")
    m = re.search(r"""(?is)<meta\b[^>]*?charset\s*=\s*["']?\s*([^"'\s;/>]+)""",
                  body.decode("latin-1"))
    if m and known(m.group(1)):
        name = m.group(1).lower()
        return name, codecs.decode(body, name, "replace")
    return "utf-8", body.decode("utf-8", "replace")


def test_approx_distinct_links_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = {r.host: r.n_distinct for r in linkfiles.link_counts_by_host(spark, folder).collect()}
    est = {r.host: r.n_distinct_est for r in linkfiles.approx_distinct_links(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for host, n in exact.items():
        assert abs(est[host] - n) <= (2 if n < 40 else 0.05 * n), host


def test_approx_top_links_thresholds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    values = [r.value for r in spark.read.parquet(f"{folder}/link_lines.parquet").collect()]
    n, truth = len(values), Counter(values)
    got = {r.link: r.est_count for r in linkfiles.approx_top_links(spark, folder).collect()}
    for value, c in truth.items():
        if c >= 0.01 * n:
            assert value in got
        if c < 0.005 * n:
            assert value not in got
    for value, est in got.items():
        assert abs(est - truth[value]) <= 0.001 * n


def test_sample_is_repeatable_and_sized(spark, data_root):
    folder = f"{data_root}/sf0.1"
    n = spark.read.parquet(f"{folder}/link_lines.parquet").count()
    first = sorted(map(tuple, linkfiles.sample_links(spark, folder).collect()))
    second = sorted(map(tuple, linkfiles.sample_links(spark, folder).collect()))
    assert first == second
    assert abs(len(first) - 0.01 * n) <= 5 * (n * 0.01 * 0.99) ** 0.5


class _AnchorParser:
    """Hrefs of <a> start tags as Python's html.parser reports them."""

    def __init__(self):
        import html.parser

        hrefs = []

        class P(html.parser.HTMLParser):
            def handle_starttag(self, tag, attrs):
                if tag == "a":
                    values = [v for k, v in attrs if k == "href"]
                    hrefs.append((values[0] or "") if values else None)

        self.parser, self.hrefs = P(convert_charrefs=True), hrefs

    def feed(self, text):
        self.parser.feed(text)
        self.parser.close()
        return self.hrefs


def test_page_rank_steps_broadcast_nothing(spark, monkeypatch):
    plans, cut = [], G._cut

    def record(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return cut(df)

    monkeypatch.setattr(G, "_cut", record)
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "url string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src_url string, dst_url string")
    ranks = {r.url: r["rank"] for r in G.page_rank(nodes, edges, tolerance=1e-3).collect()}
    assert set(ranks) == {"a", "b", "c"} and abs(sum(ranks.values()) - 1) < 1e-9
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans[1:])
