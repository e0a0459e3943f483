"""Jobs over all versions of pages, whole runs and redirects."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linkweave.operators.fetchlog import current_pages
from linkweave.operators.history import page_link_history
from linkweave.operators.linkfiles import sample_lines
from linkweave.operators.ranking import with_rank
from linkweave.operators.redirects import final_destinations
from linkweave.plans import counts, graph, linkfiles
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def edges(spark, folder):
    return {(r.src_url, r.link): r.n for r in graph.link_edges(spark, folder).collect()}


def test_a_link_that_returns_starts_a_new_stay(spark):
    start = datetime(2026, 10, 1)

    # Made-up versions of one page.
    def row(i, hour, links, status="ok"):
        body = None if links is None else bytearray("".join(f'<a href="/{x}">' for x in links).encode())
        return (i, "http://h.test/", "http://h.test/", status, "text/html", body, start + timedelta(hours=hour))

    log = spark.createDataFrame(
        [row(1, 0, "ab"), row(2, 1, "aa"), row(3, 2, None, "network_error"), row(4, 3, "b"), row(5, 4, "x"), row(6, 4, "ab")],
        "fetch_id long, url string, final_url string, status string, content_type string, body binary, fetched_at timestamp")
    hours = [F.round((F.unix_timestamp(c) - F.unix_timestamp(F.lit(start))) / 3600).cast("int") for c in
             ("first_seen", "last_seen", "gone_at")]
    got = {tuple(r) for r in page_link_history(log).select(F.right("link", F.lit(1)), *hours, "n_versions").collect()}
    assert got == {("a", 0, 1, 3, 2), ("b", 0, 0, 1, 1), ("b", 3, 4, None, 2), ("a", 4, 4, None, 1)}


def test_links_still_there_are_those_of_current_pages(spark, folder, edges):
    current = {r.url for r in current_pages(spark.read.parquet(f"{folder}/fetch_log.parquet")).collect()}
    history = graph.page_link_history(spark, folder)
    assert {(r.url, r.link) for r in history.filter("gone_at IS NULL").collect() if r.url in current} == set(edges)


def test_chains_and_loops_of_redirects(spark):
    steps = {"a": "b", "b": "c", "c": "d", "p": "q", "q": "r", "r": "q", "m": "k", "k": "l", "l": "m", "z": "d"}
    steps |= {f"n{i:03}": f"n{i + 1:03}" for i in range(40)}
    want = {}
    for url in steps:
        seen, at = [], url
        while at in steps and at not in seen:
            seen.append(at)
            at = steps[at]
        want[url] = min(seen[seen.index(at):]) if at in seen else at
    found = final_destinations(spark.createDataFrame(list(steps.items()), "url string, target string"))
    assert {r.url: r.destination for r in found.collect()} == want
    assert final_destinations(spark.createDataFrame([], "url string, target string")).isEmpty()


def test_counts_after_redirects(spark, folder, edges):
    _, rows = duckdb_rows(folder, "SELECT url, arg_max(coalesce(final_url, ''), (fetched_at, fetch_id)) FROM fetch_log GROUP BY url")
    step = {u: t.split("#")[0] for u, t in rows if t and t.split("#")[0] != u}
    count, links = Counter(), defaultdict(set)
    for (_, link), n in edges.items():
        seen, at = [], link.split("#")[0]
        while at in step and at not in seen:
            seen.append(at)
            at = step[at]
        at = min(seen[seen.index(at):]) if at in seen else at
        count[at] += n
        links[at].add(link)
    got = {r.destination: (r["count"], r.n_links) for r in graph.link_counts_after_redirects(spark, folder).collect()}
    assert got == {d: (count[d], len(links[d])) for d in count}


def test_ranks_over_several_ranges(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(9)
    ranked = with_rank(rows, [F.col("v").desc()]).collect()
    assert {r["rank"]: r.v for r in ranked} == {i + 1: 999 - i for i in range(1000)}


def test_frontier_is_ranked_whole(spark, folder):
    frontier = {r.link: r.n_pages for r in graph.new_link_frontier(spark, folder).collect()}
    ranked = sorted(graph.crawl_frontier_priority(spark, folder).collect())
    assert {r.url: r.n_pages for r in ranked} == frontier
    assert [r["rank"] for r in ranked] == list(range(1, len(frontier) + 1))
    keys = [(-r.n_pages, -1 if r.ok_share is None else 0, -(r.ok_share or 0), r.url) for r in ranked]
    assert keys == sorted(keys, key=lambda k: (k[0], -k[1], k[2], k[3]))


def test_one_link_file_for_each_page(spark, folder, edges, scratch):
    rows = graph.extract_links_to_page_files(spark, folder, f"{scratch}/out").collect()
    assert Counter((r.url, r.link) for r in rows) == Counter(edges)
    places = defaultdict(list)
    for r in rows:
        places[r.url].append(r.pos)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())
    keys = {r.url.replace("/", "-").replace(":", "") for r in current_pages(spark.read.parquet(f"{folder}/fetch_log.parquet")).collect()}
    files = {name: [f for f in os.listdir(f"{scratch}/out/link_files/{name}") if not f.startswith(".")]
             for name in os.listdir(f"{scratch}/out/link_files") if name.startswith("file=")}
    assert len(files) == len(keys) and all(len(f) == 1 for f in files.values())
    empty = sum(os.path.getsize(f"{scratch}/out/link_files/{name}/{f[0]}") == 0 for name, f in files.items())
    assert empty == len(keys - {r.page_key for r in rows})


def test_sample_does_not_depend_on_storage(spark, folder):
    lines = spark.read.parquet(f"{folder}/link_lines.parquet")
    once, again = (Counter(map(tuple, sample_lines(df, 0.01, 5).collect())) for df in (lines, lines.repartition(13)))
    n = lines.count()
    assert once == again and abs(sum(once.values()) - n * 0.01) < 5 * (n * 0.0099) ** 0.5
    assert not once - Counter(map(tuple, lines.select("file_path", "line_no", "value").collect()))


def test_checked_lines_are_all_kept(spark, folder, scratch):
    bad = linkfiles.link_file_bad_lines(spark, folder, f"{scratch}/checked").count()
    lines = spark.read.parquet(f"{folder}/link_lines.parquet").dropDuplicates(["file_path", "line_no"]).count()
    assert spark.read.parquet(f"{scratch}/checked").filter("check = 'passed'").count() == lines - bad


def test_unions_and_previews(spark, folder):
    _, [(n,)] = duckdb_rows(folder, "SELECT count(*) FROM link_lines")
    from_pages = counts.C.count_rows(linkfiles.standard_links(spark.read.parquet(f"{folder}/pages.parquet"))).first()[0]
    assert from_pages and linkfiles.union_links(spark, folder).count() == n + from_pages
    rows = set(duckdb_rows(folder, "SELECT link, count FROM counted_links")[1])
    shown = counts.preview_counts(spark, folder, 7).collect()
    assert len(shown) == 7 and {tuple(r) for r in shown} <= rows
