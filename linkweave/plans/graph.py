"""Jobs over the crawl's link graph: current pages of the fetch log, their
links, and the page-to-page and host-to-host graphs derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkweave.functions import urls as U
from linkweave.operators import edges as E
from linkweave.operators import graph as G
from linkweave.operators import history as H
from linkweave.operators.fetchlog import current_pages, host_fetch_health, latest_fetch_per_url
from linkweave.operators.ranking import with_rank
from linkweave.operators.redirects import link_counts_after_redirects as count_after_redirects
from linkweave.operators.redirects import redirects
from linkweave.plans.runs import busiest_run
from linkweave.session import Workspace, scratch_path
from linkweave.sinks.linkfiles import write_page_files
from linkweave.sources.tables import read_table


def _fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_log")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return E.link_edges(E.current_page_links(_fetch_log(spark, folder)))


def _page_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    fetch_log = _fetch_log(spark, folder)
    pages = current_pages(fetch_log).select("url")
    page_edges = E.page_to_page_edges(E.link_edges(E.current_page_links(fetch_log)), pages)
    # Saved, so that pages are parsed once however often the graph is read.
    return pages, Workspace(spark, "page-graph").save(page_edges, "edges")


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Page-to-link edges of the current pages, with multiplicity n."""
    return _edges(spark, folder)


def page_outlink_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per current page: anchors, kept, distinct, internal and external links."""
    return E.page_outlink_stats(_fetch_log(spark, folder))


def inlink_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per link: distinct referring pages and total occurrences."""
    return E.inlink_page_counts(_edges(spark, folder))


def most_linking_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten current pages with the most links."""
    return E.most_linking_pages(E.page_outlink_stats(_fetch_log(spark, folder)), k)


def internal_external_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per source host: how many links stay on the host."""
    return E.internal_external_share(E.current_page_links(_fetch_log(spark, folder)))


def host_link_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Links and linking pages per (source host, target host)."""
    return E.host_link_matrix(E.current_page_links(_fetch_log(spark, folder)))


def top_links_per_host(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three most linked links of every target host."""
    return E.top_links_per_host(_edges(spark, folder), k)


def href_kind_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors of current pages by the resolution branch their href takes."""
    return E.href_kind_breakdown(E.current_page_anchors(_fetch_log(spark, folder)))


def resolve_mode_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors where the prefix rule and standard resolution disagree."""
    return E.resolve_mode_disagreement(E.current_page_anchors(_fetch_log(spark, folder)))


def broken_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose target's latest fetch failed or returned an HTTP error."""
    fetch_log = _fetch_log(spark, folder)
    edges = E.link_edges(E.current_page_links(fetch_log))
    return E.broken_link_report(edges, latest_fetch_per_url(fetch_log))


def new_link_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Web links on current pages never seeded nor fetched."""
    fetch_log = _fetch_log(spark, folder)
    known = fetch_log.select("url").unionByName(
        read_table(spark, folder, "crawl_seeds").select("url"))
    return E.new_link_frontier(E.link_edges(E.current_page_links(fetch_log)), known)


def crawl_frontier_priority(spark: SparkSession, folder: str, output: str | None = None,
                            next_run: str = "next") -> DataFrame:
    """All never-crawled links, ranked as the next run's seed list.

    Links on more pages come first, then those whose host answered more of its
    fetches; hosts never fetched come last.  The list is saved under ``output``
    as the seeds of ``next_run``.  Returns rank, url, n_pages, ok_share.
    """
    health = host_fetch_health(_fetch_log(spark, folder)).select("host", "ok_share")
    found = new_link_frontier(spark, folder).select(
        F.col("link").alias("url"), "n_pages", U.host_of(F.col("link")).alias("host"))
    order = [F.col("n_pages").desc(), F.col("ok_share").desc_nulls_last(), F.col("url").asc()]
    ranked = with_rank(found.join(health, "host", "left").select("url", "n_pages", "ok_share"), order)
    path = output or scratch_path(spark, "frontier")
    ranked.withColumn("run_id", F.lit(next_run)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("rank", "url", "n_pages", "ok_share")


def link_counts_after_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Links of current pages counted by the page they finally lead to."""
    return count_after_redirects(_edges(spark, folder), redirects(_fetch_log(spark, folder)))


def page_link_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each link appeared on a page, was last seen and was gone."""
    return H.page_link_history(_fetch_log(spark, folder))


def extract_links_to_page_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every current page's links in document order, stored as one text file
    per page key.

    Under ``output`` lie ``links`` (the table returned: url, page_key, pos,
    link), ``link_files`` (a page without links has an empty file) and
    ``links_set_aside`` (links with a line break, which no file can hold).
    """
    fetch_log, root = _fetch_log(spark, folder), output or scratch_path(spark, "page-links")
    page_key = U.page_key_dash(F.col("url")).alias("page_key")
    in_page = Window.partitionBy("url").orderBy("pos")
    links = E.current_page_links(fetch_log).select(
        "url", page_key, F.row_number().over(in_page).cast("int").alias("pos"), "link")
    links.write.mode("errorifexists").parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    pages = current_pages(fetch_log).select(page_key).distinct()
    write_page_files(links, pages, f"{root}/link_files") \
        .write.mode("errorifexists").parquet(f"{root}/links_set_aside")
    return links


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Current pages no other current page links to."""
    pages, page_edges = _page_graph(spark, folder)
    return E.orphan_pages(page_edges, pages)


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current pages linking to each other."""
    _, page_edges = _page_graph(spark, folder)
    return E.reciprocal_links(page_edges)


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the current pages over page-to-page links, to convergence."""
    pages, page_edges = _page_graph(spark, folder)
    return G.page_rank(pages, page_edges)


def host_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected host graph."""
    links = E.current_page_links(_fetch_log(spark, folder))
    hosts = links.select(U.host_of(F.col("final_url")).alias("a"),
                         U.host_of(F.col("link")).alias("b")).distinct()
    hosts = Workspace(spark, "host-graph").save(hosts, "pairs")
    nodes = (hosts.select(F.col("a").alias("node"))
             .union(hosts.select(F.col("b").alias("node")))
             .filter(F.col("node").isNotNull()).distinct())
    pairs = hosts.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    return G.connected_components(nodes, pairs).select(
        F.col("node").alias("host"), "component")


def hop_distance_from_seeds(spark: SparkSession, folder: str,
                            run_id: str | None = None) -> DataFrame:
    """Link hops from the seed pages of a run to every reachable current page."""
    seeds = read_table(spark, folder, "crawl_seeds")
    run = run_id or busiest_run(seeds)
    pages, page_edges = _page_graph(spark, folder)
    starts = pages.join(seeds.filter(F.col("run_id") == run).select("url").distinct(),
                        "url", "left_semi")
    return G.hop_distances(starts, page_edges).select(
        "url", F.col("hops").cast("int").alias("hops"))


def approx_outlink_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of links per current page.

    ``percentile_approx`` keeps a mergeable sketch per task; with accuracy
    10,000 the rank error is at most N/10,000, well inside one percent, and
    every answer is an actual value of the column.
    """
    stats = E.page_outlink_stats(_fetch_log(spark, folder))
    qs = [0.5, 0.9, 0.99]
    values = stats.agg(F.percentile_approx("n_links", qs, 10000).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))
