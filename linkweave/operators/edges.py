"""The page link graph of the crawl and the reports built on it.

A current page is the latest attempt of a url (by fetched_at, then fetch_id)
when it is ok or http_error and carries a body.  Its links are the body
decoded, its anchors extracted, empty hrefs dropped, resolved in standard mode
against the final URL, and '' links dropped.

Which attempts are current follows from narrow columns, and a semi-join of the
small anchor rows on fetch_id keeps the links of those, so no body is moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkweave.functions import urls as U
from linkweave.operators.anchors import drop_empty_links, extract_anchors
from linkweave.operators.decode import decode_pages
from linkweave.operators.fetchlog import USABLE_STATUSES, current_pages, latest_fetch_per_url
from linkweave.operators.resolve import resolve_links_prefix, resolve_links_standard
from linkweave.operators.topk import top_k_per_group


def usable_fetches(fetch_log: DataFrame) -> DataFrame:
    """Attempts whose response is parsed: ok or http_error, body present."""
    return fetch_log.filter(F.col("status").isin(USABLE_STATUSES)
                            & F.col("body").isNotNull())


def fetch_anchors(fetches: DataFrame) -> DataFrame:
    """Anchors of fetched responses, base = <base href> else final_url.

    Columns: fetch_id, url, final_url, base_url, pos, href (+ _base_parts).
    """
    narrow = fetches.select("fetch_id", "url", "final_url", "body", "content_type")
    decoded = decode_pages(narrow)
    return extract_anchors(decoded.drop("charset", "charset_source", "content_type"),
                           base_of="final_url")


def anchors_of_fetches(fetch_log: DataFrame, chosen: DataFrame) -> DataFrame:
    """Anchors of the attempts whose fetch_id is in ``chosen``.

    Bodies are parsed where they are read, older versions of a page included;
    only anchors are shuffled.
    """
    anchors = fetch_anchors(usable_fetches(fetch_log))
    return anchors.join(chosen.select("fetch_id"), "fetch_id", "left_semi")


def current_page_anchors(fetch_log: DataFrame) -> DataFrame:
    """Anchors of current pages only; every anchor, before any dropping."""
    return anchors_of_fetches(
        fetch_log, latest_fetch_per_url(fetch_log).filter(F.col("status").isin(USABLE_STATUSES)))


def links_of_anchors(anchors: DataFrame, resolve: str = "standard", keep_empty: bool = False) -> DataFrame:
    """Links of anchors, resolved by the ``standard`` rules or by ``prefix``
    against the requested url.

    Empty hrefs and '' links are dropped, unless ``keep_empty``; then every
    anchor gives a link, '' where its href is missing.
    """
    if resolve not in ("standard", "prefix"):
        raise ValueError(f"resolve must be standard or prefix: {resolve}")
    kept = drop_empty_links(anchors, "href", keep_empty)
    links = resolve_links_standard(kept) if resolve == "standard" else resolve_links_prefix(kept)
    if keep_empty:
        return links.withColumn("link", F.coalesce("link", F.lit("")))
    return links.filter(F.col("link") != "")


def current_page_links(fetch_log: DataFrame) -> DataFrame:
    """One row per link occurrence on a current page: url, final_url, pos, link."""
    return links_of_anchors(current_page_anchors(fetch_log)) \
        .select("url", "final_url", "fetch_id", "pos", "link")


def link_edges(links: DataFrame) -> DataFrame:
    """Page-to-link edges with multiplicity: src_url, link, n."""
    return (links.groupBy(F.col("url").alias("src_url"), "link")
            .agg(F.count(F.lit(1)).alias("n")))


def page_outlink_stats(fetch_log: DataFrame) -> DataFrame:
    """Per current page: anchors, kept links, distinct links, on/off host links.

    Pages without any link appear with zeros (left join from the page list).
    """
    anchors = current_page_anchors(fetch_log)
    resolved = resolve_links_standard(anchors)
    link = F.when((F.col("href") != "") & (F.col("link") != ""), F.col("link"))
    link_host = U.host_of(link)
    src_host = U.host_of(F.col("final_url"))
    per_page = (resolved.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_anchors"),
        F.count(link).alias("n_links"),
        F.count_distinct(link).alias("n_distinct"),
        F.count(F.when(link_host == src_host, 1)).alias("n_internal"),
        F.count(F.when(link_host.isNotNull() & (link_host != F.coalesce(src_host, F.lit(""))), 1))
        .alias("n_external")))
    pages = current_pages(fetch_log).select("url")
    zero = F.lit(0).cast("long")
    return (pages.join(per_page, "url", "left")
            .select("url",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ("n_anchors", "n_links", "n_distinct", "n_internal", "n_external")]))


def inlink_page_counts(edges: DataFrame) -> DataFrame:
    """Per link: distinct source pages and occurrences."""
    return edges.groupBy("link").agg(F.count(F.lit(1)).alias("n_pages"),
                                     F.sum("n").alias("n_occurrences"))


def most_linking_pages(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with the most links (ties by url), ranked 1..k."""
    order = [F.col("n_links").desc(), F.col("url").asc()]
    top = stats.orderBy(*order).limit(k)
    # The limit leaves at most k rows, so this window runs on k rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "url", "n_links")


def _host_edges(links: DataFrame) -> DataFrame:
    return links.select("url", U.host_of(F.col("final_url")).alias("src_host"),
                        U.host_of(F.col("link")).alias("dst_host"), "link")


def internal_external_share(links: DataFrame) -> DataFrame:
    """Per source host: links with a host, those on the same host, the share."""
    hosted = _host_edges(links).filter(F.col("dst_host").isNotNull()
                                       & F.col("src_host").isNotNull())
    return (hosted.groupBy("src_host").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("dst_host") == F.col("src_host"), 1)).alias("n_internal"))
        .withColumn("internal_share", F.col("n_internal") / F.col("n_links")))


def host_link_matrix(links: DataFrame) -> DataFrame:
    """Per (source host, target host): links and distinct source pages."""
    hosted = _host_edges(links).filter(F.col("dst_host").isNotNull()
                                       & F.col("src_host").isNotNull())
    return hosted.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("url").alias("n_pages"))


def top_links_per_host(edges: DataFrame, k: int = 3) -> DataFrame:
    """For every target host, its ``k`` most linked links (ties by link)."""
    counts = edges.groupBy("link").agg(F.sum("n").alias("count"))
    hosted = counts.withColumn("host", U.host_of(F.col("link"))) \
        .filter(F.col("host").isNotNull())
    top = top_k_per_group(hosted, ["host"], [F.col("count").desc(), F.col("link").asc()],
                          k, tie_key="link")
    return top.select("host", F.col("rank").cast("int").alias("rank"), "link", "count")


def href_kind(href: F.Column) -> F.Column:
    """Resolution branch an href takes (after trimming white space)."""
    h = F.trim(href, F.lit(U.HREF_TRIM))
    return (F.when(href.isNull(), "missing")
            .when(h == "", "empty")
            .when(h.startswith("#"), "fragment")
            .when(h.startswith("//"), "protocol_relative")
            .when(h.startswith("/"), "root_relative")
            .when(h.rlike(U.SCHEME_PREFIX), "absolute")
            .otherwise("relative"))


def href_kind_breakdown(anchors: DataFrame) -> DataFrame:
    """Per href kind: anchors and distinct pages."""
    return (anchors.withColumn("kind", href_kind(F.col("href"))).groupBy("kind")
            .agg(F.count(F.lit(1)).alias("n_anchors"),
                 F.count_distinct("url").alias("n_pages")))


def resolve_mode_disagreement(anchors: DataFrame) -> DataFrame:
    """Anchors where the prefix rule (against url) and standard resolution
    (against final_url or <base>) give different links."""
    kept = drop_empty_links(anchors, "href")
    both = resolve_links_prefix(resolve_links_standard(kept, out="standard_link"),
                                url="url", out="prefix_link")
    return (both.filter(~F.col("prefix_link").eqNullSafe(F.col("standard_link")))
            .select("url", "pos", "href", "prefix_link", "standard_link"))


def page_to_page_edges(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct directed edges src -> dst between current pages, no self loops.

    A link points to a page when, without its fragment, it equals the page's
    url.  Edges are first reduced to distinct (src, target) pairs, so a link
    repeated on many pages costs one row per page in the join.
    """
    targets = (edges.select("src_url", U.strip_fragment(F.col("link")).alias("dst_url"))
               .distinct())
    page_urls = pages.select(F.col("url").alias("dst_url"))
    return (targets.filter(F.col("src_url") != F.col("dst_url"))
            .join(page_urls, "dst_url", "left_semi"))


def reciprocal_links(page_edges: DataFrame) -> DataFrame:
    """Unordered pairs of pages that link to each other, url_a < url_b."""
    forward = page_edges.filter(F.col("src_url") < F.col("dst_url")) \
        .select(F.col("src_url").alias("url_a"), F.col("dst_url").alias("url_b"))
    backward = page_edges.filter(F.col("src_url") > F.col("dst_url")) \
        .select(F.col("dst_url").alias("url_a"), F.col("src_url").alias("url_b"))
    return forward.join(backward, ["url_a", "url_b"], "left_semi")


def orphan_pages(page_edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Current pages that no other current page links to."""
    return (pages.select("url")
            .join(page_edges.select(F.col("dst_url").alias("url")), "url", "left_anti"))


def new_link_frontier(edges: DataFrame, known_urls: DataFrame) -> DataFrame:
    """Web links found on pages that were never seeded nor fetched.

    Edges are aggregated per candidate first; the anti-join then sees each
    candidate once, so a very popular link cannot skew it.
    """
    web = edges.filter(U.scheme_of(F.col("link")).isin("http", "https"))
    candidates = (web.withColumn("link", U.strip_fragment(F.col("link")))
                  .groupBy("link").agg(F.count_distinct("src_url").alias("n_pages"),
                                       F.sum("n").alias("n_occurrences")))
    return candidates.join(known_urls.select(F.col("url").alias("link")).distinct(),
                           "link", "left_anti")


def broken_link_report(edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Links whose target's latest fetch failed or returned an HTTP error."""
    failed = (latest.filter(F.col("status").isin("http_error", "network_error",
                                                  "invalid_url"))
              .select(F.col("url").alias("_target"),
                      F.col("status").alias("target_status"),
                      F.col("http_status").alias("target_http_status")))
    with_target = edges.withColumn("_target", U.strip_fragment(F.col("link")))
    return (with_target.join(failed, "_target")
            .select("src_url", "link", "target_status",
                    F.col("target_http_status").cast("int"), "n"))
