"""Jobs over a table of stored HTML pages (page_id, url, html)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.anchors import drop_empty_links, extract_anchors
from linkweave.operators.counts import count_links as count_link_rows
from linkweave.operators.resolve import resolve_links_prefix, resolve_links_standard
from linkweave.sources.tables import read_table


def page_anchors(pages: DataFrame) -> DataFrame:
    """Anchors of stored pages; base = first <base href> else the page url."""
    return extract_anchors(pages.select("page_id", "url", "html"),
                           base_of="url")


def standard_links(pages: DataFrame) -> DataFrame:
    """Standard-mode links of stored pages, empty hrefs and '' links dropped."""
    kept = drop_empty_links(page_anchors(pages), "href")
    return resolve_links_standard(kept).filter(F.col("link") != "")


def prefix_links(pages: DataFrame) -> DataFrame:
    """Prefix-mode links of stored pages, empty hrefs and '' links dropped."""
    kept = drop_empty_links(page_anchors(pages), "href")
    return resolve_links_prefix(kept).filter(F.col("link") != "")


def link_count_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: occurrences of every absolute link over all stored pages.

    One scan of ``pages`` (only url and html are read), tokenizing and
    resolution in the JVM, one partial + final hash aggregate: a single
    shuffle of (link, partial count) rows.
    """
    return count_link_rows(standard_links(read_table(spark, folder, "pages")))


def count_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link counts over all stored pages in prefix mode, the rule older link
    files were made with (its broken links included)."""
    return count_link_rows(prefix_links(read_table(spark, folder, "pages")))


def extract_anchors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every <a> of every stored page: page_id, url, pos, href."""
    return page_anchors(read_table(spark, folder, "pages")) \
        .select("page_id", "url", "pos", "href")


def drop_empty_links_job(spark: SparkSession, folder: str,
                         keep_empty: bool = False) -> DataFrame:
    """Anchors of stored pages whose href is neither missing nor ''."""
    anchors = page_anchors(read_table(spark, folder, "pages"))
    return drop_empty_links(anchors, "href", keep_empty).select("page_id", "pos", "href")


def resolve_links_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix-mode link of every non-empty href of the stored pages."""
    kept = drop_empty_links(page_anchors(read_table(spark, folder, "pages")), "href")
    return resolve_links_prefix(kept).select("page_id", "pos", "link")


def resolve_links_standard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Standard-mode link of every non-null href of the stored pages."""
    anchors = page_anchors(read_table(spark, folder, "pages"))
    kept = anchors.filter(F.col("href").isNotNull())
    return resolve_links_standard(kept).select("page_id", "pos", "link")
