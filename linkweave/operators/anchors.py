"""Anchors of HTML pages: one row per <a> start tag, in document order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.functions import html as H
from linkweave.functions import urls as U
from linkweave.functions.memo import by_names
from linkweave.operators.resolve import with_reference_resolved


@by_names
def _tags_of(html: str) -> F.Column:
    return H.tag_tokens(F.col(html))


@by_names
def _base_href_of(tags: str) -> F.Column:
    return H.base_href(F.col(tags))


@by_names
def _hrefs_of(tags: str) -> F.Column:
    return H.anchor_hrefs(F.col(tags))


def extract_anchors(pages: DataFrame, html: str = "html",
                    base_of: str = "url") -> DataFrame:
    """One row per <a> start tag of each page, duplicates kept.

    Adds ``pos`` (1-based, document order) and ``href`` (decoded attribute
    value, null when absent) and ``base_url``: the page's first <base href>
    resolved against column ``base_of``, else ``base_of`` itself.  The markup
    column is dropped; every other column passes through.  A helper column
    ``_base_parts`` carries the base split once per page for
    ``resolve_links_standard``, which drops it.  Pages whose markup
    is null or empty give no rows.

    The tokenizing runs once per page in the JVM; the explode that follows is a
    narrow ``Generate``, so extraction never shuffles.
    """
    passthrough = [c for c in pages.columns if c != html]
    tagged = pages.withColumn("_tags", _tags_of(html))
    tagged = tagged.withColumn("_base_href", _base_href_of("_tags"))
    tagged = with_reference_resolved(tagged, base_of, "_base_href", "_base_resolved")
    based = (tagged
             .withColumn("base_url", F.when(F.col("_base_href").isNull(), F.col(base_of))
                         .otherwise(F.col("_base_resolved")))
             .withColumn("_hrefs", _hrefs_of("_tags")))
    based = based.withColumn("_base_parts", U.uri_split_of("base_url"))
    # The outer form keeps Catalyst from inferring a size(array) > 0 filter
    # below the generator; pushed under a repartition, that filter would
    # tokenize every page a second time, serially, in the scan task.
    exploded = (based.select(*passthrough, "base_url", "_base_parts",
                             F.posexplode_outer("_hrefs").alias("_pos0", "href"))
                .filter(F.col("_pos0").isNotNull()))
    return exploded.select(*passthrough, "base_url",
                           (F.col("_pos0") + 1).cast("int").alias("pos"), "href",
                           "_base_parts")


def drop_empty_links(df: DataFrame, col: str = "href",
                     keep_empty: bool = False) -> DataFrame:
    """Drop rows whose ``col`` is null or ''; whitespace-only values stay.

    With ``keep_empty`` every row is kept.  Positions are not renumbered.
    """
    if keep_empty:
        return df
    return df.filter(F.col(col).isNotNull() & (F.col(col) != ""))
