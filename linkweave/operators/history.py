"""The history of links on pages, from all stored versions of every page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkweave.operators.edges import anchors_of_fetches, links_of_anchors, usable_fetches
from linkweave.session import Workspace


def page_versions(fetch_log: DataFrame) -> DataFrame:
    """The versions of every url: its responses with a body, in time order.

    Of responses at the same time the one with the largest fetch_id counts.
    Columns: url, fetch_id, seen_at, next_at (null for the last), version.
    """
    by_time = Window.partitionBy("url").orderBy("seen_at")
    return (usable_fetches(fetch_log).groupBy("url", F.col("fetched_at").alias("seen_at"))
            .agg(F.max("fetch_id").alias("fetch_id"))
            .select("url", "fetch_id", "seen_at", F.lead("seen_at").over(by_time).alias("next_at"),
                    F.row_number().over(by_time).alias("version")))


def page_link_history(fetch_log: DataFrame) -> DataFrame:
    """One row per stay of a link on a page: a longest series of consecutive
    versions of the page that all hold the link.

    Returns url, link, first_seen, last_seen, gone_at (the next version's time,
    null while the link is still there) and n_versions.  Failed fetches neither
    end nor lengthen a stay.
    """
    versions = Workspace(fetch_log.sparkSession, "history").save(page_versions(fetch_log), "versions")
    links = links_of_anchors(anchors_of_fetches(fetch_log, versions)).select("fetch_id", "link").distinct()
    held = links.join(versions, "fetch_id")
    # Within a stay, version number and place among the link's versions grow alike.
    place = F.row_number().over(Window.partitionBy("url", "link").orderBy("version"))
    return (held.withColumn("stay", F.col("version") - place).groupBy("url", "link", "stay")
            .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
                 F.max_by("next_at", "version").alias("gone_at"), F.count(F.lit(1)).alias("n_versions"))
            .drop("stay"))
