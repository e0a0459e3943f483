"""Following redirects to where links finally lead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.functions import urls as U
from linkweave.operators.fetchlog import latest_fetch_per_url
from linkweave.session import Workspace


def redirects(fetch_log: DataFrame) -> DataFrame:
    """Urls whose latest response came from another url: url, target.
    Fragments of the target don't count."""
    target = U.strip_fragment(F.col("final_url"))
    return (latest_fetch_per_url(fetch_log).select("url", target.alias("target"))
            .filter(F.col("target") != F.col("url")))


def final_destinations(steps: DataFrame) -> DataFrame:
    """Where chains of redirects end: url, destination for every url in ``steps``.

    ``steps`` has one row per redirecting url with its ``target``.  A chain that
    runs into a loop ends at the loop's smallest url.  Each round doubles the
    length of the known path, so chains of any length take logarithmic rounds.
    """
    work = Workspace(steps.sparkSession, "redirects")
    # ``least`` is the smallest url on the path from url up to, without, target.
    state = work.save(steps.select("url", "target", F.col("url").alias("least")), "steps")
    length, before = 1, None
    while True:
        still_open = state.join(state.select(F.col("url").alias("target")), "target", "left_semi").count()
        # Each round closes some chain, unless only loops are left; a path as
        # long as all open rows goes around those.
        if still_open == 0 or (still_open == before and length >= still_open):
            break
        before = still_open
        onward = state.select(F.col("url").alias("target"), F.col("target").alias("_next"),
                              F.col("least").alias("_least"))
        state = work.save(state.join(onward, "target", "left").select(
            "url", F.coalesce("_next", "target").alias("target"),
            F.least("least", "_least").alias("least")), "steps")
        work.drop(keep=1)
        length *= 2
    loops = state.select(F.col("url").alias("target"), F.col("least").alias("_loop"))
    return state.join(loops, "target", "left").select(
        "url", F.coalesce("_loop", "target").alias("destination"))


def link_counts_after_redirects(edges: DataFrame, steps: DataFrame) -> DataFrame:
    """Links counted by the page they finally lead to: destination, count and
    n_links, the distinct links that lead there.

    Edges are counted per link first, so a popular link is one row in the join.
    """
    per_link = edges.groupBy("link").agg(F.sum("n").alias("n")) \
        .withColumn("url", U.strip_fragment(F.col("link")))
    led = per_link.join(final_destinations(steps), "url", "left")
    return led.groupBy(F.coalesce("destination", "url").alias("destination")).agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_links"))
