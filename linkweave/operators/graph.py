"""Iterative graph algorithms on the crawl's page and host graphs.

Each iteration is a DataFrame join and aggregate.  The edge table is
hash-partitioned once by its join key and persisted, so an iteration only
shuffles the small per-node state.  State is checkpointed to the shared
checkpoint folder at regular intervals: that cuts the lineage (plans stay
small however many iterations run) and means a lost executor costs at most
one interval, not the whole computation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.session import Workspace, checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, computing it only once.

    A reliable checkpoint writes its files in a second pass over the data;
    persisting first lets that pass read the cached rows instead of
    recomputing the join and aggregate that produced them.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-12) -> DataFrame:
    """PageRank to convergence.

    ``nodes`` has ``url``; ``edges`` has distinct ``src_url``, ``dst_url``
    between nodes, no self loops.  r(v) = (1-d)/N + d * (sum over u->v of
    r(u)/out(u) + sum over dangling u of r(u)/N), from r = 1/N, until the total
    absolute change is below ``tolerance``.  Returns url, rank.

    Numbers stand for urls in the steps.  Each step joins the state with the
    edges (hash-partitioned by source once and persisted), sums by target and
    joins the sums back to the state.  These joins shuffle and never broadcast:
    a table collected in every step would add up on the driver.  The new state
    is checkpointed to the shared checkpoint folder, which cuts the lineage and
    bounds what an executor loss can cost; one small aggregate on it gives the
    change and the next dangling mass.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select("url", F.lit(0.0).alias("rank"))
    work = Workspace(spark, "page-rank")
    ids = work.save(nodes.select("url").distinct().withColumn("id", F.monotonically_increasing_id()), "ids")
    links = work.save(edges.join(ids.select(F.col("url").alias("src_url"), F.col("id").alias("src")), "src_url")
                      .join(ids.select(F.col("url").alias("dst_url"), F.col("id").alias("dst")), "dst_url")
                      .select("src", "dst"), "links")
    weights = links.groupBy(F.col("src").alias("id")).agg((1.0 / F.count(F.lit(1))).alias("w"))
    # A page without a weight is dangling.
    state = _cut(ids.select("id").join(weights, "id", "left").select("id", "w", F.lit(1.0 / n).alias("rank")))
    links = links.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    dangling_mass = state.filter("w IS NULL").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    try:
        while True:
            contrib = (state.filter("w IS NOT NULL").select(F.col("id").alias("src"), (F.col("rank") * F.col("w")).alias("share"))
                       .hint("merge").join(links, "src")
                       .groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow")))
            teleport = base + damping * dangling_mass / n
            new_state = _cut(state.join(contrib.hint("merge"), "id", "left")
                             .select("id", "w", F.col("rank").alias("old"),
                                     (F.lit(teleport) + damping * F.coalesce("inflow", F.lit(0.0)))
                                     .alias("rank")))
            stats = new_state.agg(
                F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
                F.sum(F.when(F.col("w").isNull(), F.col("rank"))).alias("dangling")).first()
            state = new_state.drop("old")
            dangling_mass = stats["dangling"] or 0.0
            if stats["change"] < tolerance:
                break
    finally:
        links.unpersist()
    return work.finish(ids.join(state, "id").select("url", "rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    ``nodes`` has ``node``; ``edges`` has ``a``, ``b``.  Each round hangs every
    node's larger neighbours, then its smaller ones, on the smallest node that
    it knows, until every component is a star around its smallest node.  Path
    lengths shrink by a factor each round, so rounds grow with the logarithm
    of a component's diameter, and a hub's edges are aggregated before they
    are shuffled.  Returns node, component.
    """
    work = Workspace(nodes.sparkSession, "components")
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = work.save(edges.filter(F.col("a") != F.col("b")).select(pair.alias("p")).select("p.*").distinct(), "links")
    state = None
    while True:
        smallest = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("m"))
        smallest = smallest.select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        outer = links.join(smallest, "b").select("a", F.col("m").alias("b")).distinct()
        outer = work.save(outer, "outer")
        lowest = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = (outer.join(lowest, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))).distinct())
        links = work.save(inner, "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        work.drop(keep=1)
    found = nodes.select("node").distinct().join(links.select(F.col("a").alias("node"), F.col("b").alias("m")), "node", "left")
    return work.finish(found.select("node", F.coalesce("m", "node").alias("component")))


def hop_distances(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Shortest directed hop count from any start node (breadth-first search).

    ``starts`` has ``url``; ``edges`` has ``src_url``, ``dst_url``.  Each round
    expands only the newest frontier and drops nodes already reached, so
    every edge is joined at most once.  Returns url, hops for reachable nodes.
    """
    work = Workspace(starts.sparkSession, "hops")
    edges = work.save(edges.select("src_url", "dst_url").distinct(), "edges")
    frontier = reached = work.save(starts.select("url").distinct().select("url", F.lit(0).alias("hops")), "starts")
    depth = 0
    while True:
        depth += 1
        found = (frontier.select(F.col("url").alias("src_url")).join(edges, "src_url")
                 .select(F.col("dst_url").alias("url")).distinct()
                 .join(reached.select("url"), "url", "left_anti"))
        frontier = work.save(found.select("url", F.lit(depth).alias("hops")), "frontier")
        if frontier.isEmpty():
            return work.finish(reached)
        # Each round only writes what it found.
        reached = reached.union(frontier)
