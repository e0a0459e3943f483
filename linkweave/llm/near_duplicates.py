"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has 56 symbols of 16 bits, cut into 8 chunks of 7.  Two signatures
that differ in at most 15 symbols have, by the pigeonhole principle, a chunk
with at most one difference, so leaving out each symbol of each chunk in turn
gives 56 keys of which they share one.  At a similarity of 0.8 two documents
share a key with probability 0.999.

Documents with equal shingle sets are one class from the start.  In each key's
bucket every class is compared with the one that shares most buckets with
others; since copies of one text mostly link to it, this needs one pair for a
member, not all pairs.  What is still apart in a bucket is then compared in
full, in blocks inside tasks that only return links.  All links are confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.textarrays import RollingHash, lower_ascii, mix, text_slices, word_spans
from linkweave.operators.graph import connected_components
from linkweave.session import Workspace, ship_package

CHUNKS, CHUNK_SYMBOLS = 8, 7
_SEEDS = np.random.default_rng(8).integers(1, 2**64, (3, CHUNKS * CHUNK_SYMBOLS), np.uint64) | np.uint64(1)
#: Shingles of the documents that one block comparison holds at a time.
BLOCK_SHINGLES = 500_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``words``-word shingles of each text.

    Letters A-Z are lower-cased.  A text with fewer words has one shingle, its
    whole word sequence; one without words has none.
    """
    for _, _, data, offsets in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, first = word_spans(data, offsets)
        word = RollingHash(data).of(starts, ends)
        count = max(len(word) - words + 1, 0)
        shingle = np.zeros(count, np.uint64)
        for i in range(words):
            shingle = mix(shingle + word[i:i + count] + np.uint64(i))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(shingle[a:b - words + 1])
            elif b > a:
                yield mix(np.array([b - a], np.uint64) + mix(word[a:b] * np.arange(1, b - a + 1, dtype=np.uint64)).sum())
            else:
                yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash symbols of a non-empty set of shingle hashes."""
    low = np.full(CHUNKS * CHUNK_SYMBOLS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 512):
        low = np.minimum(low, ((shingles[at:at + 512, None] ^ _SEEDS[0]) * _SEEDS[1]).min(0))
    return mix(low) >> np.uint64(48)


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """For rows of symbols, a key for each chunk with each one symbol left out."""
    parts = mix((signatures + np.uint64(1)) * _SEEDS[2]).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
    left_out = _SEEDS[0].reshape(1, CHUNKS, CHUNK_SYMBOLS)
    return mix(parts.sum(2, keepdims=True) - parts + left_out).reshape(-1, CHUNKS * CHUNK_SYMBOLS)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("h1", T.LongType()),
                           T.StructField("h2", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))])

    def describe(batches):
        for batch in batches:
            n, sums, signatures = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                n.append(len(shingles))
                sums.append((shingles.sum(), mix(shingles ^ _SEEDS[1][0]).sum()))
                signatures.append(signature(shingles) if len(shingles) else np.zeros(len(_SEEDS[0]), np.uint64))
            if n:
                keys = bucket_keys(np.array(signatures)).view(np.int64)
                h1, h2 = np.array(sums, np.uint64).view(np.int64).T
                offsets = np.arange(len(n) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(h1), pa.array(h2),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def collect(batches):
        for batch in batches:
            for i, shingles in enumerate(shingle_sets(batch.column("text"), words)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, 1),
                     pa.ListArray.from_arrays(pa.array([0, len(shingles)], pa.int32()), pa.array(shingles.view(np.int64)))],
                    names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(collect, schema)


def _compare_block(percent: int, key: pa.DataType):
    """Links between the probes of a block and its other documents, one for
    each probe and component."""

    def compare(block: pa.Table) -> pa.Table:
        ids, sets = block.column("doc_id").to_pylist(), block.column("shingles").combine_chunks()
        probe, component = block.column("probe").to_numpy(), block.column("component").to_numpy()
        size = np.diff(sets.offsets.to_numpy())
        codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        begins = np.cumsum(size) - size
        held = np.zeros(int(codes.max()) + 1 if len(codes) else 1, bool)
        a, b = [], []
        for i in np.flatnonzero(probe):
            own = codes[begins[i]:begins[i] + size[i]]
            held[own] = True
            both = np.add.reduceat(held[codes], begins, dtype=np.int64)
            held[own] = False
            linked = np.flatnonzero((100 * both >= percent * (size + size[i] - both)) & (component != component[i]))
            for j in np.unique(component[linked], return_index=True)[1]:
                a.append(ids[i])
                b.append(ids[linked[j]])
        return pa.table({"a": pa.array(a, key), "b": pa.array(b, key)})

    return compare


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Connected components of documents whose shingle sets are similar.

    Two documents are linked if 100 * common shingles >= ``percent`` * all
    their shingles.  Returns one row per row of ``docs``: doc_id, n_shingles,
    component_id (the smallest doc_id reachable) and kept (it is its own).
    A null or blank text has no shingles and no links; a document with a null
    doc_id is in a component of its class but never represents one; repeated
    rows are copies of each other.  Columns other than doc_id and text are
    left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    found = work.save(_describe(docs, words), "signatures")
    same = ["n", "h1", "h2"]
    classes = work.save(found.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "classes")

    keyed = found.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    keyed = work.save(keyed.select("doc_id", "n", F.explode("keys").alias("key")), "keys")
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = work.save(keyed.join(shared, "key"), "shared")

    # The class that shares most leads its buckets.
    weight = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    leaders = (shared.join(weight, "doc_id").groupBy("key")
               .agg(F.max(F.struct("weight", "doc_id", "n")).alias("top")))
    close = F.least("n", "top.n") * 100 >= F.greatest("n", "top.n") * percent
    pairs = work.save(shared.join(leaders, "key").filter((F.col("doc_id") != F.col("top.doc_id")) & close)
                      .select(F.col("doc_id").alias("a"), F.col("top.doc_id").alias("b")).distinct(), "pairs")

    wanted = work.save(shared.select("doc_id").distinct(), "wanted")
    sets = work.save(_full_sets(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), words), "sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    links = work.save(pairs.join(side("a"), "a").join(side("b"), "b")
                      .filter(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"), "links")
    nodes = wanted.select(F.col("doc_id").alias("node"))
    components = connected_components(nodes, links)

    links = links.union(_links_between(work, shared, components, sets, percent))
    components = connected_components(nodes, links).select(F.col("node").alias("first"), "component")
    classes = (classes.withColumnRenamed("doc_id", "first").join(components, "first", "left")
               .select(*same, F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "doc_id")
    return work.finish(found.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")))


def _links_between(work: Workspace, shared: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of a bucket that are in different components.

    A bucket's largest component is its main one.  All others in the bucket
    are probes against the main component's members in such buckets and
    against each other.
    """
    members = shared.filter("size > 2").join(components.withColumnRenamed("node", "doc_id"), "doc_id")
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n_here"))
    main = (sizes.groupBy("key").agg(F.max(F.struct("n_here", "component")).alias("m"), F.count("*").alias("parts"))
            .filter("parts > 1").select("key", F.col("m.component").alias("main")))
    members = work.save(members.join(main, "key").groupBy("main", "doc_id", "component")
                        .agg(F.max(F.col("component") != F.col("main")).alias("probe"), F.max("n").alias("n")), "apart")
    # Each group is cut into so many parts that a block of two parts is bounded.
    parts = lambda total: F.ceil(F.coalesce(total, F.lit(0)) / BLOCK_SHINGLES).cast("int")
    cuts = members.groupBy("main").agg(parts(F.sum("n")).alias("all"), parts(F.sum(F.when(F.col("probe"), F.col("n")))).alias("probes"))
    members = members.join(cuts, "main").withColumn("h", F.abs(F.xxhash64("doc_id") % 1_000_003))
    own = F.col("h") % F.col("probes")
    every = members.withColumn("p", F.explode(F.sequence(F.lit(0), F.col("probes") - 1))).select(
        "main", "doc_id", "component", F.lit(False).alias("probe"), "p", (F.col("h") % F.col("all")).alias("q"))
    probes = members.filter("probe").withColumn("q", F.explode(F.sequence(F.lit(0), F.col("all") - 1))).select(
        "main", "doc_id", "component", "probe", own.cast("int").alias("p"), F.col("q").cast("bigint"))
    schema = T.StructType([T.StructField("a", sets.schema["doc_id"].dataType), T.StructField("b", sets.schema["doc_id"].dataType)])
    from pyspark.sql.pandas.types import to_arrow_type
    compare = _compare_block(percent, to_arrow_type(sets.schema["doc_id"].dataType))
    return work.save(every.union(probes).join(sets, "doc_id").groupBy("main", "p", "q").applyInArrow(compare, schema), "between")
