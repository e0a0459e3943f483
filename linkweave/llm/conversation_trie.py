"""The prefix tree of conversations that are rebuilt from parts of stored ones.

A rebuilt conversation is the first turns of a base conversation followed by its
own turns after a cut.  Its turns are never copied together: a prefix of turns
t1..tn has the fingerprint ``sum(t[i] * B**i)`` modulo a prime, and that of two
sequences one after the other follows from their own fingerprints and lengths,

    f(head + suffix) = f(head) + B**len(head) * f(suffix),

so each stored turn is hashed once and every rebuilt prefix is a product of two
stored figures.  Turns stand for themselves by 128 bits of their SHA-256
digest.  Prefixes with one fingerprint form a node; that all of them end in the
same turn is checked for every node, which by induction proves them equal.

A node's members are counted and its subtree summed without walking the tree:
every node is charged to its member with the smallest id, and a subtree's sum
is that of the charges of its members.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkweave.session import Workspace, ship_package

PRIME, LANES = 2**31 - 1, 4
#: Rows summed by one window, and the range of ids joined into one string.
_BLOCK, _ID_RANGE = 10_000, 10_000
_TURN, _SUM = [f"t{k}" for k in range(LANES)], [f"f{k}" for k in range(LANES)]
_NODE = ["depth", *_SUM]


def _bases(attempt: int) -> list[int]:
    rng = random.Random(attempt)
    return [rng.randrange(10**6, PRIME) for _ in range(LANES)]


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents below 2**30."""
    digits = []
    for shift in range(0, 30, 6):
        table = F.lit([pow(base, i << shift, PRIME) for i in range(64)])
        digits.append(F.element_at(table, (F.shiftright(exponent, shift).bitwiseAND(63) + 1).cast("int")).cast("long"))
    return reduce(lambda x, y: x * y % PRIME, digits)


def _stored_prefixes(turns: DataFrame, bases: list[int], work: Workspace) -> DataFrame:
    """One row for each stored turn: conv_id, pos (from 1), n_bytes, the turn's
    digest and the fingerprint of its conversation up to it.

    A conversation may be longer than one task can hold, so its turns are dealt
    out by range, summed within each part, and the parts' products combined.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    narrow = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    order = ["conv_id", "turn", "digest", "tie"]
    rows = narrow.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    word = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    rows = work.save(rows.select("conv_id", "n_bytes", *[word(k).alias(t) for k, t in enumerate(_TURN)],
                                 F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "turns")
    so_far = Window.partitionBy("conv_id", "part").orderBy("row")
    rows = rows.withColumn("n", F.row_number().over(so_far).cast("long"))
    rows = rows.select("*", *[(F.col(t) * _power(b, F.col("n")) % PRIME).alias(f"x{k}") for k, (t, b) in enumerate(zip(_TURN, bases))])
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"), *[(F.sum(f"x{k}") % PRIME).alias(f"x{k}") for k in range(LANES)])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    parts = parts.withColumn("n_before", before("n"))
    parts = parts.select("conv_id", "part", "n_before", *[
        (before(F.col(f"x{k}") * _power(b, F.col("n_before")) % PRIME) % PRIME).alias(f"b{k}") for k, b in enumerate(bases)])
    rows = rows.select("conv_id", "part", "n", "n_bytes", *_TURN, *[(F.sum(f"x{k}").over(so_far) % PRIME).alias(f"s{k}") for k in range(LANES)])
    return work.save(rows.join(parts, ["conv_id", "part"]).select(
        "conv_id", (F.col("n_before") + F.col("n")).alias("pos"), "n_bytes", *_TURN,
        *[((F.col(f"b{k}") + F.col(f"s{k}") * _power(b, F.col("n_before"))) % PRIME).alias(f) for k, (f, b) in enumerate(zip(_SUM, bases))]), "prefixes")


def _members(prefixes: DataFrame, plan: DataFrame, bases: list[int], work: Workspace) -> DataFrame:
    """One row for each rebuilt conversation and depth: the turn there, the
    fingerprint up to it, and whether the conversation ends there."""
    sizes = prefixes.groupBy("conv_id").agg(F.max("pos").alias("n"))
    cut = lambda conv, pos, name: prefixes.select(F.col("conv_id").alias(conv), F.col("pos").alias(pos), *[F.col(f).alias(f"{name}{k}") for k, f in enumerate(_SUM)])
    plan = plan.select("conv_id", "base_id", F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("long").alias("head"))
    plan = plan.join(sizes, "conv_id", "left").join(sizes.select(F.col("conv_id").alias("base_id"), F.col("n").alias("n_base")), "base_id", "left")
    plan = plan.withColumn("kept", F.least("head", F.coalesce("n_base", F.lit(0))))
    plan = plan.withColumn("length", F.col("kept") + F.greatest(F.coalesce("n", F.lit(0)) - F.col("head"), F.lit(0)))
    plan = plan.join(cut("base_id", "kept", "b"), ["base_id", "kept"], "left").join(cut("conv_id", "head", "o"), ["conv_id", "head"], "left")
    plan = work.save(plan.fillna(0, [f"{x}{k}" for x in "bo" for k in range(LANES)]), "plan")

    ends = (F.col("depth") == F.col("length")).alias("ends")
    root = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"),
                       *[F.lit(0).cast("long").alias(c) for c in _TURN + _SUM], (F.col("length") == 0).alias("ends"))
    heads = plan.filter("kept > 0").select("conv_id", "base_id", "length", F.explode(F.sequence(F.lit(1).cast("long"), "kept")).alias("depth"))
    heads = heads.join(prefixes.withColumnsRenamed({"conv_id": "base_id", "pos": "depth"}), ["base_id", "depth"])
    own = prefixes.join(plan.filter("length > kept"), "conv_id").filter("pos > head").withColumn("depth", F.col("kept") + F.col("pos") - F.col("head"))
    for k, (f, b) in enumerate(zip(_SUM, bases)):
        # A base with fewer turns than the cut moves the suffix to the front.
        suffix = (F.col(f) - F.col(f"o{k}") + PRIME) % PRIME * _power(pow(b, -1, PRIME) if b else 0, F.col("head") - F.col("kept")) % PRIME
        own = own.withColumn(f, (F.col(f"b{k}") + suffix) % PRIME)
    columns = ["conv_id", "depth", "n_bytes", *_TURN, *_SUM, ends]
    return work.save(root.union(heads.select(*columns)).union(own.select(*columns)), "members")


def _end_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending
    and joined by commas.

    Ids are joined in ranges first, so what one task reads in order is a few long strings.
    """
    ship_package(members.sparkSession)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = members.filter("ends").groupBy(*_NODE, F.floor(F.col("conv_id") / _ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in list(zip(*done))[:-1]] + [pa.array([x[-1] for x in done])], names=[*_NODE, "ends_sha256"])

        for rows in batches:
            ids = rows.column("ids").to_pylist()
            for key, piece in zip(zip(*(rows.column(c).to_pylist() for c in _NODE)), ids):
                if key == node:
                    state.update(b"," + piece.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(piece.encode())
            if done:
                yield batch()
                done = []
        if node is not None:
            done = [(*node, state.hexdigest())]
            yield batch()

    dealt = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "range").select(*_NODE, "ids")
    return dealt.mapInArrow(digest, ", ".join(f"{c} long" for c in _NODE) + ", ends_sha256 string")


def conversation_trie(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The tree of all prefixes of rebuilt conversations, one row for each node.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns are
    ordered by turn, null first, and equal ones by a digest of role and text.
    A null role or text is empty; turns without a conv_id are left out; other
    columns are ignored.  ``plan`` has one row for each conversation to rebuild:
    conv_id, base_id and head.  It becomes the first ``head`` turns of
    ``base_id`` (all if there are fewer) and its own turns after its first
    ``head``.  A base that isn't stored has no turns.

    A node's id is its smallest member and its depth; the root has depth 0 and
    no text.  Columns: conv_id, depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (bytes
    of last texts that members after the first needn't repeat, summed over the
    subtree) and ends_sha256 (of the ids of members that end there).  Without
    conversations there are no nodes.
    """
    for attempt in range(3):
        work, bases = Workspace(turns.sparkSession, "conversations"), _bases(attempt)
        members = _members(_stored_prefixes(turns, bases, work), plan, bases, work)
        nodes = work.save(members.groupBy(*_NODE).agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("n_bytes").alias("n_bytes"),
            *[F.min(t).alias(t) for t in _TURN], *[F.max(t).alias(f"{t}_last") for t in _TURN]), "nodes")
        if nodes.filter(" OR ".join(f"{t} <> {t}_last" for t in _TURN)).isEmpty():
            break
        work.drop()
    else:
        raise RuntimeError("different prefixes share a fingerprint under every base tried")

    up = [((F.col(f) - F.col(t) * _power(b, F.col("depth")) % PRIME + PRIME) % PRIME).alias(f"up_{f}") for f, t, b in zip(_SUM, _TURN, bases)]
    nodes = nodes.select(*_NODE, "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), (F.col("depth") - 1).alias("up_depth"), *up)
    parent = {f"up_{c}": c for c in _NODE}
    children = nodes.filter("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children")).withColumnsRenamed(parent)
    nodes = work.save(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]), "counted")

    # What each conversation is charged for, and what of it lies above a node.
    charges = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = members.select("conv_id", *_NODE).join(charges.filter("saved > 0 OR leaves > 0"), "conv_id").groupBy(*_NODE).agg(
        F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    block = F.floor(F.col("depth") / _BLOCK)
    blocks = nodes.groupBy("conv_id", block.alias("block")).agg(F.sum("saved").alias("saved"))
    rows_before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", F.sum("saved").over(rows_before("conv_id").orderBy("block")).alias("blocks_above"))
    above = nodes.withColumn("block", block).withColumn("above", F.sum("saved").over(rows_before("conv_id", "block").orderBy("depth")))
    above = above.join(blocks, ["conv_id", "block"]).fillna(0, ["above", "blocks_above"])

    parents = nodes.select(*[F.col(c).alias(f"up_{c}") for c in _NODE], F.col("conv_id").alias("parent_conv_id"))
    found = above.join(below, _NODE, "left").join(_end_digests(members), _NODE, "left").join(parents, list(parent), "left")
    return work.finish(found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("all_saved") - F.col("above") - F.col("blocks_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
