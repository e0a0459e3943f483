"""The prefix tree of rebuilt conversations against plain Python."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from linkweave.llm import conversation_trie as trie
from linkweave.llm import jobs


def brute_trie(rows, plan):
    """Every node of the tree, from rebuilt lists of turns."""
    stored = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            digest = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()
            stored[conv].append((turn is not None, turn or 0, digest, role, text))
    turns = {c: [x[3:] for x in sorted(t)] for c, t in stored.items()}
    nodes, ends = defaultdict(set), defaultdict(list)
    for conv, base, head in plan:
        rebuilt = tuple(turns.get(base, [])[:head] + turns.get(conv, [])[head:])
        ends[rebuilt].append(conv)
        for depth in range(len(rebuilt) + 1):
            nodes[rebuilt[:depth]].add(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    for node, convs in nodes.items():
        own = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += own
    return sorted((min(c), len(n), min(nodes[n[:-1]]) if n else None, len(c), children.get(n, 0), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()) for n, c in nodes.items())


def test_small_trees(spark, monkeypatch):
    # Made-up turns: repeated rows, nulls, a long conversation, equal and turnless ones.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "täg"), (1, 2, "user", "x"), (2, 0, "user", "hi"), (2, 1, "assistant", "täg"),
            (3, None, None, "hi"), (3, 5, "user", None), (3, 5, "user", None), (4, 0, "user", "only"), (None, 0, "user", "lost"),
            *[(5, i, "user", f"t{i % 7}") for i in range(60)], *[(25_000, i, "user", f"t{i % 7}") for i in range(70)]]
    plan = [(1, 1, 0), (2, 1, 2), (3, 1, 1), (4, 99, 3), (5, 1, 2), (25_000, 5, 40), (7, 1, 5)]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    rebuilt = spark.createDataFrame(plan, "conv_id long, base_id long, head long")
    monkeypatch.setattr(trie, "_BLOCK", 8)
    want = brute_trie(rows, plan)
    found = sorted(map(tuple, trie.conversation_trie(turns, rebuilt).collect()), key=lambda r: r[:2])
    assert found == sorted(want, key=lambda r: r[:2])
    # With bases of zero all prefixes collide; another attempt must mend that.
    good = trie._bases
    monkeypatch.setattr(trie, "_bases", lambda attempt: good(attempt) if attempt else [0] * trie.LANES)
    assert sorted(map(tuple, trie.conversation_trie(turns, rebuilt).collect()), key=lambda r: r[:2]) == found
    monkeypatch.setattr(trie, "_bases", lambda attempt: [0] * trie.LANES)
    with pytest.raises(RuntimeError):
        trie.conversation_trie(turns, rebuilt)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(turns, spark.createDataFrame([], "conv_id long, base_id long, head long")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_on_stored_conversations(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    plan = [(c, c - c % 5, zlib.crc32(str(c).encode()) % 9) for c in {r[0] for r in rows}]
    found = sorted(map(tuple, jobs.share_conversation_prefixes(spark, f"{data_root}/{folder}").collect()), key=lambda r: r[:2])
    assert found == sorted(brute_trie(rows, plan), key=lambda r: r[:2])
