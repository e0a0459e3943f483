"""Removal of long passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else.  Comparing the strings at every position would shuffle a row for each
byte, so each position is represented by an anchor: of the shorter strings
inside its window, the one with the smallest hash.  Equal windows have equal
anchors at the same place, about one position in a hundred is an anchor, and
all windows of one anchor are decided together where the whole text around it
occurs again.  Where only the anchor does, its windows are compared in blocks
of eight, and single windows only where a block is partly repeated.  The result
is exact but for collisions of 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.joins import join_texts
from linkweave.llm.textarrays import RollingHash, text_slices
from linkweave.session import Workspace, ship_package

BLOCK = 8


def _row() -> Column:
    """What names a row in the steps between; equal rows have one name."""
    return F.xxhash64("doc_id", "text")


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``length`` bytes that lie in one text.

    Returns the text's number, the first window, the anchor, the number of
    successive windows it stands for, and the hashes of the anchor and of all
    bytes of those windows.  Equal hashes are decided by the leftmost place.
    """
    core = length // 2
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    hashes = RollingHash(data)
    value = hashes.windows(core)
    value &= np.uint64(0xFFFFFFFF00000000)
    value |= np.arange(len(value), dtype=np.uint64)
    across = length - core + 1
    rows = np.concatenate((value, np.full(-len(value) % across, 2**64 - 1, np.uint64))).reshape(-1, across)
    tail = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    head = np.minimum.accumulate(rows, 1).ravel()
    count = len(value) - across + 1
    anchor = (np.minimum(tail[:count], head[across - 1:across - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Windows that begin in the last length-1 bytes of a text reach into the next.
    change = np.ones(count, bool)
    change[1:] = anchor[1:] != anchor[:-1]
    inside = np.ones(count, bool)
    for end in offsets[1:-1].tolist():
        inside[max(end - length + 1, 0):end] = False
    change[offsets[:-1][offsets[:-1] < count]] = True
    change[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(change)
    last = np.append(first[1:], count)
    good = inside[first]
    first, last = first[good], last[good]
    anchor = anchor[first]
    text = np.searchsorted(offsets, first, "right") - 1
    return (text, first, anchor, last - first, hashes.of(anchor, anchor + core), hashes.of(first, last - 1 + length))


def _long(array: np.ndarray) -> pa.Array:
    return pa.array(array.astype(np.uint64, copy=False).view(np.int64))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches):
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for begin, _, data, offsets in text_slices(batch.column("text")):
                text, first, anchor, windows, core, whole = find_anchors(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[begin + text]), pa.array((first - offsets[text]).astype(np.int32)),
                     pa.array((anchor - first).astype(np.int32)), pa.array(windows.astype(np.int32)), _long(core), _long(whole)],
                    names=["row", "first", "shift", "windows", "core", "whole"])

    return docs.select(_row().alias("row"), "text").mapInArrow(
        scan, "row long, first int, shift int, windows int, core long, whole long")


def _contexts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes around anchors: all whole blocks of windows as far as the text reaches."""
    def cut(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            out = []
            for i in range(batch.num_rows):
                text, row = texts[i].as_py(), batch.column("row")[i].as_py()
                for spot in batch.column("spots")[i].as_py():
                    # Windows are numbered from the anchor back, in blocks.
                    low = spot["shift"] - spot["windows"] + 1
                    high = -(-(spot["shift"] + 1) // BLOCK) * BLOCK
                    start = spot["first"] + spot["shift"] - high + 1
                    end = spot["first"] + spot["shift"] - low // BLOCK * BLOCK + length
                    out.append({"row": row, "start": max(start, 0), "missing": max(-start, 0), "blocks": high // BLOCK - low // BLOCK,
                                "bytes": text[max(start, 0):end]})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("missing", pa.int32()), ("blocks", pa.int32()), ("bytes", pa.binary())])
    spots = wanted.groupBy("row").agg(F.collect_list(F.struct("first", "shift", "windows")).alias("spots"))
    # Equal rows give equal contexts, which later steps count once.
    return join_texts(docs.select(_row().alias("row"), "text"), spots, "row", entries=wanted.count()).mapInArrow(
        cut, "row long, start int, missing int, blocks int, bytes binary")


def _blocks(contexts: DataFrame, length: int, size: int) -> DataFrame:
    """Each context's runs of ``size`` windows: the hash of the bytes that all of
    them share, and of all their bytes (null if the text ends before)."""
    def split(batches):
        for batch in batches:
            for begin, _, data, offsets in text_slices(batch.column("bytes")):
                hashes = RollingHash(data)
                n = batch.column("blocks").to_numpy()[begin:begin + len(offsets) - 1]
                text = np.repeat(np.arange(len(n)), n)
                missing = batch.column("missing").to_numpy()[begin + text].astype(np.int64)
                at = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * size - missing
                start, end = offsets[text] + at, offsets[text + 1]
                some = (at + size > 0) & (start + length <= end)
                text, at, start, end = text[some], at[some], start[some], end[some]
                full = (at >= 0) & (start + size - 1 + length <= end)
                whole = hashes.of(np.where(full, start, 0), np.where(full, start + size - 1 + length, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(begin + text)),
                     pa.array((batch.column("start").to_numpy()[begin + text] + at).astype(np.int32)),
                     _long(hashes.of(start + size - 1, start + length)),
                     pa.array(whole.view(np.int64), mask=~full)], names=["row", "first", "core", "whole"])

    return contexts.mapInArrow(split, "row long, first int, core long, whole long")


def repeated_spans(docs: DataFrame, work: Workspace, length: int) -> DataFrame:
    """Ranges of bytes (row, first, end) whose strings occur again; they overlap."""
    anchors = work.save(_anchors(docs, length), "anchors")
    again = lambda df, key: df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).filter("n > 1").select(key)
    cores = work.save(again(anchors, "core"), "cores")
    anchors = work.save(anchors.join(cores, "core"), "candidates")
    classes = anchors.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "shift", "windows")).alias("one"))
    classes = work.save(classes, "classes")
    spans = anchors.join(classes.filter("n > 1").select("core", "whole"), ["core", "whole"]).select(
        "row", "first", (F.col("first") + F.col("windows") - 1 + length).alias("end"))
    # One of each kind of text around an anchor is enough to compare with.
    mixed = again(classes, "core")
    wanted = work.save(classes.join(mixed, "core").select("one.*"), "wanted")
    contexts = work.save(_contexts(docs, wanted, length), "contexts")
    blocks = work.save(_blocks(contexts, length, BLOCK), "blocks").distinct()
    repeated = blocks.join(again(blocks, "whole"), "whole").select("row", "first", (F.col("first") + BLOCK - 1 + length).alias("end"))
    # A block that is repeated as a whole still has to be there for others that share a part of it.
    kinds = (blocks.groupBy("core", F.coalesce("whole", F.xxhash64("row", "first")).alias("kind"))
             .agg(F.min(F.struct("row", "first")).alias("one")))
    partly = kinds.join(again(kinds, "core"), "core").select("one.row", F.col("one.first").alias("block")).distinct()
    numbers = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.col("start") - F.col("missing") + i * BLOCK)
    inside = contexts.join(partly.groupBy("row").agg(F.collect_list("block").alias("open")), "row").withColumn(
        "block", F.explode(F.array_intersect(numbers, "open")))
    offset = F.col("block") - F.col("start")
    inside = inside.select(
        "row", F.greatest("block", F.lit(0)).alias("start"), F.lit(0).alias("missing"), F.lit(BLOCK).alias("blocks"),
        F.substring("bytes", F.greatest(offset, F.lit(0)) + 1, F.lit(BLOCK - 1 + length) + F.least(offset, F.lit(0))).alias("bytes"))
    single = work.save(_blocks(inside, length, 1), "windows").distinct()
    single = single.join(again(single, "whole"), "whole").select("row", "first", (F.col("first") + length).alias("end"))
    return work.save(spans.union(repeated).union(single), "spans")


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut passages that occur again out of every text.

    Returns the columns of ``docs`` with ``kept`` (the bytes left, joined) and
    ``removed`` (the maximal removed runs as start and end byte); columns of
    these names are replaced.  All strings are judged on the input, so a
    passage goes from each place it occurs in, overlaps and places in the same
    text included.  A null text is empty.  Equal rows are repeats of each
    other.  A text shorter than ``length`` bytes stays whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "repeated-passages")
    docs = docs.drop("kept", "removed", "_row", "_spans")
    spans = repeated_spans(docs, work, length)
    entries = spans.count()
    packed = F.shiftleft(F.col("first").cast("bigint"), 32) + F.col("end")
    spans = work.save(spans.groupBy(F.col("row").alias("_row")).agg(F.sort_array(F.collect_set(packed)).alias("_spans")), "by-row")
    names = docs.columns

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            kept, runs = [], []
            for i in range(batch.num_rows):
                text, spans = texts[i].as_py() or b"", batch.column("_spans")[i].values
                if spans is None or not len(spans):
                    kept.append(text)
                    runs.append([])
                    continue
                start, end = np.divmod(spans.to_numpy(), 1 << 32)
                reach = np.maximum.accumulate(end)
                new = np.concatenate(([True], start[1:] > reach[:-1]))
                start, end = start[new], np.append(reach[:-1][new[1:]], reach[-1])
                edges = [0, *np.stack((start, end), 1).ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                runs.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
            own = [batch.column(x) for x in names]
            yield pa.RecordBatch.from_arrays([*own, pa.array(kept, pa.binary()), pa.array(
                runs, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], names=[*names, "kept", "removed"])

    run = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*docs.schema, T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(run))])
    return join_texts(docs.withColumn("_row", _row()), spans, "_row", "left", entries).drop("_row").mapInArrow(cut, schema)
