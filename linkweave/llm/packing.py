"""Packing of tokenized documents into sequences of a fixed length.

The plan is made over the histogram of piece lengths, which has at most one
entry for each length up to the capacity, however many pieces there are.  Each
sequence starts with the longest piece left; a single piece, a pair or a triple
that fills the gap exactly is looked up by its length sum, and only where none
is available does the longest piece that fits go in.  One pattern of lengths is
used as often as its pieces last, so the plan stays small, and every piece
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.tokens import WORDS_BYTES, token_slices
from linkweave.session import Workspace, ship_package


def token_pieces(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                 words_bytes: int = WORDS_BYTES) -> DataFrame:
    """Token ids of each document and ``end_id``, cut every ``capacity`` ids.

    Returns doc_id, piece (from 0), start (the document's ids before the
    piece), length and ids (little-endian unsigned 32-bit).  A null text is
    empty and gives one piece with ``end_id``; repeated rows give repeated
    pieces; other columns of ``docs`` are left out.  ``words_bytes`` of text are
    encoded together.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition)
    key = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", key), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def cut(batches):
        for batch in batches:
            for first, end, ids, offsets in token_slices(vocabulary.value, batch.column("text"), words_bytes):
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                begins = offsets[:-1] + np.arange(end - first)
                sizes = np.diff(offsets) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(end - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                bounds = np.append(begins[row] + start, len(ids)).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first).take(pa.array(row)),
                    pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(np.minimum(sizes[row] - start, capacity)),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]),
                ], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class _Sums:
    """Available single pieces, pairs and triples by their length sum.

    Pieces are only ever taken away, so a sum that has no pair left never gets
    one again, and a remembered pair is looked for anew only once it is used up.
    """

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self._pair: dict[int, int] = {}

    def _pair_for(self, total: int) -> int:
        """The longer length of a pair that sums to ``total``, or 0."""
        longer = self._pair.get(total, -1)
        if longer == 0 or longer > 0 and self._has(longer, total - longer):
            return longer
        low = np.arange((total + 1) // 2, total)
        high = self.left[low], self.left[total - low]
        fits = np.flatnonzero((high[0] > 0) & (high[1] > (low == total - low)))
        self._pair[total] = longer = int(low[fits[-1]]) if len(fits) else 0
        return longer

    def _has(self, *lengths: int) -> bool:
        return all(self.left[x] >= lengths.count(x) for x in lengths)

    def exactly(self, gap: int) -> tuple[int, ...]:
        if self.left[gap]:
            return (gap,)
        if longer := self._pair_for(gap):
            return longer, gap - longer
        for first in np.flatnonzero(self.left[:gap - 1])[::-1].tolist():
            longer = self._pair_for(gap - first)
            if longer and self._has(first, longer, gap - first - longer):
                return first, longer, gap - first - longer
        return ()

    def longest(self, gap: int) -> int:
        fits = np.flatnonzero(self.left[:gap + 1])
        return int(fits[-1]) if len(fits) else 0


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (number of sequences, {length: pieces in each}).

    ``counts[n]`` is the number of pieces of length n, for n up to ``capacity``.
    """
    sums, plan = _Sums(counts), []
    while longest := sums.longest(capacity):
        before, taken, gap = sums.left.copy(), [longest], capacity - longest
        sums.left[longest] -= 1
        while gap:
            more = sums.exactly(gap) or (sums.longest(gap),)
            if not more[0]:
                break
            for length in more:
                sums.left[length] -= 1
            taken.extend(more)
            gap -= sum(more)
        pattern = {x: taken.count(x) for x in sorted(set(taken), reverse=True)}
        times = min(int(before[x]) // n for x, n in pattern.items())
        for length, n in pattern.items():
            sums.left[length] = before[length] - n * times
        plan.append((times, pattern))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``capacity`` tokens.

    ``pieces`` has an integer column length (1 to ``capacity``) and any others;
    its own sequence_id and offset, if any, are replaced.  The pieces of one
    sequence lie next to each other from offset 0.  Equal rows are different
    pieces.  An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    work = Workspace(spark, "packing")
    pieces = work.save(pieces.drop("sequence_id", "offset"), "pieces")
    names = pieces.columns
    # Ordering by length and then by a hash spreads a very common length over
    # many tasks; a row's number in its task gives its place in that order.
    order = [F.col("length"), F.xxhash64(*names)]
    placed = work.save(pieces.repartitionByRange(*order).sortWithinPartitions("length")
                       .withColumn("_place", F.monotonically_increasing_id()), "ordered")
    tasks = {r[0]: r[1] for r in placed.groupBy(F.shiftright("_place", 33)).count().collect()}
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in placed.groupBy("length").count().collect():
        counts[length] = n

    before = np.zeros(max(tasks, default=0) + 2, np.int64)
    for task, n in tasks.items():
        before[task + 1] = n
    before = np.cumsum(before)
    used, sequence, runs = np.cumsum(counts) - counts, 0, []
    for times, pattern in plan_sequences(counts, capacity):
        offset = 0
        for length, n in pattern.items():
            runs.append((used[length], sequence, n, offset, length))
            used[length] += n * times
            offset += n * length
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 5).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(at: pd.Series) -> pd.DataFrame:
        rank = before[at.to_numpy() >> 33] + (at.to_numpy() & ((1 << 33) - 1))
        run = np.searchsorted(runs[0], rank, "right") - 1
        rank = rank - runs[0][run]
        return pd.DataFrame({"sequence_id": runs[1][run] + rank // runs[2][run],
                             "offset": runs[3][run] + rank % runs[2][run] * runs[4][run]})

    return placed.withColumn("_at", place("_place")).select(*names, "_at.sequence_id", "_at.offset")
