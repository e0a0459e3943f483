"""Token ids of a corpus in grammar-compressed shards with random access.

File format: a Parquet table with one row per shard, in ascending doc_id order.

==============  =====================================================
part, shard     place of the shard; (part, shard) order is doc_id order
first           ids of the part before this shard
n_tokens        ids of the shard
doc_ids         its documents, ascending
doc_symbols     where each document's symbols start in ``symbols``
doc_tokens      ids of each document
low, high       least and greatest doc_id, nulls aside
first_rule      symbols from this number on stand for two others
rules           those pairs, unsigned 32-bit, one after another
lengths         how many ids each rule expands to, unsigned 32-bit
symbols         the compressed ids, unsigned 32-bit
==============  =====================================================

Pairs never reach over a document's end, so any document can be decoded from
its own symbols, and any position found from the lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.tokens import gather, word_slices
from linkweave.session import ship_package

#: Pairs replaced together in one pass, and the fewest uses that pay for a rule.
PAIRS_A_PASS, LEAST_USES = 4096, 4


class _Pairs:
    """The pairs of neighbouring symbols that may pay for a rule, with their places.

    Symbols stay at the places of their first ids and are linked to their
    neighbours, so a replacement changes only the pairs beside it.  New pairs
    hold a new symbol and so are never among the known ones.  ``weights`` says
    how often each place counts, by default once.
    """

    def __init__(self, ids: np.ndarray, ends: np.ndarray, weights: np.ndarray | None = None):
        size, self._weights = len(ids), weights
        self.symbols = np.append(ids, 0).astype(np.uint32)
        # The place after the last one stands for a document's end.
        self.next = np.arange(1, size + 2, dtype=np.int32)
        self.before = np.arange(-1, size, dtype=np.int32)
        self.next[ends[ends > 0] - 1] = self.next[size] = size
        self.before[np.concatenate(([0], ends))] = size
        self.kind = np.full(size + 1, -1, np.int32)
        self.uses = self._begins = self._lengths = np.empty(0, np.int64)
        # Every replacement makes two new pairs at most.
        self._places, self._filled = np.empty(3 * size, np.int32), 0
        self.add(np.flatnonzero(self.next[:size] < size))

    def _count(self, numbers: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """How often each number up to ``size`` is used at some places."""
        return np.bincount(numbers, None if self._weights is None else self._weights[at], size).astype(np.int64)

    def add(self, at: np.ndarray) -> None:
        """Count the new pairs that begin at some places."""
        left, right = self.symbols[at].astype(np.uint64), self.symbols[self.next[at]]
        bits, place_bits = int(right.max(initial=0)).bit_length(), len(self.kind).bit_length()
        if int(left.max(initial=0)).bit_length() + bits + place_bits <= 64:
            # One sort of plain numbers brings the places along.
            ordered = np.sort((left << np.uint64(bits) | right) << np.uint64(place_bits) | at.astype(np.uint64))
            at = (ordered & np.uint64((1 << place_bits) - 1)).astype(np.int32)
            ordered >>= np.uint64(place_bits)
        else:
            pairs = left << np.uint64(32) | right
            order = np.argsort(pairs, kind="stable")
            at, ordered = at[order], pairs[order]
        begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        lengths = np.diff(np.append(begins, len(ordered)))
        uses = lengths if self._weights is None or not len(at) else np.add.reduceat(self._weights[at], begins)
        pays = uses >= LEAST_USES
        at, lengths = at[np.repeat(pays, lengths)], lengths[pays]
        self.kind[at] = np.repeat(np.arange(len(self.uses), len(self.uses) + len(lengths), dtype=np.int32), lengths)
        self._places[self._filled:self._filled + len(at)] = at
        self._begins = np.append(self._begins, self._filled + np.cumsum(lengths) - lengths)
        self.uses = np.append(self.uses, uses[pays])
        self._lengths = np.append(self._lengths, lengths)
        self._filled += len(at)

    def frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the most frequent pairs, and the number of the pair at each: 0 for the most frequent."""
        while len(kinds := np.flatnonzero(self.uses >= LEAST_USES)):
            if len(kinds) > PAIRS_A_PASS:
                kinds = kinds[np.argpartition(-self.uses[kinds], PAIRS_A_PASS)[:PAIRS_A_PASS]]
            # In the order of the text, neighbours are near in memory too.
            lengths, bits = self._lengths[kinds], PAIRS_A_PASS.bit_length()
            found = self._places[np.arange(lengths.sum()) + np.repeat(self._begins[kinds] - np.cumsum(lengths) + lengths, lengths)].astype(np.int64)
            found <<= bits
            found |= np.repeat(np.arange(len(kinds)), lengths)
            found.sort()
            at, number = found >> bits, found & ((1 << bits) - 1)
            there = self.kind[at] == kinds[number]
            at, number = at[there], number[there]
            # In a run of one symbol, every second pair counts.
            after = self.next[at]
            same = np.flatnonzero(self.symbols[at] == self.symbols[after])
            if len(same):
                first = np.append(True, after[same[:-1]] != at[same[1:]])
                start = np.flatnonzero(first)[np.cumsum(first) - 1]
                second = np.ones(len(at), bool)
                second[same[(np.arange(len(same)) - start) % 2 == 1]] = False
                at, number = at[second], number[second]
            uses = self._count(number, at, len(kinds))
            # Uses only fall, so a rare pair is left out for good.
            self.uses[kinds[uses < LEAST_USES]] = 0
            if (uses >= LEAST_USES).any():
                rank = np.empty(len(kinds), np.int64)
                rank[np.argsort(-uses, kind="stable")] = np.arange(len(kinds))
                pays = uses[number] >= LEAST_USES
                return at[pays], rank[number[pays]]
        return np.empty(0, np.int32), np.empty(0, np.int64)

    def replace(self, at: np.ndarray, symbols: np.ndarray) -> None:
        """Put new symbols in place of the pairs that begin at some places."""
        second, before = self.next[at], self.before[at]
        for gone in (at, second, before):
            gone = gone[self.kind[gone] >= 0]
            self.uses -= self._count(self.kind[gone], gone, len(self.uses))
            self.kind[gone] = -1
        after = self.next[second]
        self.symbols[at], self.next[at], self.before[after] = symbols, after, at
        self.next[second] = -1
        before = self.before[at]
        end, oldest = len(self.kind) - 1, symbols.min()
        before = before[(before < end) & (self.symbols[before] < oldest)]
        self.add(np.concatenate((at[after < end], before)))


    def replace_all(self, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replace pairs by symbols from ``top`` on until none pays for a rule.

        Returns the symbols, how many there are before each place, and the rules.
        """
        rules, numbers = [np.empty((0, 2), np.uint32)], np.full(len(self.kind), PAIRS_A_PASS, np.int32)
        while len((found := self.frequent())[0]):
            at, number = found
            numbers[at] = number
            chosen = (number < numbers[self.next[at]]) & (number < numbers[self.before[at]])
            numbers[at] = PAIRS_A_PASS
            at, number = at[chosen], number[chosen]
            # Overlaps may leave too few uses; the most frequent pair keeps all of its own.
            pays = self._count(number, at, 0) >= LEAST_USES
            at, number = at[pays[number]], (np.cumsum(pays) - 1)[number[pays[number]]]
            one = np.empty(int(pays.sum()), np.int64)
            one[number] = at
            rules.append(np.stack((self.symbols[one], self.symbols[self.next[one]]), 1))
            self.replace(at, number.astype(np.uint32) + np.uint32(top))
            top += len(one)
        left = self.next[:-1] >= 0
        return self.symbols[:-1][left], np.append(0, np.cumsum(left)), np.concatenate(rules)


def compress_words(ids: np.ndarray, counts: np.ndarray, codes: np.ndarray, ends: np.ndarray,
                   first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs of symbols by new ones until none pays for a rule.

    The documents are given as numbers of words, ``codes``, with the places
    after each document's last one, ``ends``; ``ids`` are those of the words one
    after another, and ``counts`` how many each has.  Pairs inside words come
    first and are replaced once for all uses of a word, then all others.
    Returns the symbols, the places after each document's last symbol, and the
    rules as rows of two symbols.  Where pairs overlap, the more frequent one is
    replaced.
    """
    # Until the end, rules are numbered from the greatest id on, as small numbers sort faster.
    lowest, word_ends = int(ids.max(initial=0)) + 1, np.cumsum(counts)
    uses = np.repeat(np.bincount(codes, minlength=len(counts)), counts)
    symbols, before, rules = _Pairs(ids, word_ends, uses).replace_all(lowest)
    symbols, code_ends = gather(symbols, np.diff(before[word_ends], prepend=0), codes)
    ends = np.append(0, code_ends)[ends]
    symbols, before, more = _Pairs(symbols, ends).replace_all(lowest + len(rules))
    raised = [np.where(x >= lowest, x + np.uint32(first_rule - lowest), x) for x in (symbols, np.concatenate((rules, more)))]
    return raised[0], before[ends], raised[1]


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``compress_words`` for plain ids, each a word of its own."""
    words, codes = np.unique(ids, return_inverse=True)
    return compress_words(words, np.ones(len(words), np.int64), codes, ends, first_rule)


def _in_levels(rules: np.ndarray, first_rule: int, start: int, join: np.ufunc, more: int = 0) -> np.ndarray:
    """A figure of every rule that follows from those of its two symbols; ids have ``start``."""
    parts = np.where(rules >= first_rule, rules.astype(np.int64) - first_rule, len(rules))
    values, last = np.full(len(rules) + 1, start, np.int64), None
    while last is None or (values != last).any():
        last = values
        values = np.append(join(last[parts[:, 0]], last[parts[:, 1]]) + more, start)
    return values[:-1]


def _expansions(rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids that each rule stands for, one rule after another, then all plain
    ids; and where each rule's begin."""
    starts, total = np.cumsum(lengths) - lengths, int(lengths.sum())
    ids = np.concatenate((np.empty(total, np.uint32), np.arange(first_rule, dtype=np.uint32)))
    levels = _in_levels(rules, first_rule, 0, np.maximum, 1)
    order = np.argsort(levels, kind="stable")
    for which in np.split(order, np.flatnonzero(np.diff(levels[order])) + 1):
        parts = rules[which].astype(np.int64).ravel()
        inner = np.where(parts >= first_rule, parts - first_rule, 0)
        if len(parts):
            sizes = np.where(parts >= first_rule, lengths[inner], 1)
            begins = np.where(parts >= first_rule, starts[inner], total + parts)
            to = np.stack((starts[which], starts[which] + sizes[::2]), 1).ravel()
            steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids[np.repeat(to, sizes) + steps] = ids[np.repeat(begins, sizes) + steps]
    return ids, starts


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    return _in_levels(rules, first_rule, 1, np.add)


def decompress(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    ids, starts = _expansions(rules, lengths, first_rule)
    rule = symbols >= first_rule
    which = np.where(rule, symbols.astype(np.int64) - first_rule, 0)
    size = np.where(rule, lengths[which] if len(lengths) else 1, 1)
    begin = np.where(rule, starts[which] if len(starts) else 0, len(ids) - first_rule + symbols.astype(np.int64))
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    places = np.arange(total, dtype=np.int32)
    places += np.repeat((begin - (ends - size)).astype(np.int32), size)
    return ids[places]


def decompress_span(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int,
                    start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end`` of those that ``symbols`` stand for.

    Only the rules that lead there are expanded.
    """
    sizes = np.ones(len(symbols), np.int64)
    rule = symbols >= first_rule
    sizes[rule] = lengths[symbols[rule] - first_rule]
    ends = np.cumsum(sizes)
    end = int(sizes.sum()) if end is None else min(end, int(sizes.sum()))
    if start >= end:
        return np.empty(0, np.uint32)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end) + 1
    skipped, ids = start - int(ends[low] - sizes[low]), symbols[low:high]
    while (rule := ids >= first_rule).any():
        pairs = rules[ids[rule] - first_rule]
        places = (np.cumsum(rule + 1) - 2)[rule]
        ids = np.repeat(ids, rule + 1)
        ids[places], ids[places + 1] = pairs[:, 0], pairs[:, 1]
    return ids[skipped:skipped + end - start]


def _shard_schema(key: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()),
        T.StructField("first", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(key)), T.StructField("doc_symbols", T.ArrayType(T.LongType())),
        T.StructField("doc_tokens", T.ArrayType(T.LongType())), T.StructField("low", key), T.StructField("high", key),
        T.StructField("first_rule", T.LongType()),
        T.StructField("rules", T.BinaryType()), T.StructField("lengths", T.BinaryType()),
        T.StructField("symbols", T.BinaryType())])


def write_token_shards(docs: DataFrame, definition: str, path: str, end_id: int = 1,
                       first_rule: int = 1 << 20) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to ``path`` in shards.

    Each document's ids are followed by ``end_id``.  A null text is empty.
    Repeated doc_ids are kept as separate documents, next to each other; a
    null doc_id comes first.  Other columns are left out.  ``first_rule`` must
    be above every id of the vocabulary.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition)
    schema = _shard_schema(docs.schema["doc_id"].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for first, end, ids, counts, codes, offsets in word_slices(vocabulary.value, batch.column("text")):
                # A document's end is a word of its own.
                codes = np.insert(codes, offsets[1:], len(counts))
                ids, counts = np.append(ids, np.uint32(end_id)), np.append(counts, 1)
                ends = offsets[1:] + np.arange(1, end - first + 1)
                symbols, symbol_ends, rules = compress_words(ids, counts, codes, ends, first_rule)
                sizes = np.diff(np.cumsum(counts[codes])[ends - 1], prepend=0)
                docs = batch.column("doc_id").slice(first, end - first).to_pylist()
                row = {
                    "part": part, "shard": shard, "first": before, "n_tokens": int(sizes.sum()),
                    "doc_ids": docs, "low": next((x for x in docs if x is not None), None), "high": docs[-1],
                    "doc_symbols": np.concatenate(([0], symbol_ends[:-1])), "doc_tokens": sizes,
                    "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
                    "lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(),
                    "symbols": symbols.astype("<u4").tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema=_arrow_schema(schema))
                shard, before = shard + 1, before + row["n_tokens"]

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, schema).write.parquet(path)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _part_starts(shards: DataFrame) -> dict[int, int]:
    """How many ids lie before each part: one figure for each task that wrote shards."""
    totals = sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    return dict(zip([p for p, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))


def _grammar(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, rules, their lengths and the first rule's number of a shard."""
    symbols, rules, lengths = (np.frombuffer(row.column(x)[0].as_buffer(), "<u4") for x in ("symbols", "rules", "lengths"))
    return symbols, rules.reshape(-1, 2), lengths.astype(np.int64), row.column("first_rule")[0].as_py()


def read_documents(spark: SparkSession, path: str, doc_ids: list) -> DataFrame:
    """doc_id and ids of a few documents, decoded from their own symbols alone.

    Parquet skips the shards whose range of doc_ids holds none of them.
    Unknown and null ids give no row, repeated documents one each.
    """
    ship_package(spark)
    wanted = {x for x in doc_ids if x is not None}
    shards = spark.read.parquet(path)
    within = reduce(lambda a, b: a | b, ((F.col("low") <= x) & (F.col("high") >= x) for x in sorted(wanted)), F.lit(False))
    key = shards.schema["low"].dataType

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            symbols, *grammar = _grammar(row)
            bounds = [*row.column("doc_symbols")[0].as_py(), len(symbols)]
            found = [(x, decompress_span(symbols[bounds[i]:bounds[i + 1]], *grammar).astype("<u4").tobytes())
                     for i, x in enumerate(row.column("doc_ids")[0].as_py()) if x in wanted]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], row.schema.field("low").type),
                                              pa.array([x for _, x in found], pa.binary())], names=["doc_id", "ids"])

    return shards.filter(within).mapInArrow(unpack, T.StructType([T.StructField("doc_id", key), T.StructField("ids", T.BinaryType())]))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """The corpus's ids from ``start`` to ``end``, as one row of start and ids
    for each shard that holds some."""
    ship_package(spark)
    shards = spark.read.parquet(path)
    starts = _part_starts(shards)
    # The parts that reach into the range, each with what it has before the range.
    parts = [p for p, q in zip(starts, [*list(starts.values())[1:], end]) if starts[p] < end and q >= start]
    within = reduce(lambda a, b: a | b, ((F.col("part") == p) & (F.col("first") < end - starts[p])
                                         & (F.col("first") + F.col("n_tokens") > start - starts[p]) for p in parts), F.lit(False))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            before = starts[row.column("part")[0].as_py()] + row.column("first")[0].as_py()
            ids = decompress_span(*_grammar(row), max(start - before, 0), end - before)
            yield pa.RecordBatch.from_arrays([pa.array([max(start, before)], pa.int64()), pa.array([ids.astype("<u4").tobytes()])],
                                             names=["start", "ids"])

    return shards.filter(within).mapInArrow(unpack, "start long, ids binary")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of shards: doc_id, start (all ids before it), n_tokens and
    ids (little-endian unsigned 32-bit)."""
    ship_package(spark)
    shards = spark.read.parquet(path)
    starts = _part_starts(shards)
    key = shards.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", key), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                value = lambda name: row.column(name)[0]
                ids = decompress(*_grammar(row))
                sizes = value("doc_tokens").values.to_numpy()
                ends = np.cumsum(sizes)
                bounds = np.concatenate(([0], ends)).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays([
                    value("doc_ids").values,
                    pa.array(starts[value("part").as_py()] + value("first").as_py() + ends - sizes), pa.array(sizes),
                    pa.Array.from_buffers(pa.binary(), len(sizes),
                                          [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]),
                ], names=schema.names)

    return shards.mapInArrow(unpack, schema)
