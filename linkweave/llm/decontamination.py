"""Finding benchmark passages in documents, verbatim or slightly edited.

Texts are compared as sequences of words.  The CGK embedding walks over a
sequence and, at each step, moves on or repeats the word by a random function
of the word and the step; after an edit two walks soon meet again, so a small
edit distance becomes a small Hamming distance.  Sampling a few steps of each
walk gives keys that close sequences share, and several walks and samples reach
the recall wanted.  An exact edit distance follows.

After an edit, walks meet again later and later, so long items are cut into
pieces, each with keys of its own.  One of them has no more than its share of the
edits, and with edits all over an item every piece is another chance to find it.

Within the allowed edits that piece keeps a run of up to three words.  Where a
document has such a run, the run's places in the pieces tell where a piece that
holds it may begin, give or take the allowed edits.  A window begins at each of
these words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.textarrays import RollingHash, lower_ascii, mix, text_slices, word_spans
from linkweave.session import ship_package

#: Share of an item's words that may differ.
EDITS = 0.2
WALKS, SAMPLES, STEPS_A_SAMPLE = 6, 6, 3
#: Items are compared in blocks of so many, each sent to all tasks.
ITEMS_A_BLOCK = 20_000
RUN = 3
#: The most words of an item that one walk covers.
PIECE_WORDS = 32
#: Windows that are embedded at a time.
_WINDOWS = 4096
_DRAW = np.random.default_rng(4)
_STEP = _DRAW.integers(1, 2**64, (WALKS, 4096), np.uint64) | np.uint64(1)
_SAMPLE = _DRAW.random((WALKS, SAMPLES, STEPS_A_SAMPLE))
_SIGNS = np.zeros(256, bool)
_SIGNS[[c for c in range(128) if not chr(c).isalnum()]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and spans of words without case and ASCII punctuation."""
    plain = lower_ascii(data)
    plain = np.where(_SIGNS[plain], np.uint8(32), plain)
    starts, ends, first = word_spans(plain, offsets)
    return RollingHash(plain).of(starts, ends), first, starts, ends


def _allowed(words: np.ndarray) -> np.ndarray:
    """How many words of items with so many words may differ."""
    return (EDITS * words + 1e-9).astype(np.int64)


def _size_class(words: int) -> int:
    """Items whose word counts differ by up to a quarter share their samples."""
    return int(np.log(max(words, 1)) / np.log(1.25))


@lru_cache(maxsize=64)
def _sampled(walk: int, classes: tuple[int, ...]) -> list[list[tuple[int, int, np.uint64]]]:
    """For each step of a walk, the class, sample and place in it that take the step's word."""
    # A class's samples lie in the steps that its shortest items cover.
    steps = [(_SAMPLE[walk] * max(2 * 1.25 ** c, 1)).astype(int).tolist() for c in classes]
    taken = [[] for _ in range(max((max(map(max, x)) for x in steps), default=-1) + 1)]
    for i, samples in enumerate(steps):
        for sample, places in enumerate(samples):
            for place, step in enumerate(places):
                taken[step].append((i, sample, np.uint64(place * SAMPLES + sample)))
    return taken


def walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, classes: list[int]) -> np.ndarray:
    """Keys by (size class, start, walk and sample) of windows from ``starts``
    on; a walk stays at 0 once it has left its text."""
    keys = np.zeros((len(classes), len(starts), WALKS * SAMPLES), np.uint64)
    for walk in range(WALKS):
        at = starts.copy()
        for step, taken in enumerate(_sampled(walk, tuple(classes))):
            word = np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            # Classes that sample a word for the same place need one value.
            values = {x: mix(word + x) for x in {x for _, _, x in taken}}
            for i, sample, place in taken:
                keys[i, :, walk * SAMPLES + sample] += values[place]
            at += (mix(word * _STEP[walk, step % 4096]) >> np.uint64(63)).astype(np.int64)
        for i, c in enumerate(classes):
            for sample in range(SAMPLES):
                keys[i, :, walk * SAMPLES + sample] += np.uint64((c * WALKS + walk) * SAMPLES + sample + 1)
    return mix(keys)


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the part of ``text`` closest to ``item``."""
    count = len(text)
    column = np.arange(count + 1)
    cost, begin = np.zeros(count + 1, np.int64), column.copy()
    for i, word in enumerate(item.tolist()):
        change = cost[:-1] + (text != word)
        skip = cost[1:] + 1
        best = np.concatenate(([i + 1], np.minimum(change, skip)))
        origin = np.concatenate(([0], np.where(change <= skip, begin[:-1], begin[1:])))
        # Extra words of the text: the least of all cheaper places to the left.
        lowest = np.minimum.accumulate((best - column) * (count + 1) + column)
        source = lowest % (count + 1)
        cost, begin = best[source] + column - source, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class _Items:
    """A block of items with the keys and word runs that lead to them."""

    def __init__(self, ids: list, texts: list[str]):
        array = pa.array(texts, pa.string())
        self.ids, self.words = [], []
        for begin, _, data, offsets in text_slices(array):
            words, first, _, _ = _words(data, offsets)
            for i in range(len(first) - 1):
                if first[i + 1] > first[i]:
                    self.ids.append(ids[begin + i])
                    self.words.append(words[first[i]:first[i + 1]])
        item_sizes = np.array([len(x) for x in self.words], np.int64)
        flat = np.concatenate(self.words) if self.words else np.empty(0, np.uint64)
        self.edits = _allowed(item_sizes)
        # Pieces of an item are as even as can be.
        count = -(-item_sizes // PIECE_WORDS)
        self.item, number = _each(np.zeros_like(count), count, np.arange(len(count)))
        self.offset = number * item_sizes[self.item] // count[self.item]
        sizes = (number + 1) * item_sizes[self.item] // count[self.item] - self.offset
        self.classes = sorted({_size_class(n) for n in sizes.tolist()})
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(sizes)), sizes)
        edits = self.edits[self.item] // count[self.item]
        # The edits leave a run of this length, wherever they are.
        kept = np.minimum(-(-(sizes - edits) // (edits + 1)), RUN)
        self.lengths = np.unique(kept).tolist()
        runs, places = [flat], [np.empty((0, 2), np.int64)]
        for length in self.lengths:
            run = _runs(flat, text, length)
            at = np.flatnonzero((run != 0) & (kept[text[:len(run)]] == length))
            runs.append(run[at])
            places.append(np.stack((at - (ends - sizes)[text[at]], edits[text[at]]), 1))
        runs, places = np.concatenate(runs[1:] or runs), np.concatenate(places)
        order = np.lexsort((-places[:, 1], places[:, 0], runs))
        runs, places = runs[order], places[order]
        fresh = np.ones(len(runs), bool)
        fresh[1:] = (runs[1:] != runs[:-1]) | (places[1:, 0] != places[:-1, 0])
        self.places = places[fresh]
        self.runs, first = np.unique(runs[fresh], return_index=True)
        self._first = np.append(first, len(self.places))
        self._slots = np.zeros(1 << 22, bool)
        self._slots[self.runs >> np.uint64(42)] = True
        self.distinct = [frozenset(x.tolist()) for x in self.words]
        keys, owner = [], []
        if len(flat):
            found = walk_keys(flat, ends - sizes, np.cumsum(item_sizes)[self.item], self.classes)
            for i, n in enumerate(sizes.tolist()):
                own = found[self.classes.index(_size_class(n)), i]
                keys.append(own)
                owner.append(np.full(len(own), i))
        keys = np.concatenate(keys) if keys else flat
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], (np.concatenate(owner) if owner else order)[order]
        self._key_slots = np.zeros(1 << 22, bool)
        self._key_slots[self.keys >> np.uint64(42)] = True

    def sharing(self, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows, by their starts, and the pieces that share a key with them."""
        at = np.nonzero(self._key_slots[keys >> np.uint64(42)])
        keys = keys[at]
        start, at = _each(np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right"), starts[at[1]])
        return start, self.owner[at]

    def starts(self, words: np.ndarray, first: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The words of texts at which a piece may begin."""
        change = np.zeros(len(words) + 1, np.int64)
        for length in self.lengths:
            run = _runs(words, text, length)
            at = np.flatnonzero(self._slots[run >> np.uint64(42)] & (run != 0))
            which = np.minimum(np.searchsorted(self.runs, run[at]), len(self.runs) - 1)
            same = self.runs[which] == run[at]
            at, which = at[same], which[same]
            at, place = _each(self._first[which], self._first[which + 1], at)
            begin, edits = at - self.places[place, 0], self.places[place, 1]
            low = np.maximum(begin - edits, first[text[at]])
            high = np.minimum(begin + edits + 1, first[text[at] + 1])
            some = low < high
            change += np.bincount(low[some], minlength=len(change)) - np.bincount(high[some], minlength=len(change))
        return np.flatnonzero(np.cumsum(change[:-1]))


def _each(begins: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of every range, behind the value of its range."""
    size = ends - begins
    return np.repeat(values, size), np.arange(size.sum()) + np.repeat(begins - (np.cumsum(size) - size), size)


def _runs(words: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` successive words, 0 where they leave their text."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    run = np.full(count, length, np.uint64)
    for i in range(length):
        run = mix(run + words[i:i + count])
    return np.where(text[:count] == text[length - 1:], run, np.uint64(0))


def _find(items: _Items, words: np.ndarray, first: np.ndarray):
    """(text, item, edits, first word, end word) of items found in texts."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts, count = items.starts(words, first, text), np.int64(len(items.ids))
    pairs = [np.empty(0, np.int64)]
    for i in range(0, len(starts), _WINDOWS):
        some = starts[i:i + _WINDOWS]
        start, piece = items.sharing(walk_keys(words, some, first[text[some] + 1], items.classes), some)
        start = np.maximum(start - items.offset[piece], first[text[start]])
        pairs.append(np.unique(start * count + items.item[piece]))
    done: dict[tuple[int, int], int] = {}
    for start, i in zip(*(x.tolist() for x in np.divmod(np.concatenate(pairs), max(count, 1)))):
        own = int(text[start])
        before = done.get((own, i), int(first[own]))
        if start < before:
            continue
        item, most = items.words[i], int(items.edits[i])
        low, high = max(start - 2 * most, before), min(start + len(item) + 2 * most, int(first[own + 1]))
        nearby = words[low:high]
        # Each edit takes away one of the item's words at most.
        if len(items.distinct[i].difference(nearby.tolist())) > most:
            continue
        edits, begin, end = best_match(item, nearby)
        if 0 < edits <= most:
            # ``start`` was an estimate, so the passage may go on behind ``nearby``.
            low, high = max(low + begin - most, before), min(low + begin + len(item) + 2 * most, int(first[own + 1]))
            edits, begin, end = best_match(item, words[low:high])
        if edits <= most:
            done[own, i] = low + end
            yield own, i, edits, low + begin, low + end


@lru_cache(maxsize=4)
def _block(shared) -> _Items:
    return _Items(*shared.value)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold benchmark items with at most a fifth of the words edited.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    doc_id, item_id, edits, and start and end (bytes of the text).  Case and
    ASCII punctuation don't count.  Null or blank texts and items match
    nothing; repeated rows are each reported; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    benchmark = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"], T.StructField("edits", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    blocks = benchmark.count() // ITEMS_A_BLOCK + 1
    found = None
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))

        def search(batches, shared=shared):
            items = _block(shared)
            for batch in batches:
                for begin, _, data, offsets in text_slices(batch.column("text")):
                    words, first, starts, ends = _words(data, offsets)
                    out = [(begin + row, items.ids[i], edits, starts[a] - offsets[row], ends[b - 1] - offsets[row])
                           for row, i, edits, a, b in _find(items, words, first)]
                    row, item, edits, start, end = zip(*out) if out else ((),) * 5
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, kind), pa.array(edits, pa.int32()),
                         pa.array(start, pa.int64()), pa.array(end, pa.int64())], names=["doc_id", "item_id", "edits", "start", "end"])

        kind = _arrow_type(schema["item_id"].dataType)
        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)
