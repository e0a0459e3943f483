"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule is a conjunction of thresholds that singles out bad
texts, grown condition by condition on one part of the labelled rows and pruned
on the other; the rows it covers are set aside and the next rule is grown.  The
list becomes one conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.textarrays import RollingHash, mix, text_slices, word_spans
from linkweave.session import ship_package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_upper", "n_distinct_words")
#: What rules may test: ratios of the counts, so that a text's length alone decides nothing.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"), "chars_per_word": ("word_chars", "n_words"),
    "marks_per_word": ("n_marks", "n_words"), "upper_share": ("n_upper", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}
_SYMBOL, _MARK, _UPPER = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MARK[list(b"!?.,;:")] = True
_UPPER[65:91] = True


def _again(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs before in its group, and whether it occurs twice."""
    key = mix(values + mix(groups.astype(np.uint64)))
    _, first, at, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return first[at] != np.arange(len(key)), n[at] > 1


def count_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``COUNTS`` of each text, by rows."""
    rows = len(offsets) - 1
    out = np.zeros((rows, len(COUNTS)), np.int64)
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    text = np.repeat(np.arange(rows), words)
    total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    by_text = lambda flags, group: np.bincount(group[flags], minlength=rows)
    # White space bytes are characters too, but in no word.
    inside = np.diff(np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[np.stack((starts, ends))], axis=0)[0]
    hashes = RollingHash(data)
    word = hashes.of(starts, ends)
    out[:, 0], out[:, 1], out[:, 2] = words, np.bincount(text, inside, rows), total(_SYMBOL[data])
    # Lines end at \n or with their text; those without a word don't count.
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    begin = begin[begin < len(data)]
    stop = np.minimum(np.append(begin[1:], len(data)), len(data))
    line = np.searchsorted(offsets, begin, "right") - 1
    stop = stop - (data[stop - 1] == 10)
    full = np.searchsorted(starts, stop) > np.searchsorted(starts, begin)
    begin, stop, line = begin[full], stop[full], line[full]
    out[:, 3] = by_text(_again(line, hashes.of(begin, stop))[0], line)
    # A word counts if a window of three words that holds it occurs again.
    if len(word) > 2:
        window = mix(mix(mix(word[:-2]) + word[1:-1]) + word[2:])
        same = np.flatnonzero(text[:-2] == text[2:])
        repeated = np.zeros(len(word), bool)
        at = same[_again(text[same], window[same])[1]]
        for i in range(3):
            repeated[at + i] = True
        out[:, 4] = by_text(repeated, text)
    out[:, 5] = np.bincount(line, minlength=rows)
    out[:, 6], out[:, 7] = total(_MARK[data]), total(_UPPER[data])
    out[:, 8] = by_text(~_again(text, word)[0], text)
    return out


def with_counts(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of the ``COUNTS`` of its text.

    Words are runs of characters other than space and 0x09-0x0D.  A null text
    is empty and has only zeros; repeated rows are counted each.
    """
    ship_package(docs.sparkSession)

    def count(batches):
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                counts = pa.StructArray.from_arrays(list(map(pa.array, np.ascontiguousarray(count_features(data, offsets).T))), COUNTS)
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, counts], names=[*rows.schema.names, name])

    kind = T.StructType([T.StructField(x, T.LongType()) for x in COUNTS])
    return docs.mapInArrow(count, T.StructType([*docs.schema, T.StructField(name, kind)]))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``COUNTS`` of every row; other columns are left out."""
    return with_counts(docs.select("doc_id", "text"), "counts").select("doc_id", "counts.*")


@dataclass(frozen=True)
class Rule:
    """Thresholds that all have to hold: (ratio, True for at least, value)."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, table: pd.DataFrame) -> np.ndarray:
        hit = np.ones(len(table), bool)
        for name, above, value in self.tests:
            hit &= (table[name] >= value if above else table[name] <= value).to_numpy()
        return hit

    def condition(self, at: str = "") -> Column:
        hit = F.lit(True)
        for name, above, value in self.tests:
            over, under = RATIOS[name]
            ratio = F.col(at + over) / F.greatest(F.col(at + under), F.lit(1))
            hit = hit & (ratio >= value if above else ratio <= value)
        return hit


def _grow(table: pd.DataFrame, bad: np.ndarray, longest: int) -> Rule:
    tests, held = (), np.ones(len(table), bool)
    while len(tests) < longest and (held & ~bad).any():
        p, n, best = (held & bad).sum(), (held & ~bad).sum(), (0.0, None, None)
        for name in RATIOS:
            values = table[name].to_numpy()
            for value in np.unique(np.quantile(values[held & bad], np.linspace(0, 1, 21))):
                for above in (True, False):
                    hit = held & (values >= value if above else values <= value)
                    p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                    gain = p1 * (np.log2((p1 + 1e-9) / (p1 + n1 + 1e-9)) - np.log2(p / (p + n)))
                    if gain > best[0] + 1e-9:
                        best = gain, (name, above, float(value)), hit
        if best[1] is None:
            break
        tests, held = (*tests, best[1]), best[2]
    return Rule(tests)


def _prune(rule: Rule, table: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Drop last conditions while that doesn't worsen the rule on unseen rows."""
    def worth(r: Rule) -> float:
        hit = r.covers(table)
        return ((hit & bad).sum() - 4 * (hit & ~bad).sum()) / max(bad.sum(), 1)
    while len(rule.tests) > 1 and worth(Rule(rule.tests[:-1])) >= worth(rule):
        rule = Rule(rule.tests[:-1])
    return rule


def learn_rules(table: pd.DataFrame, precision: float = 0.95, most: int = 12, longest: int = 3) -> list[Rule]:
    """An ordered list of rules for bad texts.

    ``table`` has the ``COUNTS`` and quality (1 good, 0 bad).  A rule is kept if
    ``precision`` of the unseen rows that it covers are bad.
    """
    table = table.assign(**{name: table[a] / table[b].clip(lower=1) for name, (a, b) in RATIOS.items()})
    unseen = np.arange(len(table)) % 3 == 0
    grow, test, rules = table[~unseen], table[unseen], []
    while len(rules) < most:
        bad, bad_test = grow.quality.to_numpy() == 0, test.quality.to_numpy() == 0
        if not bad.any() or not bad_test.any():
            break
        rule = _prune(_grow(grow, bad, longest), test, bad_test)
        hit = rule.covers(test)
        if not rule.tests or hit.sum() < 5 or (hit & bad_test).sum() < precision * hit.sum():
            break
        rules.append(rule)
        grow, test = grow[~rule.covers(grow)], test[~hit]
    return rules


def rules_from_labels(statistics: DataFrame, labels: DataFrame, rows: int = 50_000) -> list[Rule]:
    """Learn from the statistics of at most about ``rows`` labelled documents,
    chosen by a hash of doc_id.  Rows with a null label are left out."""
    labels = labels.select("doc_id", "quality").filter("quality IS NOT NULL AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return learn_rules(statistics.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), *COUNTS).toPandas())


def keeps(rules: list[Rule], at: str = "") -> Column:
    """The decision list: false at the first rule that covers a row, else true.

    ``at`` comes before the names of the counts, as in ``"counts."``.
    """
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.condition(at), False)
    return verdict.otherwise(True) if rules else F.lit(True)


def base_failed(at: str = "") -> Column:
    """Too short, or mostly repeated."""
    return (F.col(at + "n_words") < 50) | (100 * F.col(at + "n_repeat_words") > 50 * F.col(at + "n_words"))
