"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.textarrays import text_slices
from linkweave.session import ship_package

ORDERS = (2, 3)
BUCKETS = 1 << 15
SMOOTHING = 0.5
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of each character of the basic plane, else a space."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint32)


def _grams(data: np.ndarray, offsets: np.ndarray):
    """For each order, every position's bucket (``BUCKETS`` where the n-gram
    would leave its text or is blank), and the texts' character offsets."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    lead = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    offsets = lead[offsets]
    letters = np.where(points < 1 << 16, _letters()[np.minimum(points, 0xFFFF)], points)
    for order in ORDERS:
        code = np.full(len(letters), BUCKETS, np.int32)
        count = len(letters) - order + 1
        if count > 0:
            value = np.full(count, order, np.uint32)
            blank = np.ones(count, bool)
            for i in range(order):
                value += letters[i:i + count] * np.uint32(_FACTORS[i])
                blank &= letters[i:i + count] == 32
            value ^= value >> np.uint32(15)
            value *= np.uint32(0x2C1B3C6D)
            code[:count] = value >> np.uint32(17)
            code[:count][blank] = BUCKETS
            for i in range(1, order):
                at = offsets[1:] - i
                code[at[at >= offsets[:-1]]] = BUCKETS
        yield code, offsets


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probabilities by bucket and language; the last row is 0
    prior: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text."""
        total = np.tile(self.prior, (len(offsets) - 1, 1))
        for code, at in _grams(data, offsets):
            some = np.flatnonzero(np.diff(at))
            if len(some):
                total[some] += np.add.reduceat(self.weights[code], at[:-1][some], 0)
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def train_language_model(labelled: DataFrame, rows: int = 20_000) -> LanguageModel:
    """Learn from columns text and lang of about ``rows`` rows, chosen by a hash
    of their text; rows with a null in either are left out."""
    ship_package(labelled.sparkSession)
    labelled = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, rows / max(labelled.count(), 1))
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).repartition(8)

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for first, end, data, offsets in text_slices(batch.column("text")):
                for code, at in _grams(data, offsets):
                    name = np.repeat(languages[first:end], np.diff(at))
                    for language in set(languages[first:end]):
                        sums = found.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                        sums += np.bincount(code[name == language], minlength=BUCKETS + 1)
            for language in set(languages):
                found[language][BUCKETS] = 0
        for language, sums in found.items():
            yield pa.RecordBatch.from_pylist([{"lang": language, "counts": sums[:BUCKETS].tobytes()}])

    sums: dict[str, np.ndarray] = {}
    for row in chosen.mapInArrow(count, "lang string, counts binary").collect():
        sums[row.lang] = sums.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    languages = sorted(sums)
    counts = np.array([sums[x] for x in languages], float).reshape(-1, BUCKETS).T + SMOOTHING
    weights = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    weights[:-1] = np.log(counts / counts.sum(0))
    return LanguageModel(languages, weights, np.zeros(len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row, by its text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.  Repeated rows are judged each; other
    columns are left out.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                letter = batch.column("letter").slice(first, end - first).to_numpy(zero_copy_only=False).astype(bool)
                names, score = np.full(end - first, "und", object), np.zeros(end - first)
                if model.languages:
                    chance = model.scores(data, offsets)
                    names[letter] = np.array(model.languages, object)[chance.argmax(1)][letter]
                    score[letter] = chance.max(1)[letter]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.array(
                    names.tolist(), pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter")
    return docs.select("doc_id", "text", letter).mapInArrow(predict, T.StructType(
        [docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
