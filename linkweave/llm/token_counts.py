"""Token counts of texts under a unigram vocabulary, without building tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; a Viterbi pass keeps the best score and its piece count only.  No
piece reaches over the start of a word, so each distinct word is counted once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkweave.llm.textarrays import text_slices
from linkweave.session import ship_package

PIECES_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: How far below the lowest piece score an unknown character lies.
UNKNOWN_PENALTY = 10.0
_KNOWN_WORDS = 500_000
_UNIT = re.compile(f"{MARK}+[^{MARK}]*")


def unigram_pieces(folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of the vocabulary file in ``folder``, by default in the
    folder that ``TOKENIZER_DIR`` names; bytes and control pieces are left out."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]


class UnigramCounter:
    """Counts the pieces of the best segmentation.

    Ties are broken as unigram tokenizers do: of segmentations with equal
    scores up to a character, the one whose last piece starts first stays.  An
    unknown character falls back to its UTF-8 bytes.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        import ahocorasick
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if MARK in piece.lstrip(MARK):
                raise ValueError(f"piece {piece!r} reaches over the start of a word")
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._words: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Pieces of a text in which white space is already marked."""
        best, pieces = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        done = 0
        single = True
        for last, (length, score) in self._automaton.iter(text):
            end = last + 1
            if end != done:
                if not single:
                    self._fall_back(text, done, best, pieces)
                for at in range(done + 1, end):
                    best[at] = float("-inf")
                    self._fall_back(text, at, best, pieces)
                done, single, best[end] = end, False, float("-inf")
            # The longest piece comes first, so a later one has to be better.
            if best[end - length] + score > best[end]:
                best[end], pieces[end] = best[end - length] + score, pieces[end - length] + 1
            single = single or length == 1
        if not single:
            self._fall_back(text, done, best, pieces)
        for at in range(done + 1, len(text) + 1):
            best[at] = float("-inf")
            self._fall_back(text, at, best, pieces)
        return pieces[-1]

    def _fall_back(self, text: str, end: int, best: list[float], pieces: list[int]) -> None:
        if best[end - 1] + self._unknown > best[end]:
            best[end], pieces[end] = best[end - 1] + self._unknown, pieces[end - 1] + len(text[end - 1].encode())

    def count_words(self, words: list[str]) -> np.ndarray:
        """Pieces of each word with a mark before it."""
        if len(self._words) > _KNOWN_WORDS:
            self._words.clear()
        known = self._words
        for word in words:
            if word not in known:
                known[word] = self.count(MARK + word)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each text; spaces become marks and one comes before it."""
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        each = self.count_words(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        total = np.diff(np.concatenate(([0], np.cumsum(each)))[parts.offsets.to_numpy() - parts.offsets[0].as_py()])
        # Several marks in a row, or a mark in the text itself, may form one piece.
        odd = pc.match_substring_regex(texts, f"^$|^ |  |{MARK}").to_numpy(zero_copy_only=False).astype(bool)
        for i in np.flatnonzero(odd):
            text = texts[int(i)].as_py()
            total[i] = sum(map(self.count, _UNIT.findall(MARK + text.replace(" ", MARK)))) if text else 0
        return total


@lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(pieces)


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """doc_id and n_tokens of every row; a null or empty text has none.

    Repeated rows are counted each; other columns are left out.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def count(batches):
        counter = _counter(shared.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, end, _, _ in text_slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.array(
                    counter.count_texts(texts.slice(first, end - first)))], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        count, T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType())]))
