"""Exact tokenizer ids of whole texts, encoding each distinct word once.

The word-level vocabulary drops white space and never lets a token cross it,
so the ids of a text are those of its white-space separated words, one after
another.  Encoding the distinct words of a slice and gathering their ids gives
the tokenizer's own result for a fraction of its time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkweave.llm.textarrays import text_slices

VOCABULARY_FILE = "word_bpe_49k.json"
#: Bytes of text whose distinct words are encoded together: more save time, fewer save memory.
WORDS_BYTES = 12 << 20
_ENCODE_AT_ONCE = 20_000
_KNOWN_PIECES = 400_000

# Words of these characters only need no Unicode normalisation and hold no
# special token (<) or contraction ('), so their pieces follow from simple runs.
_PLAIN = "^[!-&(-;=-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"
_PIECE = "([a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+)"


def _byte_characters() -> dict[int, str]:
    """The characters that stand for the UTF-8 bytes of U+00C0-U+00FF in
    byte-level vocabularies: printable Latin-1 bytes are themselves, the others
    follow from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    name = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return {c: "".join(name[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


_BYTE_CHARACTERS = _byte_characters()


def vocabulary_definition(folder: str | None = None) -> str:
    """Content of the word-level vocabulary file in ``folder``, by default in
    the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def gather(ids: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of entries ``codes`` of a vocabulary one after another, and their ends."""
    begins = np.cumsum(counts) - counts
    lengths = counts[codes]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    places = np.arange(total, dtype=np.int32)
    places += np.repeat((begins[codes] - (ends - lengths)).astype(np.int32), lengths)
    return ids[places], ends


def _flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for x in lists for i in x), np.uint32, int(counts.sum())), counts


class _Pieces:
    """Ids of the word pieces met so far by this Python worker.

    It saves merging a piece again for each slice, and starts anew once it
    holds ``_KNOWN_PIECES``, so its memory is bounded; results don't depend on it.
    """

    def __init__(self, definition: str):
        self._model = _tokenizer(definition).model
        self._clear()

    def _clear(self) -> None:
        self._codes: dict[str, int] = {"": 0}
        self._ids, self._counts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def ids(self, pieces: list[str], uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``pieces[uses]`` one after another, and each use's end."""
        if len(self._codes) > _KNOWN_PIECES:
            self._clear()
        codes, merge = self._codes, self._model.tokenize
        new = [x for x in pieces if x not in codes]
        codes.update(zip(new, range(len(codes), len(codes) + len(new))))
        # One flat list, as the garbage collector would visit a list for each piece again and again.
        found, ends = [], []
        for piece in new:
            found += [t.id for t in merge(piece if piece.isascii() else piece.translate(_BYTE_CHARACTERS))]
            ends.append(len(found))
        ids, counts = np.array(found, np.uint32), np.diff(np.array(ends, np.int64), prepend=0)
        self._ids, self._counts = np.concatenate((self._ids, ids)), np.concatenate((self._counts, counts))
        return gather(self._ids, self._counts, np.fromiter(map(codes.__getitem__, pieces), np.int64, len(pieces))[uses])


@lru_cache(maxsize=1)
def _pieces(definition: str) -> _Pieces:
    return _Pieces(definition)


def _encode_plain(definition: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that match ``_PLAIN``: lower-cased, cut into runs of
    letters, single digits and runs of signs, then merged by the vocabulary."""
    pieces = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(words), _PIECE, r" \1"))
    flat = pieces.flatten().dictionary_encode()
    ids, ends = _pieces(definition).ids(flat.dictionary.to_numpy(zero_copy_only=False).tolist(), flat.indices.to_numpy(zero_copy_only=False))
    return ids, np.diff(np.concatenate(([0], ends))[pieces.offsets.to_numpy()])


def _encode_words(definition: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words one after another, and how many each has."""
    plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False).astype(bool)
    ids, counts = _encode_plain(definition, words.filter(pa.array(plain)))
    rest = words.filter(pa.array(~plain))
    tokenizer, others = _tokenizer(definition), []
    for at in range(0, len(rest), _ENCODE_AT_ONCE):
        found = tokenizer.encode_batch_fast(rest.slice(at, _ENCODE_AT_ONCE).to_pylist(), add_special_tokens=False)
        others.extend(x.ids for x in found)
    more, more_counts = _flatten(others)
    order = np.empty(len(words), np.int64)
    order[plain] = np.arange(len(counts))
    order[~plain] = len(counts) + np.arange(len(others))
    counts = np.concatenate((counts, more_counts))
    return gather(np.concatenate((ids, more)), counts, order)[0], counts[order]


def word_slices(definition: str, texts: pa.Array, limit: int = WORDS_BYTES) -> Iterator[
        tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, ids, counts, codes, offsets) for the rows of a
    string array: the ids of distinct words one after another, how many each
    has, the texts as numbers of these words, and where each text begins there.
    """
    texts = texts.fill_null("")
    for first, end, _, _ in text_slices(texts, limit):
        words = pc.ascii_split_whitespace(texts.slice(first, end - first))
        lists = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        yield first, end, *_encode_words(definition, coded.dictionary), coded.indices.to_numpy(zero_copy_only=False), lists


def token_slices(definition: str, texts: pa.Array, limit: int = WORDS_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, ids, offsets) for the rows of a string array.

    ``definition`` is the content of the vocabulary file.
    """
    for first, end, ids, counts, codes, lists in word_slices(definition, texts, limit):
        found, ends = gather(ids, counts, codes)
        yield first, end, found, np.concatenate(([0], ends))[lists]
