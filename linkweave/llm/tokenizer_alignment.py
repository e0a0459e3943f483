"""Which tokens of two tokenizers cover the same bytes of a text.

Both vocabularies split a text before a space that follows a visible character,
and what they do on one side doesn't depend on the other.  So texts are cut
there, each distinct segment is tokenized and aligned once, and a text's
result is put together from those of its segments.

Within a segment the tokenizers' own spans, which count characters, are coarse
cuts.  Where a character is split over several tokens, or a token stands for a
single byte, the bytes that the tokens decode to refine them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm.textarrays import text_slices
from linkweave.session import Workspace, ship_package

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text aligned together, and segments whose alignment a Python worker keeps.
SLICE_BYTES, _KNOWN_SEGMENTS = 2 << 20, 800_000
_ALIGN_AT_ONCE = 20_000
#: Up to so many pairs of ids (about 100 MB) their counts are broadcast; beyond that they are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

# A cut needs a byte before the space that ends no white space: visible ASCII, or a
# last UTF-8 byte other than those of U+0085, U+00A0, U+1680, U+180E, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0x80:0xC0] = True
_VISIBLE[[*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


def tokenizer_definitions(folder: str | None = None) -> tuple[str, bytes]:
    """Contents of both vocabulary files in ``folder``, by default the folder
    that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class _Strings:
    """Byte strings by number, in one array."""

    def __init__(self, items: list[bytes]):
        self.sizes = np.fromiter(map(len, items), np.int64, len(items))
        self._starts, self._data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(items), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        return self._data[_places(self._starts[numbers], self.sizes[numbers])]


def token_ends(begins: np.ndarray, ends: np.ndarray, last: np.ndarray, decoded: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes.

    A span's own end holds if the token has a surface and the next one begins
    behind it.  A token inside a character ends where the bytes end that it and
    those before it decode to.
    """
    clean = (ends > begins) & (last | (np.append(begins[1:], 0) >= ends))
    return np.where(clean, ends, decoded)


class Aligner:
    """Alignments of the segments met so far by this Python worker.

    It starts anew once it holds ``_KNOWN_SEGMENTS``; results don't depend on it.
    """

    def __init__(self, byte_definition: str, piece_definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._a, self._b = Tokenizer.from_str(byte_definition), SentencePieceProcessor(model_proto=piece_definition)
        self._a.encode_special_tokens = True
        # Byte-level vocabularies show printable Latin-1 bytes as themselves, the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
        a_size, b_size = self._a.get_vocab_size(), self._b.vocab_size()
        self._a_bytes = _Strings([bytes(byte_of.get(c, 63) for c in self._a.id_to_token(i) or "") for i in range(a_size)])
        self._b_bytes = _Strings([bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("\u2581", " ").encode()
                                  for i, p in enumerate(self._b.id_to_piece(list(range(b_size))))])
        self._numbers = _Strings([b"%d," % i for i in range(max(a_size, b_size))])
        self._clear()

    def _clear(self) -> None:
        self._codes: dict[bytes, int] = {}
        self.groups: list[bytes] = []  # of each segment, each group ended by a semicolon
        self.counts = np.empty((0, 5), np.int64)  # tokens of both, groups, links, 1 if bytes were lost
        self.links = np.empty(0, np.int64)

    def codes(self, segments: list[bytes]) -> np.ndarray:
        """Numbers of ``segments``, each of which begins with a space."""
        if len(self._codes) > _KNOWN_SEGMENTS:
            self._clear()
        new = [s for s in segments if s not in self._codes]
        self._codes.update(zip(new, range(len(self._codes), len(self._codes) + len(new))))
        for at in range(0, len(new), _ALIGN_AT_ONCE):
            self._add(new[at:at + _ALIGN_AT_ONCE])
        return np.fromiter(map(self._codes.__getitem__, segments), np.int64, len(segments))

    def _add(self, segments: list[bytes]) -> None:
        texts = [s.decode() for s in segments]
        a = [(x.ids, x.offsets) for x in self._a.encode_batch(texts, add_special_tokens=False)]
        b = [(x["ids"], x["offsets"]) for x in self._b.encode([t[1:] for t in texts], return_type="offset_mapping", num_threads=1)]
        data = np.frombuffer(b"".join(segments), np.uint8)
        bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, segments), np.int64, len(segments)))))
        # Spans count characters; these are the places of all characters and of each segment's first.
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first = np.searchsorted(characters, bounds[:-1])
        ids, ends, segment, good = [], [], [], np.ones(len(segments), bool)
        # The piece vocabulary adds the first space itself, so its spans begin after it.
        for found, strings, shift in ((a, self._a_bytes, 0), (b, self._b_bytes, 1)):
            sizes = np.fromiter((len(x) for x, _ in found), np.int64, len(found))
            token = np.fromiter((i for x, _ in found for i in x), np.int64, int(sizes.sum()))
            spans = np.fromiter((i for _, x in found for y in x for i in y), np.int64, 2 * len(token)).reshape(-1, 2)
            of = np.repeat(np.arange(len(found)), sizes)
            spans = characters[np.minimum(spans + (first[of] + shift)[:, None], len(characters) - 1)]
            decoded = np.cumsum(strings.sizes[token])
            lengths = np.diff(np.concatenate(([0], decoded))[np.concatenate(([0], np.cumsum(sizes)))])
            decoded += (bounds[:-1] - (np.cumsum(lengths) - lengths))[of]
            same = lengths == np.diff(bounds)
            good &= same
            kept = same[of]
            inside = np.repeat(same, np.diff(bounds))
            wrong = strings.join(token[kept]) != data[inside]
            good[np.repeat(np.arange(len(found)), np.diff(bounds))[inside][wrong]] = False
            ids.append(token)
            segment.append(of)
            ends.append(token_ends(spans[:, 0], spans[:, 1], np.append(np.diff(of) > 0, True), decoded))
        (a, b), (a_ends, b_ends) = ([x[good[of]] for x, of in zip(y, segment)] for y in (ids, ends))

        # Between two ends next to each other lies the overlap of exactly one pair.
        cuts, common = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.links = np.concatenate((self.links, a[np.searchsorted(a_ends, cuts)] << 32 | b[np.searchsorted(b_ends, cuts)]))
        within = lambda x: np.diff(np.searchsorted(x, bounds, "right"))
        self.counts = np.vstack((self.counts, np.stack((within(a_ends), within(b_ends), within(common), within(cuts), ~good), 1)))

        # A group's numbers of the one vocabulary stand before those of the other.
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        before = np.searchsorted(b_ends, np.concatenate(([-1], common)), "right")[a_group]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before] = a
        order[np.arange(len(b)) + np.searchsorted(a_ends, common, "right")[b_group]] = b
        text, until = self._numbers.join(order), np.cumsum(self._numbers.sizes[order])
        for token_end, group, at, sign in ((a_ends, a_group, np.arange(len(a)) + before, b"|"),
                                           (b_ends, b_group, np.arange(len(b)) + np.searchsorted(a_ends, common, "right")[b_group], b";")):
            text[until[at[token_end == common[group]]] - 1] = sign[0]
        tokens = np.cumsum(within(a_ends) + within(b_ends))
        text, until = text.tobytes(), np.concatenate(([0], until))[np.concatenate(([0], tokens))].tolist()
        self.groups.extend(text[x:y] for x, y in zip(until, until[1:]))


@lru_cache(maxsize=1)
def _aligner(byte_definition: str, piece_definition: bytes) -> Aligner:
    return Aligner(byte_definition, piece_definition)


def aligned_slices(aligner: Aligner, texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str], pa.Array, pa.Array]]:
    """For slices of a string array: counts of each text (tokens of both, groups,
    links), the digest of its groups, its distinct pairs and how often each is linked."""
    large = pa.large_string()
    spaced = pc.binary_join_element_wise(pa.scalar("", large), texts.cast(large).fill_null(""), pa.scalar(" ", large))
    for first, end, data, offsets in text_slices(spaced, SLICE_BYTES):
        cut = np.zeros(len(data), bool)
        cut[1:] = (data[1:] == 32) & _VISIBLE[data[:-1]]
        cut[offsets[1:] - 1] = False  # a last space stays with its word
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(data)).astype(np.int64)
        segments = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        codes = aligner.codes(segments.dictionary.to_pylist())[segments.indices.to_numpy()]
        rows = np.searchsorted(starts, offsets)  # each text's first segment
        counts = np.add.reduceat(aligner.counts[codes], rows[:-1])
        counts[(counts[:, 4] > 0) | (np.diff(offsets) == 1)] = 0
        groups, listed = aligner.groups, codes.tolist()
        digests = [hashlib.sha256(b"".join([groups[c] for c in listed[x:y]])[:-1]).hexdigest() if n else ""
                   for x, y, n in zip(rows[:-1].tolist(), rows[1:].tolist(), counts[:, 0].tolist())]

        # Links of all segments one after another, then counted by text and pair.
        sizes, ends = aligner.counts[codes, 3], np.cumsum(aligner.counts[:, 3])
        kept = np.repeat(counts[:, 0] > 0, np.diff(rows))
        codes, sizes = codes[kept], sizes[kept]
        pairs, which = np.unique(aligner.links[_places(ends[codes] - sizes, sizes)], return_inverse=True)
        text = np.repeat(np.repeat(np.arange(end - first), np.diff(rows))[kept], sizes)
        linked, uses = np.unique(text * max(len(pairs), 1) + which, return_counts=True)
        lists = np.searchsorted(linked, np.arange(end - first + 1) * max(len(pairs), 1)).astype(np.int32)
        yield counts[:, :4], digests, pa.ListArray.from_arrays(lists, pairs[linked % max(len(pairs), 1)]), pa.ListArray.from_arrays(lists, uses.astype(np.int32))


def align_tokenizers(docs: DataFrame, definitions: tuple[str, bytes]) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover each text.

    ``docs`` has doc_id and text.  Both tokenize the text with a space before
    it; names of special tokens are plain text.  A text that is null or empty,
    or that either vocabulary can't give back byte for byte, has no tokens.
    Rows that repeat a doc_id are counted as documents of their own; other
    columns are left out.

    Columns: doc_id, n_a and n_b (tokens), n_groups (stretches between bytes
    where tokens of both end), n_links (overlapping pairs of tokens), n_best
    (links to the id that most documents link to the same byte-level id),
    count_sum (over links: the documents that link these ids) and groups_sha256
    (of ``a1,a2|b1;a3|b2``, or empty without tokens).
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabularies = spark.sparkContext.broadcast(definitions)
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *[T.StructField(c, T.LongType()) for c in counts],
                           T.StructField("groups_sha256", T.StringType()), T.StructField("pairs", T.ArrayType(T.LongType())),
                           T.StructField("uses", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*vocabularies.value)
        for batch in batches:
            at = 0
            for found, digests, pairs, uses in aligned_slices(aligner, batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(digests)), *map(pa.array, found.T.copy()),
                                                  pa.array(digests, pa.string()), pairs, uses], names=schema.names)
                at += len(digests)

    work = Workspace(spark, "alignment")
    texts = work.save(docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "texts")
    byte_id = F.shiftright("pair", 32)
    pairs = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    # An id is linked to at most as many others as the other vocabulary has.
    pairs = work.save(pairs.withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy(byte_id))).cast("int")), "pairs")
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "uses")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.uses")
    links = links.join(F.broadcast(pairs) if pairs.count() <= BROADCAST_PAIRS else pairs, "pair")
    sums = links.groupBy("row").agg(F.sum(F.col("uses") * F.col("best")).alias("n_best"), F.sum(F.col("uses") * F.col("n")).alias("count_sum"))
    return work.finish(texts.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", *counts, "n_best", "count_sum", "groups_sha256"))
