"""Alignment of two vocabularies against whole texts tokenized one by one."""

import hashlib
from collections import Counter, defaultdict

import pytest

from linkweave.llm import jobs, tokenizer_alignment
from linkweave.llm.tokenizer_alignment import align_tokenizers, tokenizer_definitions

# Made-up texts: nulls, spaces at odd places, marks that one vocabulary can't give back, special names, rare signs.
TEXTS = [None, "", " ", "  ", "a ", "a  ", " a", "  a  b   c ", "the cat sat on the mat", "the cat's hat, they're 1234 fine", "x\n y\n\n  z\t w",
         "naïve café über здравствуй 你好 世界 \U00010348 \U0001f600\U0001f600 ok", "nb  sp　 x  y\u0085 z",
         "a▁b ▁", "<|endoftext|> <s> </s> <0x0A> [INST]", "\x00 \x01\x1f \x7f x", "a" * 3000 + " " + "é" * 999, "the cat sat on the mat", "é ﬁ ① Å ﻿ b", "​ ‍ x"]


def brute(rows, definitions):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders
    a, b = Tokenizer.from_str(definitions[0]), SentencePieceProcessor(model_proto=definitions[1])
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    byte_of = {chr(x) if x in shown else chr(next(rest)): x for x in range(256)}
    found, documents = [], defaultdict(int)
    for i, text in rows:
        row = [i, 0, 0, 0, 0, [], ""]
        if text:
            x = [(t, bytes(byte_of[c] for c in a.id_to_token(t))) for t in a.encode(" " + text, add_special_tokens=False).ids]
            y = [(t, bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode()) for t in b.encode(text)]
            if all(b"".join(d for _, d in z) == (" " + text).encode() for z in (x, y)):
                cover = []  # ids over each byte
                for z in (x, y):
                    cover.append([(k, t) for k, (t, d) in enumerate(z) for _ in d])
                links = sorted(set(zip(*cover)))
                ends = [[k + 1 == len(c) or c[k][0] != c[k + 1][0] for k in range(len(c))] for c in cover]
                groups, first = [], 0
                for k in range(len(cover[0])):
                    if ends[0][k] and ends[1][k]:
                        groups.append("|".join(",".join(str(t) for _, t in sorted(set(c[first:k + 1]))) for c in cover))
                        first = k + 1
                pairs = [(p[1], q[1]) for p, q in links]
                for pair in set(pairs):
                    documents[pair] += 1
                row = [i, len(x), len(y), len(groups), len(pairs), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest()]
        found.append(row)
    best = defaultdict(int)
    for (p, _), n in documents.items():
        best[p] = max(best[p], n)
    return Counter((*r[:5], sum(documents[p] == best[p[0]] for p in r[5]), sum(documents[p] for p in r[5]), r[6]) for r in found)


@pytest.fixture(scope="module")
def definitions():
    return tokenizer_definitions()


@pytest.mark.parametrize("most", [0, 10**6])
def test_odd_texts(spark, definitions, monkeypatch, most):
    monkeypatch.setattr(tokenizer_alignment, "BROADCAST_PAIRS", most)
    rows = [*enumerate(TEXTS), (None, "no id"), (8, "same id")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, pairs string").repartition(3)
    assert Counter(map(tuple, align_tokenizers(docs, definitions).collect())) == brute(rows, definitions)
    assert align_tokenizers(docs.limit(0), definitions).count() == 0


def test_alignment_job(spark, data_root, definitions):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, jobs.align_document_tokens(spark, f"{data_root}/sf0.001").collect())) == brute(rows, definitions)
