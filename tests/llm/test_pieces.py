"""Segmentation against the sentencepiece library's own unigram model, and exact round trips."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
import sentencepiece

from quire.llm.pieces import MARKER, VOCABULARY, Pieces, document_pieces, encode, load_vocabulary

TEXTS = ["", "Hello world", "  two  spaces ", "naïve café – 東京 😀", "line\nbreak\ttab", " ", "a" * 3000, f"literal {MARKER} marker",
         "internationalisation of unbelievable antidisestablishmentarianism", "x\u0000y", "Wörter und Sätze, viele Wörter."]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def field(number: int, value) -> bytes:
    """One protocol-buffer field, so that the library can load our pieces as a unigram model."""
    def varint(n):
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def run(model, texts):
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0] + [len(t) for t in data])
    ids, bounds = model.encode(np.frombuffer(b"".join(data), np.uint8), offsets)
    back, ends = model.decode(ids, bounds)
    return ([ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])],
            [back[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])])


def test_same_pieces_as_the_library(vocabulary, spark, tiny):
    pieces, single = vocabulary
    kinds = {i: (p.decode().replace(" ", MARKER).encode(), s, 1) for p, s, i in pieces}
    kinds |= {i: (f"<0x{b:02X}>".encode(), 0.0, 6) for b, i in enumerate(single)}
    kinds |= {0: (b"<unk>", 0.0, 2), 1: (b"<s>", 0.0, 3), 2: (b"</s>", 0.0, 3)}
    proto = b"".join(field(1, field(1, p) + field(2, s) + field(3, k)) for _, (p, s, k) in sorted(kinds.items()))
    proto += field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    texts = [t for t in TEXTS if MARKER not in t and "\0" not in t]
    texts += [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect() if r.text]
    rounded = [(p, float(np.float32(s)), i) for p, s, i in pieces]
    got, back = run(Pieces(rounded, single), texts)
    assert back == texts
    score = dict((i, s) for _, s, i in rounded)
    for text, ids in zip(texts, got):
        other = library.encode(text)
        if ids != other:  # only equally good segmentations may differ
            assert sum(score.get(i, 0) for i in ids) == pytest.approx(sum(score.get(i, 0) for i in other), rel=1e-5)


def test_exact_round_trip(vocabulary):
    _, back = run(Pieces(*vocabulary), TEXTS)
    assert back == TEXTS
    assert run(Pieces(*vocabulary), ["", ""]) == ([[], []], ["", ""])


def test_documents(spark, sf001):
    rows = document_pieces(spark, sf001).select("n_tokens", "restored").collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.restored for r in rows)
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "a b", 5)], "doc_id long, text string, tokens int")
    assert [(r.doc_id, r.n_tokens) for r in encode(docs).collect()] == [(1, 0), (1, 0), (None, 2)]
    assert encode(docs.where("false")).count() == 0
