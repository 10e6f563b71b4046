"""Counts after edits against encoding the edited text as a whole."""

from __future__ import annotations

import os
import random

import pytest

from quire.llm.token_counts import RANKS, CountTree, apply_edits, count_tokens, encoding

PIECES = ["word", " and", " the", "'s", " 42", "  ", "\n", "\n\n ", " é", ",", ". ", "x", " ", "!?", " don't", "東京", " a"]


@pytest.fixture(scope="module")
def count():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        tokenizer = encoding(file.read(), "test")
    return lambda text: len(tokenizer.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(4))
def test_edits_keep_the_count(count, seed, monkeypatch):
    monkeypatch.setattr("quire.llm.token_counts.LEAF", 15)
    rng = random.Random(seed)
    text = "".join(rng.choices(PIECES, k=rng.choice([0, 3, 400])))
    tree, work, whole = CountTree.build(text, count), 0, 0
    assert tree.total == count(text)
    for _ in range(150):
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.choice([0, 0, 1, 5, 60]))
        text, size = tree.replace(text, start, end, "".join(rng.choices(PIECES, k=rng.choice([0, 1, 12]))), count)
        work, whole = work + size, whole + len(text)
        assert tree.total == count(text) and tree.chars[1] == len(text)
    assert work < whole / 2


def test_tables(spark, count):
    long = "some words here " * 5000
    rows = [(1, "a few words", [(0, 1, "two")]), (1, None, None), (2, "", [(5, 9, "new text")]), (None, long, [(40_000, 40_010, "")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,new:string>>")
    out = apply_edits(count_tokens(docs)).collect()
    assert [r.n_tokens for r in out] == [count(r.text or "") for r in out]
    assert [r.text for r in out] == ["two few words", None, "new text", long[:40_000] + long[40_010:]]
    assert out[3].n_encoded < 5000
    assert apply_edits(count_tokens(docs.where("false"))).count() == 0
