"""Codes and codebooks equal those of a plain search through all entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from quire.llm import vector_codes
from quire.llm.vector_codes import decode, embedding_codes, encode, learn, nearest_entries


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """(codes, errors, codebooks) from lists of Python integers, comparing every part with every entry."""
    rows = [[math.floor(256 * x) for x in v] for _, v in sorted(rows)]
    width = len(rows[0]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for v in rows] for p in range(parts)]
    books = [list(column[:entries]) for column in cut]

    def assign(p):
        far = [[sum((a - b) ** 2 for a, b in zip(x, e)) for e in books[p]] for x in cut[p]]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        for p in range(parts):
            found = assign(p)
            for e in range(len(books[p])):
                own = [x for x, (code, _) in zip(cut[p], found) if code == e]
                if own:
                    books[p][e] = tuple(sum(c) // len(own) for c in zip(*own))
    found = [assign(p) for p in range(parts)]
    codes = ["".join(f"{found[p][i][0]:02x}" for p in range(parts)) for i in range(len(rows))]
    return codes, [sum(found[p][i][1] for p in range(parts)) for i in range(len(rows))], books


def test_every_embedding(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    codes, errors, books = plain_codes([(r.vec_id, r.embedding) for r in rows])
    label = {r.vec_id: r.label for r in rows}
    ids = sorted(label)
    total = {l: sum(e for i, e in zip(ids, errors) if label[i] == l) for l in set(label.values())}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = sorted(tuple(r) for r in embedding_codes(spark, sf001).collect())
    assert got == [(i, c, e, total[label[i]], digest) for i, c, e in zip(ids, codes, errors)]


def test_traversal_of_large_and_small_branches(monkeypatch):
    rng = np.random.default_rng(3)
    parts = np.unique(rng.integers(-9, 9, (3000, 4)), axis=0)
    entries = rng.integers(-9, 9, (20, 4))
    far = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for branch in (1, 50, 10_000):
        monkeypatch.setattr(vector_codes, "BRANCH", branch)
        code, error = nearest_entries(parts, entries)
        assert (code == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def test_odd_rows(spark):
    rows = [(1, [0.5, -0.25], None, "a"), (2, [0.5, -0.25], None, "b"), (2, [0.5, -0.25], None, "b"), (3, None, 1, "c"),
            (4, [1.0, None], 1, "c"), (5, [float("nan"), 1.0], 1, "c"), (6, [float("inf"), 1.0], 1, "c"), (7, [], 1, "c"),
            (8, [1.0], 1, "c"), (None, [0.0, 3.0], None, None)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    books = learn(data, parts=2, entries=2)
    assert books.tolist() == [[0, 768], [128, -64]]
    coded = encode(data, books, parts=2).collect()
    assert sorted((r.vec_id or 0, len(r.code)) for r in coded) == [(0, 4), (1, 4), (2, 4), (2, 4)]
    for r in coded:
        true = next(v for i, v, _, _ in rows if i == r.vec_id)
        assert round(((decode(r.code, books) * 256 - np.array(true) * 256) ** 2).sum()) == r.error
    assert encode(data.where("false"), learn(data.where("false"))).count() == 0
