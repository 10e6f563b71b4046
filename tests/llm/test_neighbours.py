"""Recall against brute force, and exact answers among equal vectors."""

from __future__ import annotations

import os

import numpy as np

from quire.llm.neighbours import embedding_neighbours, hilbert_keys, nearest


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_recall(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in embedding_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = total = 0
    for i in np.flatnonzero(ids % 100 == 0):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        true = ids[np.lexsort((ids, d))[:10]]
        own = sorted(found[ids[i]])
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        hits, total = hits + len(set(true) & {v for _, v, _ in own}), total + 10
    print("recall", hits / total)
    assert hits >= 0.95 * total


def test_equal_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(50, [0.0, 2.0]), (51, None), (52, [0.0, 0.0]), (53, [float("nan"), 1.0]),
                                                   (54, [None, 1.0]), (None, [1.0, 1.0]), (55, [1.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(data, data.where("vec_id in (3, 50, 52)"), k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 6)))
    assert got == {3: [(0, 0.0), (1, 0.0), (2, 0.0), (4, 0.0)], 50: [(i, 2.236068) for i in range(4)]}
    assert nearest(data.where("false"), data).count() == 0
