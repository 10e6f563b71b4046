"""Every set of equal texts keeps one row, whether its copies are stored, new or both."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from quire.llm import copies
from quire.llm.copies import Snapshot, distinct_texts, document_copies, find_copies
from quire.llm.fuse_filter import FuseFilter


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 20_000])
def test_filter_holds_all_its_keys_and_few_others(size):
    rng = np.random.default_rng(size)
    keys = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
    made = FuseFilter.build(keys)
    assert made.may_hold(keys).all()
    assert made.may_hold(rng.integers(0, 2**64, 50_000, dtype=np.uint64)).mean() < 0.01


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for n, i in enumerate(sorted(ids, key=lambda i: i != keep)):
            out.append((i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def test_every_document(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted((tuple(r) for r in document_copies(spark, sf001).collect()), key=str) == expected(rows)


def test_odd_rows_and_several_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(copies, "BUCKET_TEXTS", 10)
    old = [(i, f"text {i % 40}") for i in range(60)] + [(100, None), (101, ""), (None, "no id"), (None, "no id"), (7, "text 7")]
    new = [(i, f"text {i % 70}") for i in range(200, 280)] + [(300, "x" * 500_000), (301, "x" * 500_000), (302, ""), (302, "")]
    frames = [spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, digest string") for rows in (old, new)]
    Snapshot.write(frames[0], f"{tmp_path}/snapshot")
    snapshot = Snapshot.open(spark, f"{tmp_path}/snapshot")
    assert snapshot.buckets == 5
    distinct_texts(frames[1]).write.parquet(f"{tmp_path}/new")
    incoming = spark.read.parquet(f"{tmp_path}/new")
    assert snapshot.known(incoming).count() == 41  # forty numbered texts and the empty one
    found = find_copies(frames[0].union(frames[1]), snapshot, incoming).collect()
    assert sorted(((*r[:4], bytes(r.digest).hex()) for r in found), key=str) == expected(old + new)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    for i, (old, new, rows) in enumerate([("true", "false", 2), ("false", "true", 2), ("false", "false", 0)]):
        snapshot = Snapshot.write(docs.where(old), f"{tmp_path}/{i}")
        found = find_copies(docs.where(old).union(docs.where(new)), snapshot, distinct_texts(docs.where(new))).collect()
        assert sorted((r.doc_id, r.keep_id, r.kept) for r in found) == [(1, 2, False), (2, 2, True)][:rows]
