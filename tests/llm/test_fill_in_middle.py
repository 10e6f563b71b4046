"""Examples follow the stated cuts, and every text comes back exactly."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from quire.llm.fill_in_middle import PSM, SPM, arrange, document_examples, fill_in_middle, rearrange, restore


def expected(doc_id, text):
    """The same example built from string slices."""
    text, h = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


@given(st.text(alphabet="ab<PSM>é😀"), st.integers(0, 40), st.integers(0, 40), st.sampled_from([PSM, SPM]))
def test_exchanges_undo_each_other(text, first, second, form):
    if any(m in text for m in ("<P>", "<S>", "<M>")):
        return
    raw = text.encode()
    first, second = sorted((min(first, len(raw)), min(second, len(raw))))
    out = arrange(raw, first, second, form)
    p, m, s = raw[:first], raw[first:second], raw[second:]
    assert out == (b"<P>" + p + b"<S>" + s + b"<M>" + m if form == PSM else b"<S>" + s + b"<P>" + p + b"<M>" + m)
    assert rearrange(out, form) == raw


def test_every_document(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_examples(spark, sf001).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        n, form, before, inside, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, before, inside)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_odd_rows(spark):
    texts = [None, "", "a <M> b", "é" * 5, "😀", "x", "long " * 400_000, "same", "same"]
    rows = [(i if i % 4 else None, t, "other", "old") for i, t in enumerate(texts)] + [(7, "same", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, output string").repartition(3)
    got = restore(fill_in_middle(docs)).collect()
    assert sorted((r.doc_id or -1, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output) for r in got) == sorted(
        (i or -1, n, f, a or 0, b or 0, o) for i, (n, f, a, b, o) in ((r[0], expected(r[0], r[1])) for r in rows))
    assert sorted(r.restored for r in got) == sorted(r[1] or "" for r in rows)
    assert restore(fill_in_middle(docs.where("false"))).count() == 0
