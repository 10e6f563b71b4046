"""Held-out accuracy of the language filter, and its defined results on odd texts."""

from __future__ import annotations

from quire.llm.language_id import document_languages, identify, learn


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null").toPandas()
    assert len(held) > 100
    assert (held["lang_pred"] == held["lang"]).mean() > 0.98
    assert held["score"].between(0, 1).all()


def test_odd_texts(spark):
    # made-up sentences in two languages
    rows = [(i, "the cat and the dog sat on the mat", "en") for i in range(20)]
    rows += [(i, "der Hund und die Katze liegen auf dem Bett", "de") for i in range(20, 40)]
    docs = spark.createDataFrame(rows + [(None, None, None), (1, "the", None)], "doc_id long, text string, lang string")
    model = learn(docs)
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "the dog"), (4, "THE DOG"), (None, "die Katze"), (6, "x" * 300_000)]
    got = [tuple(r) for r in identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()]
    assert [(a, b) for a, b, _ in got[:6]] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "de")]
    assert len(got) == 7
    rare = spark.createDataFrame([(1, chr(0x20000) * 4), (2, chr(0x3005))], "doc_id long, text string")  # letters, if unknown ones
    assert "und" not in {r.lang_pred for r in identify(rare, model).collect()}
    nobody = learn(docs.where("false"))
    assert identify(docs.where("false"), nobody).count() == 0
    assert {r.lang_pred for r in identify(docs, nobody).collect()} == {"und"}
