"""Held-out quality of the lexicon, folding, exceptions and odd rows."""

from __future__ import annotations

import os
import random
import time

from quire.llm.toxicity import Lexicon, document_toxicity, fold, learn, score


def test_held_out_quality(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = rows.where("held_out").join(labels, "doc_id").where("toxic is not null").toPandas()
    caught = held[held.toxic == 1].predicted.mean()
    assert caught >= 0.9 and held[held.toxic == 0].predicted.mean() <= 0.02


def test_folding_and_exceptions():
    assert fold("ІD10T, Ünï!") == " idiot unii "
    assert fold(None) == "  "
    lexicon = Lexicon({" scum": 2.0}, [" scumble "])
    assert lexicon.matches(fold("SCUM scumble scums")) == [(0, 2.0), (13, 2.0)]


def test_odd_rows(spark):
    # made-up labelled texts
    docs = spark.createDataFrame([(i, f"you rotten fool {i}" if i % 3 == 0 else f"a fine day {i}") for i in range(90)] + [(None, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    lexicon = learn(docs, labels)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "R0TTEN"), (3, "R0TTEN"), (None, "fine " * 30_000)],
                                "doc_id long, text string")
    got = [r.score for r in score(odd, lexicon).collect()]
    assert got[2] == got[3] > 0.5 > max(got[0], got[1], got[4])
    assert score(odd, learn(docs, labels.where("false"))).count() == 5
    assert score(odd.where("false"), lexicon).count() == 0


def test_matches_equal_a_plain_search():
    rng = random.Random(4)
    stems, exceptions = {" ab": 1.0, " ba ": 2.0, " caa": 3.0}, [" ab c", " a ba ", "b caab ", " cab"]
    lexicon = Lexicon(stems, exceptions)
    for _ in range(300):
        text = fold("".join(rng.choice("abc ") for _ in range(40)))
        at = {p: [i for i in range(len(text)) if text.startswith(p, i)] for p in [*stems, *exceptions]}
        safe = [(i, i + len(p)) for p in exceptions for i in at[p]]
        expected = sorted((i, w) for p, w in stems.items() for i in at[p]
                          if not any(a <= i and i + len(p) <= b for a, b in safe))
        assert sorted(lexicon.matches(text)) == expected


def test_long_texts_full_of_matches():
    lexicon = Lexicon({" scum": 2.0}, [" scumble"])
    begin = time.perf_counter()
    assert len(lexicon.matches(fold("scum scumble " * 80_000))) == 80_000
    assert time.perf_counter() - begin < 10


def test_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(i, f"a fine day {i}") for i in range(50)], "doc_id long, text string")
    for label, low, high in ((0, 0, 0.1), (1, 0.9, 1)):
        labels = spark.createDataFrame([(i, label) for i in range(50)], "doc_id long, toxic int")
        assert all(low < r.score < high for r in score(docs, learn(docs, labels)).collect())
    assert score(docs, learn(docs, labels.where("false"))).first().score < 0.3
