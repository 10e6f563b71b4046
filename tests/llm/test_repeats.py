"""Removed bytes against a count of every string of the corpus."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.llm.repeats import document_repeats, remove_repeats, repeated_spans


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def corpus(seed):
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage, texts = [letters(n) for n in (90, 130, 400)], [None, "", "x" * 700, "ab" * 200, letters(3000)]
    for _ in range(40):
        texts.append("".join(rng.choice([letters(rng.randint(0, 90)), rng.choice(passage), rng.choice(passage)[7:]])
                             for _ in range(rng.randint(1, 5))))
    texts += rng.choices(texts[5:], k=8) + [passage[2] + "!" + passage[2]]
    for t in rng.choices(texts[5:], k=12):
        at = rng.randrange(len(t) + 1)
        texts.append(t[:at] + "#" + t[at:])
    return texts


@pytest.mark.parametrize("seed,options", [(1, {}), (2, {"most": 1}), (3, {"block_bytes": 3000}), (4, {"together": 2})])
def test_same_bytes_as_counting_every_string(spark, seed, options):
    texts = corpus(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, 100, **options).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 100)


def test_tables_and_repeated_rows(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in document_repeats(spark, sf001).collect()}
    assert got == {r.doc_id: b[:3] for r, b in zip(rows, brute([r.text for r in rows], 400))}
    docs = spark.createDataFrame([(1, "y" * 50 + "z" * 400, 0)] * 2 + [(None, None, 0)], "doc_id long, text string, key int")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 450, 450]
    assert remove_repeats(docs.where("false")).count() == 0


def test_places_of_a_common_passage_do_not_meet_in_one_task(spark):
    passage = " ".join(map(str, range(140)))
    docs = spark.range(0, 24_000, 1, 4).select(F.col("id").alias("key"), F.lit(passage).alias("text"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to send
    try:
        tasks = repeated_spans(docs).groupBy(F.spark_partition_id()).agg(F.countDistinct("key").alias("texts")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r.texts for r in tasks) >= 24_000 and max(r.texts for r in tasks) <= 12_000
