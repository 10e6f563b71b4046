"""Planted benchmark questions, exact and re-parameterised, against a plain substring search."""

from __future__ import annotations

import random

from quire.llm.decontamination import benchmark_leaks, contamination, telling_windows

QUESTION = ("A shop sells 12 apples for 30 dollars. If Maria buys 12 apples and gives 5 to her brother, "
            "how many dollars did the remaining fruit cost her in total?")
FILLER = "some quite ordinary words about nothing that matters much to anyone reading this page today "


def test_every_exact_copy_in_the_tables_is_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").toPandas()
    asked = spark.read.parquet(f"{sf001}/benchmark.parquet").toPandas()
    planted = {(d, i) for d, text in zip(docs.doc_id, docs.text) for i, q in zip(asked.item_id, asked.text) if text and q in text}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf001).collect()}
    assert planted and planted <= found
    assert len(found - planted) <= 0.1 * len(planted)


def test_changed_numbers_must_be_changed_alike(spark):
    # made-up variants of one invented question
    again = QUESTION.replace("12", "40").replace("30", "90").replace("Maria", "Ahmed")
    mixed = again.replace("40", "41", 1)
    rows = [(1, FILLER + QUESTION + FILLER), (2, FILLER + again), (3, mixed), (4, FILLER * 30), (5, None), (6, ""),
            (7, QUESTION.upper()), (8, FILLER * 3000 + QUESTION)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").withColumnRenamed("x", "y")
    asked = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (1, QUESTION)], "item_id long, text string")
    for options in ({}, {"windows_per_pass": 5}):
        got = {(r.doc_id, r.item_id): r for r in contamination(docs, asked, **options).collect()}
        assert {k for k in got if k[0] != 7} == {(1, 1), (2, 1), (8, 1)}
        assert got[1, 1].coverage == 1 and not got[1, 1].changed and got[2, 1].changed
    assert contamination(docs.where("false"), asked).count() == 0
    assert contamination(docs, asked.where("false")).count() == 0


def test_values_may_meet_and_single_edits_cost_only_their_windows(spark):
    # made-up variants of one invented question
    met = QUESTION.replace("12", "5").replace("30", "5")  # three old numbers, one new
    edited = QUESTION.replace("buys 12", "buys 13")
    docs = spark.createDataFrame([(1, FILLER + met), (2, FILLER + edited)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    got = {r.doc_id: r for r in contamination(docs, asked).collect()}
    assert got[1].coverage == 1 and got[1].changed
    assert 0.6 < got[2].coverage < 1 and got[2].changed


def test_short_and_number_heavy_questions_are_found_as_they_stand(spark):
    # made-up questions and texts around them
    asked = ["Solve 3x + 5 = 20", "Define entropy.", "Which metal melts in the hand?", "1 2 4 8 16 32 64 128 256 512 next?"]
    rows = [(i, f'{FILLER}, "{q}" {FILLER}') for i, q in enumerate(asked)]
    rows += [(10, FILLER + "solve 3x + 5 = 21"), (11, "define"), (12, "entropy"), (13, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    for options in ({}, {"windows_per_pass": 2}):
        got = {(r.doc_id, r.item_id): (r.coverage, r.changed) for r in contamination(docs, items, **options).collect()}
        assert got == {(i, i): (1.0, False) for i in range(len(asked))}


def test_a_long_part_of_a_longer_item_is_a_leak(spark):
    # made-up passage of 1,000 different words with some numbers, and parts of it
    words = [f"w{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}{chr(97 + i // 676)}" for i in range(1000)]
    words[100:107] = "1 2 3 4 5 6 7".split()  # windows without enough words between others
    edited = words[300:500]
    edited[100] = "other"
    parts = [words[80:330], edited, words[600:640]]
    docs = spark.createDataFrame([(i, FILLER + " ".join(p)) for i, p in enumerate(parts)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    got = {r.doc_id: r.coverage for r in contamination(docs, asked).collect()}
    assert set(got) == {0, 1} and max(got.values()) < 0.3
    assert {r.doc_id for r in contamination(docs, asked, in_a_row=20).collect()} == {0, 1, 2}


def test_every_leak_holds_a_telling_window():
    rng = random.Random(5)
    for count in (1, 2, 7, 10, 30, 60, 150):
        windows = [{"size": 8, "hash": i, "place": i, "nth": i, "often": rng.choice((1, 1, 2, 900))} for i in range(count)]
        told = {h for _, h in telling_windows(windows, 0.3, 20)}
        left = count - len(told)
        assert left < 0.3 * count
        assert all(told & set(range(i, i + 20)) for i in range(count - 19))


def test_wording_that_many_questions_share_brings_no_document_to_them(spark):
    # made-up questions that all begin alike, and documents that begin like them
    rng = random.Random(3)
    words = ["w" + "".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    opening = "read the following question with care and then give the letter of the best answer "
    asked = [(i, opening + " ".join(rng.sample(words, 40))) for i in range(200)]
    docs = [(i, opening + " ".join(rng.sample(words, 60))) for i in range(100)] + [(1000 + i, FILLER + asked[i][1]) for i in range(5)]
    docs.append((2000, FILLER + " ".join(asked[7][1].split()[-25:])))
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(asked, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1000 + i, i) for i in range(5)} | {(2000, 7)}
    windows = [{"size": 8, "hash": i, "place": i, "nth": i, "often": 200 if i < 9 else 1} for i in range(49)]
    assert min(h for _, h in telling_windows(windows, 0.3, 43)) >= 9
