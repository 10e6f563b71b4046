"""The grouped prefix join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from quire.llm.near_duplicates import near_duplicates


def brute(rows):
    """Component of every row by comparing each pair of shingle sets."""
    sets = []
    for _, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label):
        least[x] = min(doc, least.get(x, doc))
    return sorted((doc, len(s), least[x]) for (doc, _), s, x in zip(rows, sets, label))


def corpus(seed: int):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "naïve", "ABC"]
    passage = rng.choices(vocabulary, k=30)
    rows = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 6, 9, 20, 80, 200]))
        if rng.random() < 0.5:
            base = base + passage
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            text = rng.choice([" ", "\n", "  "]).join(copy)
            rows.append(text.upper() if rng.random() < 0.1 and text.isascii() else text)
    rows += [None, "", "  \t", "one", "One", "one two", "x" * 50_000, "a b c"]
    rng.shuffle(rows)
    return list(enumerate(rows, 1))


@pytest.mark.parametrize("seed,options", [(1, {}), (2, {"block": 7}), (3, {"postings_per_range": 900})])
def test_same_components_as_all_pairs(spark, seed, options):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs, **options).collect()))
    assert got == brute(rows)


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    rows = [(1, "a b c d e f", 9), (1, "a b c d e f", 9), (None, "a b c d e f", 9), (4, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (4, 0, 4)], key=str)
