"""Shards hold every row once, evenly and in a new order."""

from __future__ import annotations

from collections import defaultdict

from quire.llm.sharding import document_shards, shuffled_shards, write_shards


def test_even_gapless_and_whole(spark, sf001):
    rows = document_shards(spark, sf001).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count() and set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_many_buckets_odd_rows_and_files(spark, tmp_path):
    texts = [None, "", "same", "same", "x" * 5000] * 40
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    out = shuffled_shards(docs, shards=7, bucket_bytes=2000)
    rows = sorted((r.slot * 7 + r.shard, r.row.slot) for r in out.collect())
    assert [p for p, _ in rows] == list(range(200)) and sorted(s for _, s in rows) == list(range(200))
    assert [s for _, s in rows] != list(range(200))
    assert shuffled_shards(docs.where("false")).count() == 0
    write_shards(docs.drop("slot"), f"{tmp_path}/out", shards=3)
    assert spark.read.parquet(f"{tmp_path}/out").groupBy("shard").count().count() == 3


def test_a_seed_gives_the_same_shards_however_the_rows_are_stored(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "repeat(cast(id AS string), 40) AS text")
    layouts = [docs.coalesce(1), docs.repartition(7), docs.orderBy("text").repartition(3, "text")]
    placed = [{r.row.doc_id: (r.shard, r.slot) for r in shuffled_shards(d, bucket_bytes=8000).collect()} for d in layouts]
    assert placed[0] == placed[1] == placed[2]
    assert placed[0] != {r.row.doc_id: (r.shard, r.slot) for r in shuffled_shards(docs, seed=2, bucket_bytes=8000).collect()}
