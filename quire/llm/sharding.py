"""Deal documents into shuffled shards by a two-pass external shuffle.

The first pass scatters rows by a seeded hash into buckets small enough for a
task's memory.  The second shuffles each bucket by Fisher and Yates' method and
lays the buckets end to end; row i of that order goes to shard i modulo the
number of shards, so shards differ by at most one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import read

SHARDS = 40
BUCKET_BYTES = 16 << 20
MOST_TASKS = 20_000  # that the buckets are spread over
ROW_BYTES = 16  # counted for a row besides its text


def text_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` (with doc_id, text and any other columns) as a struct ``row``, with ``shard`` and ``slot``.

    Slots count from 0 without gaps in each shard.  One seed gives the same shards
    however the rows are stored.  Ids should be distinct: rows that repeat an id
    share a bucket, and rows without one are dealt by text.  NULL and empty texts
    are rows like others.
    """
    total = docs.agg(F.sum(text_size())).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    key = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    bucket = F.pmod(key, F.lit(buckets)).alias("bucket")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = docs.select(bucket).groupBy("bucket").count().select(  # 16 bytes for each bucket of the corpus
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    scattered = docs.select(bucket, F.struct(F.xxhash64("doc_id", "text").alias("order"), F.struct(*docs.columns).alias("row")).alias("r"))
    # Spark's seeded shuffle also depends on the partition and on the rows before, so both are fixed here.
    grouped = scattered.repartition(min(buckets, MOST_TASKS), "bucket").groupBy("bucket").agg(
        F.collect_list("r").alias("rows")).sortWithinPartitions("bucket")
    in_order = F.array_sort("rows", lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0))
    mixed = grouped.select("bucket", F.shuffle(in_order, seed).alias("rows"))
    placed = mixed.join(offsets, "bucket").select("offset", F.posexplode("rows").alias("place", "r")).select("offset", "place", "r.row")
    place = F.col("offset") + F.col("place")
    return placed.select("row", (place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shards as one folder each; ``slot`` gives the order of the rows."""
    shuffled_shards(docs, **options).select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text that was placed there."""
    placed = shuffled_shards(read(spark, data_dir, "documents")).select("row.doc_id", "row.text", "shard", "slot")
    return placed.select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
