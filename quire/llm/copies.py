"""Exact copies among stored and incoming documents.

A snapshot holds every distinct text of the stored documents once, with its
SHA-256 digest, and never changes.  Beside it lie static filters, one for each
bucket of digests, so a filter stays small however large the snapshot grows.

Incoming documents are first grouped among themselves, which leaves one row for
each text.  The filters then rule out almost all texts that the snapshot lacks;
only the others are looked up in it, and there the texts themselves are compared.

Copies are combined before any shuffle, so a text that a third of the documents
share is sent once by each task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import read
from quire.llm.fuse_filter import FuseFilter
from quire.session import run_dir

BUCKET_TEXTS = 1_000_000  # distinct texts behind one filter, about a megabyte
FILTER = "bucket long, seed long, segment long, cells binary"


def with_digest(docs: DataFrame) -> DataFrame:
    """(doc_id, text, digest) of every row; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(digest, text, last_id, rows): one row for each text, with its largest doc_id and how many rows hold it."""
    return with_digest(docs).groupBy("digest", "text").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("rows"))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of distinct digests; a digest that comes twice belongs to two texts."""
    if len(digests.unique()) < len(digests):
        raise ValueError("two different texts share a SHA-256 digest")
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), np.uint64)


def _build(rows: pa.Table) -> pa.Table:
    made = FuseFilter.build(np.unique(_keys(rows.column("digest"))))
    return pa.table({"bucket": rows.column("bucket")[:1], "seed": [made.seed], "segment": [made.segment],
                     "cells": [made.cells.tobytes()]})


def _screen(rows: pa.Table, filters: pa.Table) -> pa.Table:
    digests = rows.column("digest")
    keys = _keys(digests)
    if not len(filters):
        return pa.table({"digest": digests[:0]})
    (stored,) = filters.to_pylist()
    kept = FuseFilter(stored["seed"], stored["segment"], np.frombuffer(stored["cells"], np.uint8)).may_hold(keys)
    return pa.table({"digest": digests.filter(pa.array(kept))})


@dataclass(frozen=True)
class Snapshot:
    """The distinct texts of some documents under ``path``, with the filters to screen others."""

    texts: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def write(cls, docs: DataFrame, path: str) -> Snapshot:
        """Store ``docs`` (doc_id, text) as a snapshot in a new folder."""
        spark = docs.sparkSession
        distinct_texts(docs).write.parquet(f"{path}/texts")
        texts = spark.read.parquet(f"{path}/texts")
        buckets = texts.count() // BUCKET_TEXTS + 1
        texts.select(_bucket(buckets), "digest").groupBy("bucket").applyInArrow(_build, FILTER).write.parquet(
            f"{path}/buckets={buckets}")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        filters = spark.read.schema(f"{FILTER}, buckets long").option("basePath", path).parquet(f"{path}/buckets=*")
        sizes = filters.agg(F.max("buckets")).first()[0]
        return cls(spark.read.parquet(f"{path}/texts"), filters.drop("buckets"), sizes or 1)

    def known(self, texts: DataFrame) -> DataFrame:
        """(digest, last_id, rows) as stored here, for those of the distinct ``texts`` that the snapshot holds."""
        narrow = texts.select(_bucket(self.buckets), "digest").groupBy("bucket")
        likely = narrow.cogroup(self.filters.groupBy("bucket")).applyInArrow(_screen, "digest binary")
        new = texts.select("digest", F.col("text").alias("new_text")).join(likely, "digest", "left_semi")
        same = F.when(F.col("text") == F.col("new_text"), True).otherwise(
            F.raise_error(F.lit("two different texts share a SHA-256 digest")))
        return self.texts.join(new, "digest").where(same).select("digest", "last_id", "rows")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def find_copies(docs: DataFrame, snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs``, the stored and the incoming ones together.

    Texts are equal when all their bytes are; NULL counts as empty.  Of the rows
    with one text, the one with the largest doc_id is kept.  Exactly one row
    stays: where rows repeat that id as well, any one of them, and where all ids
    are NULL, any row.  ``incoming`` is the stored result of ``distinct_texts``.
    """
    known = snapshot.known(incoming).select("digest", F.col("last_id").alias("old_id"), F.col("rows").alias("old_rows"))
    merged = incoming.join(known, "digest", "left").select(
        "digest", F.greatest("last_id", "old_id").alias("keep_id"),
        (F.col("rows") + F.coalesce("old_rows", F.lit(0))).alias("group_size"))
    old = snapshot.texts.where("rows > 1").join(known, "digest", "left_anti").select("digest", "last_id", "rows")
    groups = merged.where("group_size > 1").union(old)  # a text without a copy answers for itself
    nth = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("digest"))
    rows = with_digest(docs).select("doc_id", "digest").withColumn("nth", nth)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("nth") == 1)).alias("kept"), "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay of each set of equal texts.

    Half of the documents, by a hash of the id, are stored as a snapshot first;
    the other half then arrives and is screened against it.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    arrived, work = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1, run_dir(spark, "copies")
    snapshot = Snapshot.write(docs.where(~arrived), f"{work}/snapshot")
    distinct_texts(docs.where(arrived)).write.parquet(f"{work}/incoming")
    found = find_copies(docs, snapshot, spark.read.parquet(f"{work}/incoming"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
