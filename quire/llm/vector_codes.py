"""Compress vectors to one byte for each part, with codebooks learned from all of them.

Vectors become integers and are cut into equal parts; each part is replaced by
the number of the nearest entry of its position's codebook.

A task sorts the distinct parts of a batch, which lays them out as a trie: parts
with the same first components lie together.  A traversal from the root carries
the squared distances to all entries down each branch, so components that parts
share are compared once, and the leaves pick the nearest entry.  Large branches
are taken one after the other, depth first, and small ones a level at a time,
which bounds the distances held in memory.

Learning reads the vectors once a round and shuffles only sums: one row for each
task, entry and component.  The codebooks themselves are a few thousand numbers
whatever the size of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from quire.llm.common import read
from quire.session import stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256  # steps between two whole numbers
BRANCH = 4096  # distinct parts whose distances are held at once


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each of the sorted distinct ``parts``; ties go to the first entry."""
    code, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)

    def descend(lo: int, hi: int, depth: int, sums: np.ndarray) -> None:
        if hi - lo > BRANCH:
            edges = np.flatnonzero(np.diff(parts[lo:hi, depth])) + lo + 1
            for a, b in pairwise([lo, *edges.tolist(), hi]):
                descend(a, b, depth + 1, sums + (parts[a, depth] - entries[:, depth]) ** 2)
            return
        node, level = np.zeros(hi - lo, np.int64), sums[None]
        for d in range(depth, parts.shape[1]):
            values = parts[lo:hi, d]
            first = np.flatnonzero(np.concatenate(([True], (np.diff(node) != 0) | (np.diff(values) != 0))))
            level = level[node[first]] + (values[first, None] - entries[:, d]) ** 2
            node = np.repeat(np.arange(len(first)), np.diff([*first, hi - lo]))
        best = level.argmin(axis=1)
        code[lo:hi], error[lo:hi] = best[node], level[np.arange(len(level)), best][node]

    if len(parts):
        descend(0, len(parts), 0, np.zeros(len(entries), np.int64))
    return code, error


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in order, the place of every row among them, and how often each occurs."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    ranked = parts[order]
    new = np.concatenate(([True], (ranked[1:] != ranked[:-1]).any(axis=1)))
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place, np.bincount(place)


def _integers(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), -1)


def _slices(size: int, parts: int) -> list[slice]:
    return [slice(a, b) for a, b in pairwise(size * i // parts for i in range(parts + 1))]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there, not empty, and holds finite numbers only."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.size("embedding") > 0).where(~bad)


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors`` (vec_id, embedding), an integer matrix with one whole vector for each entry.

    They start as the vectors of the smallest ids (fewer than ``entries`` in a
    small table).  Every round moves each entry to the mean of the parts nearest
    to it, rounded down; one that no part chose stays.
    """
    vectors = usable(vectors)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    rows = first.column("embedding").combine_chunks()
    if not len(rows):
        return np.empty((0, 0), np.int64)
    size = len(rows[0])
    books = _integers(rows.filter(pc.equal(pc.list_value_length(rows), size)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            numbers = _integers(batch.column("embedding"))
            for part in _slices(size, parts):
                found, _, weight = _distinct(numbers[:, part])
                code, _ = nearest_entries(found, books[:, part])
                np.add.at(count[:, part], code, weight[:, None])
                np.add.at(total[:, part], code, weight[:, None] * found)
        entry, component = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (entry, component, count[entry, component], total[entry, component])],
            ["entry", "component", "count", "total"])

    for _ in range(rounds):
        moved = vectors.where(F.size("embedding") == size).select("embedding").mapInArrow(
            sums, "entry long, component long, count long, total long").groupBy("entry", "component").agg(
            F.sum("count"), F.sum("total")).toArrow()  # one row for each number of the codebooks
        entry, component, count, total = (c.to_numpy() for c in moved.columns)
        books = books.copy()
        books[entry, component] = total // count
    return books


def encode(vectors: DataFrame, books: np.ndarray, parts: int = PARTS) -> DataFrame:
    """Every usable row of ``vectors`` with its ``code``, two hex digits for each part, in place of ``embedding``.

    ``error`` is the squared distance between the integer vector and what the
    code stands for.  Left out are rows without a vector, with NULL or non-finite
    components, or of another length than the codebooks.  Repeated rows are
    coded alike; other columns pass through, except earlier ones of these names.
    """
    vectors = usable(vectors).where(F.size("embedding") == books.shape[1]).drop("code", "error")
    others = [f for f in vectors.schema.fields if f.name != "embedding"]
    schema = StructType([*others]).add("code", StringType()).add("error", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _integers(batch.column("embedding"))
            codes, errors = np.empty((len(numbers), parts), np.uint8), np.zeros(len(numbers), np.int64)
            for i, part in enumerate(_slices(books.shape[1], parts)):
                found, place, _ = _distinct(numbers[:, part])
                code, error = nearest_entries(found, books[:, part])
                codes[:, i] = code[place]
                errors += error[place]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(errors)], schema.names)

    return vectors.mapInArrow(run, schema)


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    entries = bytes.fromhex(code)
    parts = _slices(books.shape[1], len(entries))
    return np.concatenate([books[e, part] for e, part in zip(entries, parts)]) / SCALE


def digest(books: np.ndarray, parts: int = PARTS) -> str:
    """Checksum of the codebooks, part by part, to tell which ones a table was coded with."""
    numbers = [str(x) for part in _slices(books.shape[1], parts) for x in books[:, part].ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all rows that share its label."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = learn(vectors)
    coded = stored(encode(vectors, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
