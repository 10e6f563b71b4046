"""Approximate nearest neighbours on shifted space-filling curves.

Each curve projects the vectors to a few random directions, shifts them and
orders them along a Hilbert curve.  Ranges of the curve are blocks of rows; a
query meets the blocks around its own place on every curve, and the nearest
rows over all curves are merged and ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import mix, read
from quire.session import stored

CURVES = 12
DIRECTIONS, BITS = 6, 8
WINDOW = 0.3  # of a curve's blocks that a query meets
BLOCKS, FEW_ROWS, BLOCK_ROWS = 16, 32, 100_000  # blocks of a curve; the rows of one, at least and at most
SAMPLE_PER_BLOCK = 400  # vectors that fix the curves' scales and block limits
EVERY = 100


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below 2**bits."""
    x, top = [c.astype(np.uint64) for c in cells.T], 1 << (bits - 1)
    one = np.uint64(1)
    q = top
    while q > 1:
        low = np.uint64(q - 1)
        for i in range(len(x)):
            high = (x[i] & np.uint64(q)) > 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn, q = np.zeros(len(cells), np.uint64), top
    while q > 1:
        turn = np.where((x[-1] & np.uint64(q)) > 0, turn ^ np.uint64(q - 1), turn)
        q >>= 1
    key = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for c in x:
            key = key << one | ((c ^ turn) >> np.uint64(bit)) & one
    return key


class Curves:
    """Random shifted curves, with block limits at even shares of a sample."""

    def __init__(self, sample: np.ndarray, blocks: int, curves: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.directions = [np.linalg.qr(rng.normal(size=(sample.shape[1], min(DIRECTIONS, sample.shape[1]))))[0]
                           for _ in range(curves)]
        self.shifts = rng.random((curves, self.directions[0].shape[1]))
        flat = [sample @ d for d in self.directions]
        self.middle = [f.mean(axis=0) for f in flat]
        self.spread = [f.std(axis=0) + 1e-12 for f in flat]
        shares = np.arange(1, blocks) / blocks
        self.limits = [np.quantile(self.keys(sample, c), shares, method="nearest") for c in range(curves)]

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        near = (vectors @ self.directions[curve] - self.middle[curve]) / self.spread[curve]
        grid = (near / 8 + 0.25 + self.shifts[curve] / 2) * (1 << BITS)
        key = hilbert_keys(np.clip(grid, 0, (1 << BITS) - 1).astype(np.int64), BITS)
        even = mix(np.ascontiguousarray(vectors).view(np.uint64).sum(axis=1))  # parts rows in one cell
        return key << np.uint64(15) | even >> np.uint64(49)

    def blocks(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.limits[curve], self.keys(vectors, curve), side="right")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _placed(shared, reach: int, blocks: int):
    """Each row once a curve and for every block within ``reach`` of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("embedding"))
            for curve in range(len(shared.value.limits)):
                own = shared.value.blocks(vectors, curve)
                for step in range(-reach, min(reach + 1, blocks - reach)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((curve * blocks + (own + step) % blocks).astype(np.int64)), *batch.columns],
                        ["block", *batch.schema.names])

    return run


def _nearest(k: int):
    """In one block: each query's ``k + 1`` nearest distinct vectors, by exact distance."""

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(rows) and len(queries):
            a, b = (_matrix(t.column("embedding").combine_chunks()) for t in (queries, rows))
            names, ids = queries.column("query_id").to_numpy(), rows.column("vec_id").to_numpy()
            squares = (b * b).sum(axis=1)
            take = min(len(b), k + 8)  # a few more than asked, as these distances are rounded
            for lo in range(0, len(a), 256):
                part = a[lo : lo + 256]
                rough = squares - 2 * part @ b.T
                best = np.argpartition(rough, take - 1, axis=1)[:, :take]
                exact = np.sqrt(((part[:, None] - b[best]) ** 2).sum(axis=2))
                order = np.lexsort((ids[best], exact))[:, : k + 1]
                out.append((np.repeat(names[lo : lo + 256], order.shape[1]), np.take_along_axis(ids[best], order, 1).ravel(),
                            np.take_along_axis(exact, order, 1).ravel()))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        ~bad & F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, curves: int = CURVES, window: float = WINDOW) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query, without the query itself.

    Both tables have vec_id and embedding.  Vectors that are NULL, zero or hold
    NULL or non-finite numbers take no part, nor do those of another length than
    most of a sample.  ``score`` is the Euclidean distance; ties go to the smaller
    id.  ``window`` times the rows are compared on each curve: the flatter the
    distances in the data, the larger it has to be.
    """
    vectors, queries = usable(vectors), usable(queries)
    # of rows with one vector, only the k + 1 smallest ids can ever be an answer
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
    distinct = stored(few.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("same")),
                      "distinct-vectors")
    rows = distinct.count()
    blocks = max(1, min(BLOCKS, rows // FEW_ROWS), rows // BLOCK_ROWS)
    drawn = distinct.orderBy(F.xxhash64("vec_id")).select("embedding").limit(blocks * SAMPLE_PER_BLOCK).collect()
    lengths = [len(r[0]) for r in drawn]
    size = max(set(lengths), key=lengths.count) if lengths else 1
    sample = np.array([r[0] for r in drawn if len(r[0]) == size] or [[1.0]], float)
    shared = vectors.sparkSession.sparkContext.broadcast(Curves(sample, blocks, curves))
    fits, reach = F.size("embedding") == size, max(1, round(window * blocks / 2 - 0.5))
    kind = "embedding array<" + distinct.schema["embedding"].dataType.elementType.simpleString() + ">"
    left = distinct.where(fits).select("vec_id", "embedding").mapInArrow(
        _placed(shared, 0, blocks), f"block long, vec_id long, {kind}")
    right = queries.where(fits).select(F.col("vec_id").alias("query_id"), "embedding").mapInArrow(
        _placed(shared, reach, blocks), f"block long, query_id long, {kind}")
    found = left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(
        _nearest(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    first = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = first.join(distinct.select("vec_id", "same"), "vec_id").select("query_id", F.explode("same").alias("vec_id"), "score")
    ranked = named.where("vec_id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
