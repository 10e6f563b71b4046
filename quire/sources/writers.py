"""Typed writes: bulk load, snapshot, clustered layout, appends.

Every write goes to a path given by the caller.  Parquet enforces no keys or
constraints, so checks live in ``quire.operators.quality`` and run before a
write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.sources.tables import read_or_none


def cast_to_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select the declared columns in declared order, each cast to its declared type."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def load_tables(
    spark: SparkSession,
    sources: dict[str, str],
    schemas: dict[str, str],
    dest: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Read each source file with its declared schema and write it as a typed table.

    ``mode`` is ``overwrite`` (replace the stored table) or ``ignore`` (keep a
    table that already exists).  Returns one row per table with the number of
    rows now stored, which for a written table is exactly the number read.
    """
    if mode not in ("overwrite", "ignore"):
        raise ValueError(f"mode must be overwrite or ignore, not {mode!r}")
    counts = []
    for name, src in sources.items():
        target = f"{dest.rstrip('/')}/{name.lower()}"
        df = spark.read.schema(schemas[name]).parquet(src)
        cast_to_schema(df, schemas[name]).write.mode(mode).parquet(target)
        counts.append(
            spark.read.parquet(target)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name.lower()).alias("table_name"), "row_count")
        )
    return reduce(DataFrame.unionByName, counts)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Freeze a result: write it and read it back, so later changes to its inputs
    do not reach it (``cache()`` may recompute, so it is not a snapshot)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, cols: list[str], path: str, partitions: int | None = None) -> DataFrame:
    """Lay rows out by range of ``cols`` and sort each file by them.

    Parquet row-group min/max statistics then let a filter on a few keys skip
    most files and row groups: the columnar stand-in for a B-tree index.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table, optionally partitioned."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str, schema: str | StructType) -> None:
    """Replace those partitions of a table that ``df`` has rows for; the files of all others stay as they are.

    ``schema`` gives the columns of the table, ``by`` last.  ``df`` must not read
    from ``path`` itself.
    """
    rows = cast_to_schema(df, schema).hint("rebalance", by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def replace_table(df: DataFrame, path: str, by: str) -> None:
    """Replace a whole table stored by ``by``, its last column; stored partitions that ``df`` lacks are emptied.

    ``df`` must not read from ``path`` itself, and ``by`` has few values, such as months.
    """
    before = read_or_none(df.sparkSession, path)
    gone = [] if before is None else before.select(by).distinct().join(df.select(by).distinct(), by, "left_anti").collect()
    replace_partitions(df, path, by, df.schema)
    for row in gone:
        df.drop(by).limit(0).write.mode("overwrite").parquet(f"{path}/{by}={row[by]}")


def _band(column: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at most ``column``, by halving; NULL counts as the largest."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(column < bounds[half], _band(column, bounds[:half], first)).otherwise(
        _band(column, bounds[half + 1 :], first + half + 1))


def write_interleaved(df: DataFrame, cols: list[str], path: str, partitions: int | None = None, bits: int = 6) -> None:
    """Lay rows out so that a filter on any one of ``cols`` skips most files, not only one on the first.

    Every column is cut into 2 ** ``bits`` bands of about equally many rows, and
    rows are ordered by the interleaved bits of their bands (a Z-order curve).
    With n files, each holds a narrow range of every column, so a filter on one
    of two columns reads about the square root of n of them.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in cols]).first()
    bands = {c: _band(F.col(c), sorted(set(found[c] or []))) for c in cols}
    interleaved = sum((F.shiftleft(F.shiftright(f"_band_{c}", i).bitwiseAND(1).cast("long"), i * len(cols) + j)
                       for i in range(bits) for j, c in enumerate(reversed(cols))), F.lit(0))
    placed = df.withColumns({f"_band_{c}": band for c, band in bands.items()}).withColumn("_place", interleaved)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed.repartitionByRange(n, "_place", *cols).sortWithinPartitions("_place", *cols).select(*df.columns).write.parquet(path)
