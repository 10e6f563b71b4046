"""Global order without a single-task window.

A window with ORDER BY and no PARTITION BY runs in one task.  That suits a
per-day summary (a few thousand rows, bounded by the calendar) but not a fact
table.  ``running`` computes row numbers and running sums over a total order
in three distributed steps:

1. Range-partition the rows by the ordering key and store them once, each row
   with the number of its partition.  The number of partitions is the
   session's ``spark.sql.shuffle.partitions``, less those that adaptive
   execution merges because they are small, so it grows with the cluster.
2. Run an ordinary window inside each stored partition.
3. Add the totals of all earlier partitions, one row each, joined back by
   broadcast.

``value_ranks`` builds RANK and DENSE_RANK on top of it from the table of
distinct values, so a value held by a third of all rows is one row there;
``quantiles`` finds exact medians from it in the same way.

``sliding`` needs only the last rows before a partition, so each one borrows
them; ``section`` reads only the partitions that hold the rows asked for.

NULL ordering keys sort last, ascending or descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize, stored

Order = Sequence[tuple[str, bool]]  # (column, ascending)


def _sort_cols(order: Order) -> list[Column]:
    return [F.col(n).asc_nulls_last() if a else F.col(n).desc_nulls_last() for n, a in order]


def _backwards(order: Order) -> list[Column]:
    return [F.col(n).desc_nulls_first() if a else F.col(n).asc_nulls_first() for n, a in order]


def bucketed(df: DataFrame, order: Order, partitions: int | None = None) -> DataFrame:
    """The rows, stored, with ``_bucket``: all of one bucket sort before all of the next.

    ``partitions`` overrides how many ranges the rows are dealt into.
    """
    counts = [] if partitions is None else [partitions]
    ranged = df.repartitionByRange(*counts, *_sort_cols(order))
    return stored(ranged.withColumn("_bucket", F.spark_partition_id()), "ordered")


def _running_by_key(df: DataFrame, order: Order, sums: dict[str, Column], partitions: int | None) -> DataFrame:
    """Running sums that rows with equal keys share: one scanned row per key, joined back."""
    keys = [name for name, _ in order]
    per_key = df.groupBy(*keys).agg(*[F.sum(e).alias(f"_key_{n}") for n, e in sums.items()])
    scanned = running(per_key, order, {n: F.col(f"_key_{n}") for n in sums}, partitions=partitions).select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)], *sums)
    same = [F.col(k).eqNullSafe(F.col(f"_rk{i}")) for i, k in enumerate(keys)]
    return df.join(scanned, same).select(*df.columns, *sums)


def running(df: DataFrame, order: Order, sums: dict[str, Column], frame: str = "rows",
            partitions: int | None = None) -> DataFrame:
    """Add a running SUM for each ``name: expression`` in ``sums`` over the total ``order``.

    ``frame='rows'`` sums row by row (give a unique order, or a key held by
    many rows stays in one task); ``frame='range'`` lets rows with equal keys
    share a value, like SQL's default frame.  A running sum that has seen no
    non-NULL value is NULL, as in SQL.
    """
    if frame not in ("rows", "range"):
        raise ValueError(frame)
    if frame == "range":
        return _running_by_key(df, order, sums, partitions)
    b = bucketed(df.select("*", *[e.alias(f"_v_{n}") for n, e in sums.items()]), order, partitions)
    w = Window.partitionBy("_bucket").orderBy(*_sort_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = b.select(
        "*",
        *[F.sum(f"_v_{n}").over(w).alias(f"_s_{n}") for n in sums],
    )
    totals = b.groupBy("_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.sum(f"_t_{n}").over(before).alias(f"_o_{n}") for n in sums])
    # NULL on one side only means that no value was seen there.
    return within.join(F.broadcast(offsets), "_bucket").select(
        *df.columns,
        *[F.coalesce(F.col(f"_s_{n}") + F.col(f"_o_{n}"), f"_s_{n}", f"_o_{n}").alias(n) for n in sums],
    )


def row_numbers(df: DataFrame, order: Order, name: str = "row_number", **kw) -> DataFrame:
    """1-based position of each row in ``order``, which must be a total order."""
    return running(df, order, {name: F.lit(1)}, **kw)


def _starts(stored_rows: DataFrame) -> DataFrame:
    """(_bucket, _start, _size) of stored range partitions: the rows before each one and in it."""
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored_rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    return sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"), "_size")


def sliding(df: DataFrame, order: Order, aggregates: dict[str, Column], rows: int,
            partitions: int | None = None) -> DataFrame:
    """Add each ``name: aggregate`` over a row and the ``rows - 1`` before it in the total ``order``.

    A range partition borrows the last rows of those before it, from as many as
    it takes where they hold fewer, and then runs an ordinary window by itself.
    """
    if rows < 1:
        raise ValueError(f"a frame has at least one row, not {rows}")
    own = bucketed(df, order, partitions)
    starts = _starts(own)
    last = F.row_number().over(Window.partitionBy("_bucket").orderBy(*_backwards(order)))
    ends = own.withColumn("_back", last).where(F.col("_back") < rows).join(F.broadcast(starts), "_bucket").withColumn(
        "_at", F.col("_start") + F.col("_size") - F.col("_back") + 1).drop("_bucket")
    wanted = starts.where((F.col("_start") > 0) & F.lit(rows > 1)).select("_bucket", F.explode(F.sequence(
        F.greatest(F.col("_start") - rows + 2, F.lit(1)), "_start")).alias("_at"))
    borrowed = ends.join(wanted, "_at").select(*own.columns, F.lit(True).alias("_borrowed"))
    frame = Window.partitionBy("_bucket").orderBy(*_sort_cols(order)).rowsBetween(1 - rows, Window.currentRow)
    together = own.withColumn("_borrowed", F.lit(False)).unionByName(borrowed)
    return together.select(*df.columns, "_borrowed", *[e.over(frame).alias(n) for n, e in aggregates.items()]).where(
        ~F.col("_borrowed")).drop("_borrowed")


def section(df: DataFrame, order: Order, offset: int, size: int, name: str = "position",
            partitions: int | None = None) -> DataFrame:
    """The ``size`` rows after the first ``offset`` of the total ``order``, with their 1-based position.

    The row counts of the stored range partitions tell which ones hold these
    rows.  The others are not read again, and no task gathers what is skipped.
    """
    own = bucketed(df, order, partitions)
    starts = _starts(own).where((F.col("_start") < offset + size) & (F.col("_start") + F.col("_size") > offset))
    held = {r["_bucket"]: r["_start"] for r in starts.collect()}  # one row for each partition with rows of the section
    start = F.create_map(*[F.lit(x) for pair in (held or {-1: 0}).items() for x in pair])[F.col("_bucket")]
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*_sort_cols(order)))
    return own.where(F.col("_bucket").isin(list(held))).select(
        *df.columns, (place + start).cast("long").alias(name)).where(F.col(name).between(offset + 1, offset + size))


def quantiles(counts: DataFrame, group: str, value: str, weight: str, parts: int = 4, **kw) -> DataFrame:
    """Exact quantiles of each ``group``: (group, rows, q1, ..., q<parts - 1>), interpolated between neighbours.

    ``counts`` has one row for each group and distinct ``value`` with its number
    of rows in ``weight``.  One ordered scan over these finds the values at the
    places asked for; no task holds all values of a group.
    """
    scanned = materialize(running(counts, [(group, True), (value, True)], {"_end": F.col(weight)}, **kw))
    sizes = scanned.groupBy(group).agg(F.sum(weight).alias("rows"), F.min(F.col("_end") - F.col(weight)).alias("_start"))
    end = F.col("_end") - F.col("_start")
    picked, out = [], []
    for k in range(1, parts):
        exact = F.lit(k) * (F.col("rows") - 1)
        low = F.floor(exact / parts)
        for side, at in (("a", low), ("b", F.least(low + 1, F.col("rows") - 1))):
            here = (at < end) & (at >= end - F.col(weight))
            picked.append(F.max(F.when(here, F.col(value))).cast("double").alias(f"_{side}{k}"))
        share = F.pmod(F.lit(k) * (F.col("rows") - 1), F.lit(parts)) / parts
        out.append((F.col(f"_a{k}") + (F.col(f"_b{k}") - F.col(f"_a{k}")) * share).alias(f"q{k}"))
    return scanned.join(sizes, group).groupBy(group, "rows").agg(*picked).select(group, "rows", *out)


def rank_table(df: DataFrame, value: str, ascending: bool = False, partition_by: Sequence[str] = (),
               rank: str = "rank", dense_rank: str = "dense_rank", **kw) -> DataFrame:
    """RANK and DENSE_RANK per distinct (partition, value): the lookup ``value_ranks`` joins back.

    Built from the distinct (partition, value) pairs with their counts, ranked
    by one global ordered scan; a partition's start is subtracted, so a hot
    partition or a hot value never lands in a single task.  NULL values get no rank.
    """
    keys = list(partition_by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [(k, True) for k in keys] + [(value, ascending)]
    scanned = running(counts, order, {"_cum": F.col("_n"), "_dense": F.lit(1)}, **kw)
    if keys:
        starts = scanned.groupBy(*[F.col(k).alias(f"_sk{i}") for i, k in enumerate(keys)]).agg(
            F.min(F.col("_cum") - F.col("_n")).alias("_c0"), F.min(F.col("_dense") - 1).alias("_d0")
        )
        cond = [F.col(k).eqNullSafe(F.col(f"_sk{i}")) for i, k in enumerate(keys)]
        scanned = scanned.join(starts, cond).select(*keys, value, "_cum", "_n", "_dense", "_c0", "_d0")
    else:
        scanned = scanned.withColumn("_c0", F.lit(0)).withColumn("_d0", F.lit(0))
    return scanned.select(
        *keys, value,
        (F.col("_cum") - F.col("_n") - F.col("_c0") + 1).cast("int").alias(rank),
        (F.col("_dense") - F.col("_d0")).cast("int").alias(dense_rank),
    )


def value_ranks(df: DataFrame, value: str, ascending: bool = False,
                partition_by: Sequence[str] = (), rank: str = "rank",
                dense_rank: str = "dense_rank", **kw) -> DataFrame:
    """RANK and DENSE_RANK of ``value`` (optionally within ``partition_by``) on every row.

    Rows with a NULL ``value`` get NULL ranks.  See ``rank_table``.
    """
    keys = list(partition_by)
    table = rank_table(df, value, ascending, keys, rank, dense_rank, **kw)
    ranks = table.select(*[F.col(k).alias(f"_pk{i}") for i, k in enumerate(keys)], F.col(value).alias("_pv"),
                         rank, dense_rank)
    cond = [F.col(k).eqNullSafe(F.col(f"_pk{i}")) for i, k in enumerate(keys)] + [F.col(value) == F.col("_pv")]
    return df.join(ranks, cond, "left").select(*df.columns, rank, dense_rank)


def with_previous(df: DataFrame, partition: Sequence[str], order: Order, cols: Sequence[str],
                  prefix: str = "prev_", **kw) -> DataFrame:
    """LAG of ``cols`` within each ``partition`` group, without a partitioned window.

    Rows are numbered once over (partition, order) by the ordered scan and
    each position is joined to the one before it; the previous row counts
    only when it belongs to the same group.  A group holding a large share of
    all rows is spread over many buckets instead of being sorted in one task.
    ``order`` must make the order within a group total.
    """
    keys = list(partition)
    numbered = materialize(row_numbers(df, [(k, True) for k in keys] + list(order), "_pos", **kw))
    before = numbered.select(
        (F.col("_pos") + 1).alias("_pos"),
        *[F.col(k).alias(f"_pk{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    joined = numbered.join(before, "_pos", "left")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_pk{i}"))
    return joined.select(*df.columns, *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in cols])
