"""The distributed ordered scan equals a plain single-task window, with ties and NULLs,
however many partitions it uses."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.operators.ordered import (
    bucketed, quantiles, rank_table, row_numbers, running, section, sliding, value_ranks, with_previous,
)


@pytest.fixture(scope="module")
def numbers(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, *range(40)]), rng.choice(["a", "b", "c", None]), rng.randint(-5, 50))
            for i in range(3000)]
    return spark.createDataFrame(rows, "id long, k int, g string, v int")


@pytest.mark.parametrize("partitions", [None, 1, 200])
def test_row_numbers_match_window(numbers, partitions):
    got = row_numbers(numbers, [("k", True), ("id", True)], "rn", partitions=partitions)
    w = Window.orderBy(F.col("k").asc_nulls_last(), "id")
    want = numbers.select("id", F.row_number().over(w).alias("rn"))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.collect())


def test_many_buckets_are_used(numbers):
    b = bucketed(numbers, [("k", True), ("id", True)], partitions=30)
    assert b.select("_bucket").distinct().count() > 5


@pytest.mark.parametrize("frame", ["rows", "range"])
def test_running_sum_matches_window(numbers, frame):
    order = [("k", False), ("id", True)] if frame == "rows" else [("k", False)]
    got = running(numbers, order, {"s": F.col("v")}, frame=frame, partitions=60)
    w = Window.orderBy(*[F.col(c).desc_nulls_last() if not a else F.col(c).asc_nulls_last() for c, a in order])
    w = (w.rowsBetween if frame == "rows" else w.rangeBetween)(Window.unboundedPreceding, Window.currentRow)
    want = numbers.select("id", F.sum("v").over(w).alias("s"))
    assert sorted(got.select("id", "s").collect()) == sorted(want.collect())


def test_rows_with_one_key_are_summed_before_the_scan(spark):
    # Two thirds of the rows share one key; the range frame scans one row for it.
    df = spark.range(3_000).select("id", F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id")).alias("k"))
    got = running(df, [("k", True)], {"s": F.lit(1)}, frame="range", partitions=8)
    want = df.select("id", F.sum(F.lit(1)).over(Window.orderBy("k")).alias("s"))
    assert sorted(got.select("id", "s").collect()) == sorted(want.collect())


def test_an_empty_table_stays_empty(spark):
    df = spark.createDataFrame([], "id long, v int")
    assert row_numbers(df, [("id", True)], "rn").collect() == []
    assert running(df, [("id", True)], {"s": F.col("v")}, frame="range").collect() == []


def test_running_sum_is_null_until_a_value_is_seen(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 5), (4, None)], "o int, v int")
    got = dict(running(df, [("o", True)], {"s": F.col("v")}).select("o", "s").collect())
    assert got == {1: None, 2: None, 3: 5, 4: 5}


@pytest.mark.parametrize("partitions", [None, 30])
def test_ranks_match_window_with_partitions(numbers, partitions):
    got = value_ranks(numbers, "k", ascending=False, partition_by=["g"], partitions=partitions)
    w = Window.partitionBy("g").orderBy(F.col("k").desc())
    want = numbers.where(F.col("k").isNotNull()).select("id", F.rank().over(w).alias("rank"),
                                                        F.dense_rank().over(w).alias("dense_rank"))
    got_rows = sorted(r for r in got.select("id", "rank", "dense_rank").collect() if r["rank"] is not None)
    assert got_rows == sorted(want.collect())


def test_rank_example_with_ties(spark):
    # The worked example: 160, 170, 170, 180 ranked highest first.
    df = spark.createDataFrame([(1, 160), (2, 170), (3, 170), (4, 180)], "id int, h int")
    t = {r["h"]: (r["rank"], r["dense_rank"]) for r in rank_table(df, "h").collect()}
    assert t == {180: (1, 1), 170: (2, 2), 160: (4, 3)}


def test_a_hot_leading_key_is_split_across_buckets(spark):
    # A third of the rows share k = 0; the id tiebreaker lets boundaries cut through them.
    rows = [(i, 0 if i % 3 == 0 else i % 997) for i in range(30_000)]
    df = spark.createDataFrame(rows, "id long, k int")
    b = bucketed(df, [("k", True), ("id", True)], partitions=30)
    sizes = [r["n"] for r in b.groupBy("_bucket").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) >= 20
    assert max(sizes) <= 3 * (30_000 / len(sizes))
    hot = b.where("k = 0").select("_bucket").distinct().count()
    assert hot >= 5
    got = row_numbers(df, [("k", True), ("id", True)], "rn", partitions=30)
    want = df.select("id", F.row_number().over(Window.orderBy("k", "id")).alias("rn"))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.collect())


@pytest.mark.parametrize("partitions", [None, 12])
def test_previous_row_matches_lag(spark, partitions):
    # One group holds a third of the rows.
    rows = [(i, 0 if i % 3 == 0 else i % 50, i * 7 % 101) for i in range(6_000)]
    df = spark.createDataFrame(rows, "id long, g int, v int")
    got = with_previous(df, ["g"], [("v", True), ("id", True)], ["v", "id"], partitions=partitions)
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("id", F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"))
    assert sorted(got.select("id", "prev_v", "prev_id").collect()) == sorted(want.collect())


@pytest.mark.parametrize("rows,partitions", [(1, 20), (7, 20), (500, 40), (5000, 40), (7, 1)])
def test_sliding_frame_matches_window_over_short_partitions(numbers, rows, partitions):
    order = [("k", False), ("id", True)]
    got = sliding(numbers, order, {"s": F.sum("v"), "n": F.count(F.lit(1))}, rows, partitions)
    w = Window.orderBy(F.col("k").desc_nulls_last(), "id").rowsBetween(1 - rows, 0)
    want = numbers.select("*", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_a_frame_of_no_rows_is_refused(numbers):
    with pytest.raises(ValueError):
        sliding(numbers, [("id", True)], {"s": F.sum("v")}, 0)
    assert sliding(numbers.where("false"), [("id", True)], {"s": F.sum("v")}, 3).count() == 0


@pytest.mark.parametrize("offset,size", [(0, 5), (1490, 20), (2995, 20), (4000, 5), (0, 3000)])
def test_sections_are_cut_from_the_whole_order(numbers, offset, size):
    ids = [r.id for r in numbers.orderBy(F.col("k").asc_nulls_last(), "id").collect()]
    got = section(numbers, [("k", True), ("id", True)], offset, size, partitions=25).orderBy("position").collect()
    assert [(r.position, r.id) for r in got] == list(enumerate(ids, 1))[offset : offset + size]


def test_a_section_reads_only_the_partitions_that_hold_it(numbers):
    rows = section(numbers, [("k", True), ("id", True)], 1500, 3, partitions=25)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == 3 and "_bucket" in plan.split("Filter")[-1]


def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    values = {"a": [rng.randint(0, 30) for _ in range(1001)], "b": [7], "c": [1, 2], "d": [3] * 50 + [4]}
    rows = [(g, v, vs.count(v)) for g, vs in values.items() for v in set(vs)]
    got = quantiles(spark.createDataFrame(rows, "g string, v int, n long"), "g", "v", "n", partitions=9)
    for r in got.collect():
        ranked = sorted(values[r.g])
        assert r["rows"] == len(ranked)
        for k in (1, 2, 3):
            low, rest = divmod(k * (len(ranked) - 1), 4)
            high = ranked[min(low + 1, len(ranked) - 1)]
            assert r[f"q{k}"] == pytest.approx(ranked[low] + (high - ranked[low]) * rest / 4)
    assert got.count() == 4
