"""Approximate figures stay inside their stated error, checked against exact brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.plans import sales
from quire.sources.tables import read_table


def test_percentiles_within_rank_error(spark, sf001):
    got = {r["p"]: r["value"] for r in sales.approx_sale_total_percentiles(spark, sf001).collect()}
    totals = sorted(r["total"] for r in read_table(spark, sf001, "book_sales").where(F.col("total").isNotNull()).collect())
    n = len(totals)
    assert set(got) == set(sales.PERCENTILES)
    for p, value in got.items():
        lo = sum(1 for t in totals if t < value)
        hi = sum(1 for t in totals if t <= value)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (p, value)


def test_percentiles_of_nothing_are_null(spark, tmp_path):
    from helpers import write_tables

    folder = write_tables(spark, str(tmp_path), {})
    rows = sales.approx_sale_total_percentiles(spark, folder).collect()
    assert len(rows) == len(sales.PERCENTILES) and all(r["value"] is None for r in rows)


def test_distinct_buyers_error_bound(spark, sf001):
    got = {r["bookid"]: (r["buyers"], r["lines"]) for r in sales.approx_distinct_buyers_per_book(spark, sf001).collect()}
    lines = sales.distinct_lines(read_table(spark, sf001, "sale_items")).join(
        read_table(spark, sf001, "book_sales").select(F.col("id").alias("saleid"), "customerid"), "saleid")
    exact = {r["bookid"]: (r["b"], r["n"]) for r in
             lines.groupBy("bookid").agg(F.count_distinct("customerid").alias("b"), F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    within = 0
    for book, (b, n) in exact.items():
        est, ln = got[book]
        assert ln == n
        if b < 100:
            assert est == b
        within += abs(est - b) <= 0.05 * b
    assert within >= 0.95 * len(exact)


def test_wait_percentiles_within_rank_error(spark, sf001):
    from quire.plans import rides

    waits = {}
    for r in rides.ride_wait_times(spark, sf001).where(F.col("wait_minutes").isNotNull()).collect():
        waits.setdefault(r["requested_at"].date(), []).append(r["wait_minutes"])
    got = rides.ride_wait_percentiles(spark, sf001).collect()
    assert {r["day"] for r in got} == set(waits)
    for row in got:
        values = sorted(waits[row["day"]])
        n = len(values)
        assert row["rides"] == n
        for p in rides.WAIT_PERCENTILES:
            v = row[f"p{int(p * 100)}_minutes"]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (row["day"], p, v)
