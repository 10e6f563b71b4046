"""Reruns, empty tables, clean data and edge dates: cases the stored tables don't have."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import ts, write_tables
from quire.functions.numbers import clean_integer, int_div
from quire.plans import customers, maintenance, rentals, rides, sales
from quire.streaming import rides as stream_rides


def test_empty_tables(spark, tmp_path):
    folder = write_tables(spark, f"{tmp_path}/none", {})
    for job in (maintenance.validate_bookshop_rows, sales.clean_sale_items, rides.ingest_ride_events,
                stream_rides.stream_ride_ingest, rentals.rental_current_state):
        assert job(spark, folder).count() == 0, job.__name__
    assert [tuple(r) for r in sales.revenue_grouping_sets(spark, folder).collect()] == [("total", None, None, None)]
    assert [tuple(r) for r in sales.revenue_cube(spark, folder).collect()] == [(7, None, None, None, 0, None)]


def test_archive_keeps_copies_and_runs_twice(spark, tmp_path):
    rows = {"book_sales": [(1, 5, None, None, None), (2, 5, ts("2024-01-01"), None, None)],
            "sale_items": [(1, 1, 7, 2, None)] * 2 + [(2, 2, 7, 1, None)] * 2}
    folder, out = write_tables(spark, f"{tmp_path}/t", rows), f"{tmp_path}/out"
    assert [r["items"] for r in sales.archive_undated_sales(spark, folder, out_dir=out).collect()] == ["7:2"]
    assert sales.archive_undated_sales(spark, folder, out_dir=out).count() == 0
    assert spark.read.parquet(f"{out}/archive").count() == 1
    assert spark.read.parquet(f"{out}/sale_items").count() == 2


def test_rental_batches_in_either_order(spark, tmp_path):
    def change(rental, day):
        when = ts(f"2024-01-0{day}")
        return (rental, 1, 1, 1, 1, 1, ts("2024-01-01"), None, None, None, when)

    first = write_tables(spark, f"{tmp_path}/a", {"rentals": [change(1, 1), change(2, 3)]})
    second = write_tables(spark, f"{tmp_path}/b", {"rentals": [change(2, 2), change(3, 4), change(1, 5)]})
    for name, order in (("x", (first, second)), ("y", (second, first))):
        for folder in order:
            state = rentals.rental_current_state(spark, folder, table=f"{tmp_path}/{name}")
        assert sorted((r.rental_id, r.changed_at.day) for r in state.collect()) == [(1, 5), (2, 3), (3, 4)]
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == 3  # a plain read gives each rental once


def test_a_run_that_fails_leaves_the_current_rentals(spark, tmp_path, monkeypatch):
    rows = [(i, 1, 1, 1, 1, 1, ts("2024-01-01"), None, None, None, ts("2024-01-01")) for i in (1, 2_000_000)]
    folder, table = write_tables(spark, f"{tmp_path}/a", {"rentals": rows}), f"{tmp_path}/current"
    rentals.rental_current_state(spark, folder, table=table)
    monkeypatch.setattr(rentals, "upsert_latest", lambda current, changes, *keys: changes.withColumn(
        "amount", F.raise_error(F.lit("stopped on the way")).cast("decimal(5,2)")))
    with pytest.raises(PySparkException):
        rentals.rental_current_state(spark, folder, table=table)
    assert spark.read.parquet(table).count() == 2


def test_the_year_before_a_month_end(spark, tmp_path):
    person = [(i, None, "A", "B", None, None, "S", None, None, None, None, None, tier, None, ts("2020-01-01"))
              for i, tier in ((1, 3), (2, None))]
    rows = {"shop_customers": person, "sale_items": [(1, 1, 1, 1, Decimal(5)), (2, 2, 1, 1, Decimal(9))],
            "book_sales": [(1, 1, ts("2024-01-01"), None, None), (2, 2, ts("2023-03-29"), None, None)]}
    folder = write_tables(spark, f"{tmp_path}/t", rows)
    assert customers.vip_upgrade_candidates(spark, folder, as_of=dt.date(2024, 3, 31)).count() == 0
    assert customers.vip_upgrade_candidates(spark, folder, as_of=dt.date(2024, 3, 28)).count() == 1


def test_exact_integers(spark):
    texts = ["0.9999999999999999999", "0." + "9" * 40, "-1." + "0" * 35 + "1", "2.5e1", "12", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_integer(F.col("t"), -9)).collect()
    assert [r[0] for r in rows] == [0, 0, -2, 25, 12, -9]
    assert spark.range(1).select(int_div(F.lit(2**53 + 1), F.lit(1)), int_div(F.lit(-7), F.lit(2))).first()[:] == (2**53 + 1, -3)
