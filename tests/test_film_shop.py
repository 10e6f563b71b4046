"""The day book is corrected batch by batch, and only where a batch touches it."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

from helpers import ts, write_tables
from oracle import duck, rows_of, sql_rows
from quire.plans.film_shop import (
    RENTAL_DAY_BOOK_SQL, correct_day_book, film_stock_by_day, late_return_risk, read_day_book, rental_day_book,
)
from quire.plans.rentals import RENTAL_CURRENT_STATE_SQL
from quire.sources.tables import Tables, column_names


def rental(rental_id, rented, changed, store=1, returned=None, amount=None):
    row = {"rental_id": rental_id, "inventory_id": 1, "film_id": 1, "store_id": store, "staff_id": 1,
           "rental_date": ts(rented), "return_date": returned and ts(returned), "amount": amount and Decimal(amount), "changed_at": ts(changed)}
    return tuple(row.get(c) for c in column_names("rentals"))


def files(folder, month):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/*/month={month}/*.parquet")}


def test_corrections_repeats_and_moves(spark, tmp_path):
    batches = [
        [rental(1, "2024-05-01", "2024-05-01"), rental(2, "2024-06-02", "2024-06-02"), rental(3, "2024-07-03", "2024-07-03")],
        [rental(1, "2024-05-01", "2024-05-09", returned="2024-05-09", amount=4), rental(4, "2024-05-01", "2024-05-08", store=2)],
        [rental(2, "2024-05-07", "2024-06-10")],  # entered under the wrong month, which is left empty
        [rental(4, "2024-05-02", "2024-05-09", store=1)],  # the wrong day and store
        [rental(1, "2024-05-01", "2024-05-02", returned="2024-05-02", amount=9)],  # older than what is stored
    ]
    tables = [Tables(spark, write_tables(spark, f"{tmp_path}/t{i}", {"rentals": b})).rentals for i, b in enumerate(batches)]
    folder = f"{tmp_path}/book"
    correct_day_book(tables[0], folder)
    july = files(folder, "2024-07")
    for i in (1, 1, 2, 3, 4):
        correct_day_book(tables[i], folder)
    assert july and files(folder, "2024-07") == july  # no later change touches this month
    correct_day_book(tables[0], folder)
    everything = write_tables(spark, f"{tmp_path}/all", {"rentals": sum(batches, [])})
    assert rows_of(read_day_book(spark, folder)) == sql_rows(everything, RENTAL_DAY_BOOK_SQL)
    assert sorted((r.day.isoformat(), r.store_id, r.rentals, r.returned) for r in read_day_book(spark, folder).collect()) == [
        ("2024-05-01", 1, 1, 1), ("2024-05-02", 1, 1, 0), ("2024-05-07", 1, 1, 0), ("2024-07-03", 1, 1, 0)]


def test_stock_of_a_film_returned_before_it_was_rented(spark, tmp_path):
    rows = [rental(1, "2024-05-02", "2024-05-03", returned="2024-05-01"), rental(2, "2024-05-01", "2024-05-04", returned="2024-05-04"),
            rental(3, "2024-05-04", "2024-05-04", store=2)]
    got = film_stock_by_day(spark, write_tables(spark, f"{tmp_path}/t", {"rentals": rows})).collect()
    assert [tuple(r)[2:] for r in sorted(got) if r.store_id == 1] == [(1, 1, 1), (1, 0, 1), (0, 0, 1), (0, 1, 0)]
    assert [r.still_out for r in sorted(got) if r.store_id == 2] == [0, 0, 0, 1]
    assert film_stock_by_day(spark, write_tables(spark, f"{tmp_path}/u", {})).count() == 0


def test_day_book_without_rentals(spark, tmp_path):
    assert rental_day_book(spark, write_tables(spark, f"{tmp_path}/t", {})).count() == 0


def test_late_return_risk_beats_a_constant(spark, sf001, tmp_path):
    risks = late_return_risk(spark, sf001, out_dir=str(tmp_path)).collect()
    new = duck(sf001).execute(f"SELECT rental_id FROM ({RENTAL_CURRENT_STATE_SQL}) JOIN films USING (film_id) "
                              "WHERE rental_date >= TIMESTAMP '2024-01-01'").fetchall()
    assert sorted((r.rental_id,) for r in risks) == sorted(new) and all(0 <= r.risk <= 1 for r in risks)
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.returned > 1000 and report.error < report.constant_error


def test_risk_uses_nothing_from_later(spark, tmp_path):
    film = [(1, "A", 90, 3, None, 1, "Drama"), (2, "B", 90, 3, None, 1, "Drama")]
    old = [rental(i, "2023-05-01", "2023-05-20", returned="2023-05-20") for i in range(5)]  # all late
    new = [rental(10, "2024-05-01", "2024-05-02", returned="2024-05-02"), rental(11, "2024-05-01", "2024-05-01")]
    got = []
    for i, rows in enumerate((old + new, old + new[1:] + [rental(10, "2024-05-01", "2024-05-30", returned="2024-05-30")], new)):
        folder = write_tables(spark, f"{tmp_path}/t{i}", {"films": film, "rentals": rows})
        got.append(sorted(map(tuple, late_return_risk(spark, folder).collect())))
    assert got[0] == got[1] == [(10, 1.0), (11, 1.0)]
    assert got[2] == [(10, 0.5), (11, 0.5)]  # nothing to learn from
