"""Quartiles of few sales, deep pages, and a stored page that needs nothing but its own volume."""

from __future__ import annotations

import shutil
from decimal import Decimal

from helpers import ts, write_tables
from oracle import duck
from quire.plans import catalogue, ledger
from quire.sources.tables import Tables


def test_a_page_opens_without_the_volumes_before_it(spark, sf001, tmp_path):
    ledger.write_ledger(Tables(spark, sf001).book_sales, f"{tmp_path}/all", 20, pages_per_volume=50)
    numbered = f"({ledger.PAGE_SALES_LEDGER_SQL})"
    last, = duck(sf001).execute(f"SELECT max(page) FROM {numbered}").fetchone()
    volume = (last - 1) // 50
    assert volume > 3
    shutil.copytree(f"{tmp_path}/all/volume={volume}", f"{tmp_path}/one/volume={volume}")
    got = ledger.ledger_page(spark, f"{tmp_path}/one", last, pages_per_volume=50).select("position", "id").collect()
    assert list(map(tuple, got)) == duck(sf001).execute(
        f"SELECT position, id FROM {numbered} WHERE page = {last} ORDER BY position").fetchall()


def test_quartiles_of_few_sales(spark, tmp_path):
    sales = [(i, 1, ts("2024-05-01"), None, Decimal(10 * i)) for i in range(1, 5)] + [(9, 1, None, None, Decimal(50)),
                                                                                    (10, 1, ts("2023-05-01"), None, None)]
    rows = ledger.sale_total_quartiles(spark, write_tables(spark, f"{tmp_path}/t", {"book_sales": sales})).collect()
    assert sorted(map(tuple, rows)) == [("2024", 4, 17.5, 25.0, 32.5), ("all", 5, 20.0, 30.0, 40.0)]
    nothing = ledger.sale_total_quartiles(spark, write_tables(spark, f"{tmp_path}/u", {})).collect()
    assert list(map(tuple, nothing)) == [("all", 0, None, None, None)]


def test_a_deep_catalogue_page_equals_the_plain_one(spark, sf001, monkeypatch):
    want = catalogue.book_catalogue_page(spark, sf001, 500, 20).collect()
    monkeypatch.setattr(catalogue, "DEEP_PAGE", 100)
    got = catalogue.book_catalogue_page(spark, sf001, 500, 20)
    assert sorted(got.collect()) == sorted(want) and len(want) == 20
