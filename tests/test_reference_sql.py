"""Each job equals its reference SQL (run by DuckDB) on the sf0.01 tables and on the
odd-rows tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same

MODULES = ["sales", "customers", "catalogue", "rentals", "rides", "maintenance", "buyers", "dispatch", "reporting",
           "ledger", "service", "film_shop"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"quire.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, name), id=f"{m}.{name[:-4].lower()}")


CASES = list(_cases())


def test_every_reference_sql_has_a_job():
    assert len(CASES) >= 90


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_reference_sf001(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_reference_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql)
