"""Rule checks on made-up rows that break the rules; the stored tables keep them all."""

from __future__ import annotations

import pytest

from helpers import ts, write_tables
from oracle import assert_same, rows_of
from quire.plans import catalogue, customers
from quire.sources.tables import column_names


def customer(i, **values):
    row = {"id": i, "givenname": "Ann", "state": "NSW", "registered": ts("2020-01-01")} | values
    return tuple(row.get(c) for c in column_names("shop_customers"))


def country(**values):
    row = {"id": "AA", "name": "A", "alpha3": "AAA", "continent": "Asia", "numeric3": "001"} | values
    return tuple(row.get(c) for c in column_names("countries"))


AUTHORS = [(i, "A", None, f"Author {i}", None, None, None, None) for i in (1, 2, 3)]
BROKEN = {
    "countries": [country(), country(id="LONG", name="x" * 500, alpha3="ABCDEFG", numeric3="12345"), country(id="BB", name=None)],
    "shop_customers": [customer(1, email=" A@x.org", phone="09 1"), customer(2, email="a@X.org ", phone="0 91"),
                       customer(3, email="b@x.org", phone="5"), customer(4)],
    "authors": AUTHORS, "books": [(1, 1, "T", 1900, None, None), (2, 1, "U", 1900, None, None)],
}


@pytest.mark.parametrize("fn,sql,rows", [
    (customers.country_rule_check, customers.COUNTRY_RULE_CHECK_SQL, None),
    (customers.customer_email_conflicts, customers.CUSTOMER_EMAIL_CONFLICTS_SQL, 1),
    (customers.customer_phone_duplicates, customers.CUSTOMER_PHONE_DUPLICATES_SQL, 1),
    (catalogue.authors_not_in_book_list, catalogue.AUTHORS_NOT_IN_BOOK_LIST_SQL, 2),
    (catalogue.authors_without_books, catalogue.AUTHORS_WITHOUT_BOOKS_SQL, 2),
])
def test_broken_rules_are_reported(spark, tmp_path, fn, sql, rows):
    folder = write_tables(spark, f"{tmp_path}/t", BROKEN)
    found = rows_of(fn(spark, folder))
    assert found and (rows is None or sum(found.values()) == rows)
    assert_same(fn(spark, folder), folder, sql)


def test_rules_of_countries_by_name(spark, tmp_path):
    found = {tuple(r) for r in customers.country_rule_check(spark, write_tables(spark, f"{tmp_path}/t", BROKEN)).collect()}
    assert ("BB", "name", "missing") in found and {r[0] for r in found if r[2] == "too_long"} == {"LONG"}


def test_one_null_in_the_list_empties_not_in(spark, tmp_path):
    books = BROKEN["books"] + [(3, None, "V", 1900, None, None)]
    folder = write_tables(spark, f"{tmp_path}/t", {"authors": AUTHORS, "books": books})
    assert catalogue.authors_not_in_book_list(spark, folder).count() == 0
    assert catalogue.authors_without_books(spark, folder).count() == 2
