"""Jobs over sale lines move each line between tasks as rarely as they can, whatever odd rows the tables hold."""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import write_tables
from oracle import rows_of
from quire.plans import buyers, sales
from quire.sources.tables import Tables


@pytest.fixture()
def fixed_plan(spark):
    """The plan that is shown is the one that runs, so its counters can be read."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture()
def large_joins(spark):
    """Small tables are joined as large ones are: none is broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_rows(df) -> int:
    """Run ``df`` and add up the rows that all its shuffles write."""
    df.collect()
    todo, rows = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        written = node.metrics().get("shuffleRecordsWritten")
        if node.nodeName() == "Exchange" and written.isDefined():
            rows += written.get().value()
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return rows


def test_lines_are_shuffled_once_for_both_totals(spark, tiny, fixed_plan, large_joins):
    t = Tables(spark, tiny)
    # Besides the lines, the sales: by id, by customer, and by id again with the customer's total.
    most = t.sale_items.count() + 4 * t.book_sales.count()
    assert shuffled_rows(sales.sale_lines_with_totals(spark, tiny)) <= most


def test_line_totals_of_odd_rows(spark, scratch):
    price = Decimal("2.50")
    folder = write_tables(spark, scratch, {
        "book_sales": [(1, 7, None, None, None), (2, 7, None, None, None), (3, None, None, None, None),
                       (4, 8, None, None, None), (5, 9, None, None, None), (6, 8, None, None, None)],
        "sale_items": [
            (10, 1, 1, 2, price), (10, 1, 1, 2, price),  # loaded twice
            (11, 1, 1, None, price), (12, 2, 1, 4, price),
            (13, 3, 1, 1, price),  # its sale has no customer
            (14, 4, 1, 1, None),  # no value in the sale nor for its customer
            (15, None, 1, 1, price), (16, 99, 1, 1, price),  # no such sale
            (17, 5, 1, 0, price),  # a sale worth nothing
        ]})
    got = {r["id"]: tuple(r)[1:] for r in sales.sale_lines_with_totals(spark, folder).collect()}
    five, ten, fifteen = Decimal("5.00"), Decimal("10.00"), Decimal("15.00")
    assert got == {
        10: (1, 7, five, five, fifteen, 1.0),
        11: (1, 7, None, five, fifteen, None),
        12: (2, 7, ten, ten, fifteen, 1.0),
        14: (4, 8, None, None, None, None),
        17: (5, 9, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None),
    }
    empty = write_tables(spark, f"{scratch}/empty", {})
    assert not rows_of(sales.sale_lines_with_totals(spark, empty))


def test_lines_are_not_shuffled_to_their_books(spark, scratch, fixed_plan):
    n = 100  # sales of one line, so that no pairs are shuffled
    folder = write_tables(spark, scratch, {
        "books": [(b, None, f"Book {b}", None, None, None) for b in range(5)],
        "book_sales": [(s, 1, None, None, None) for s in range(n)],
        "sale_items": [(s, s, s % 6, 1, None) for s in range(n)]})
    assert shuffled_rows(buyers.also_bought_books(spark, folder)) <= n


@pytest.mark.parametrize("joins", ["fixed_plan", "large_joins"])
def test_books_bought_together_in_odd_rows(spark, scratch, request, joins):
    request.getfixturevalue(joins)
    folder = write_tables(spark, scratch, {
        "books": [(b, None, f"Book {b}", None, None, None) for b in (1, 2, 3)],
        "book_sales": [(s, None, None, None, None) for s in (1, 2, 3)],
        "sale_items": [
            (10, 1, 1, 1, None), (10, 1, 1, 1, None), (11, 1, 2, 1, None), (12, 1, 2, 1, None),  # loaded twice, and two lines of a book
            (13, 2, 1, 1, None), (14, 2, 3, 0, None), (15, 2, 2, None, None),
            (16, 3, 77, 1, None), (17, 3, None, 1, None), (18, 3, 1, 1, None),  # no such book, and none named
            (19, 99, 1, 1, None), (20, 99, 3, 1, None), (21, None, 1, 1, None), (22, None, 3, 1, None),  # no such sale
        ]})
    got = sorted(tuple(r) for r in buyers.also_bought_books(spark, folder).collect())
    assert got == [
        (1, 1, 2, "Book 2", 2), (1, 2, 3, "Book 3", 1),
        (2, 1, 1, "Book 1", 2), (2, 2, 3, "Book 3", 1),
        (3, 1, 1, "Book 1", 1), (3, 2, 2, "Book 2", 1),
    ]
    assert not rows_of(buyers.also_bought_books(spark, write_tables(spark, f"{scratch}/empty", {})))


def test_lines_without_a_value_are_not_shuffled_for_spend(spark, scratch, fixed_plan):
    price = Decimal("2.50")
    folder = write_tables(spark, scratch, {
        "shop_customers": [(c, None, None, None, None, None, state, *[None] * 8) for c, state in ((7, " NSW"), (8, None), (9, "nsw"))],
        "book_sales": [(1, 7, None, None, None), (2, 8, None, None, None), (3, None, None, None, None),
                       (4, 9, None, None, None), (5, 6, None, None, None), (6, 9, None, None, None)],
        "sale_items": [
            (10, 1, 1, 2, price), (10, 1, 1, 2, price), (11, 1, 1, None, price), (12, 1, 1, 3, None),  # loaded twice; no value
            (13, 2, 1, 2, price), (14, 3, 1, 1, price), (15, 4, 1, 1, None),  # a sale of nobody, and one without a value
            (16, 5, 1, 0, price), (17, 99, 1, 1, price), (18, None, 1, 1, price),  # a customer without a record; no such sale
            *[(n, 6, 1, None, price) for n in range(20, 60)]]})
    ranked = {tuple(r) for r in sales.customer_spend_rank(spark, folder).collect()}
    five = Decimal("5.00")
    assert ranked == {(7, "nsw", five, 1, 1, 1), (8, None, five, 1, 1, 1),
                      (None, None, Decimal("2.50"), 3, 2, 2), (6, None, Decimal("0.00"), 4, 3, 3)}
    # Six lines have a value and name a sale, copies included; then come the customers' sums.
    assert shuffled_rows(sales.customer_spend(Tables(spark, folder))) <= 6 + 4
