"""Jobs over sale lines use more tasks for larger tables, and return the same rows."""

from __future__ import annotations

import re

import pytest

from oracle import assert_same
from quire import session
from quire.plans import buyers, catalogue, customers, maintenance, reporting, sales
from quire.sources.tables import Tables


def tasks(df) -> int:
    """The largest number of tasks that the plan of ``df`` names for dealing rows."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return max([int(n) for n in re.findall(r"RepartitionByExpression \[.*?\], (\d+)", plan)], default=0)


@pytest.mark.parametrize("job, sql", [
    (catalogue.repeat_buyers_per_book, catalogue.REPEAT_BUYERS_PER_BOOK_SQL),
    (reporting.genre_revenue_by_month, reporting.GENRE_REVENUE_BY_MONTH_SQL),
    (lambda spark, folder: reporting.fact_lines(Tables(spark, folder)).where("reason IS NULL").drop("reason"),
     reporting.SALES_FACT_TABLE_SQL),
    (buyers.also_bought_books, buyers.ALSO_BOUGHT_BOOKS_SQL),
    (lambda spark, folder: sales.approx_distinct_buyers_per_book(spark, folder).select("bookid", "lines"),
     "SELECT bookid, count(DISTINCT i.id) FROM sale_items i JOIN book_sales s ON s.id = i.saleid GROUP BY 1"),
    (lambda spark, folder: maintenance.bookshop_rules(Tables(spark, folder))["sale_items"][0], "SELECT DISTINCT * FROM sale_items"),
    (sales.revenue_cube, sales.REVENUE_CUBE_SQL),
    (sales.revenue_grouping_sets, sales.REVENUE_GROUPING_SETS_SQL),
    (customers.vip_upgrade_candidates, customers.VIP_UPGRADE_CANDIDATES_SQL),
], ids=["repeat_buyers", "genre_revenue", "fact_lines", "also_bought", "approx_buyers", "rules", "cube", "grouping_sets", "vip"])
def test_tasks_follow_the_number_of_lines(spark, tiny, monkeypatch, job, sql):
    lines = Tables(spark, tiny).sale_items.count()
    monkeypatch.setattr(session, "TASK_ROWS", lines // 12)
    df = job(spark, tiny)
    assert tasks(df) >= 12
    assert_same(df, tiny, sql)


@pytest.mark.parametrize("job, sql", [
    (sales.revenue_cube, sales.REVENUE_CUBE_SQL),
    (sales.revenue_grouping_sets, sales.REVENUE_GROUPING_SETS_SQL),
    (customers.vip_upgrade_candidates, customers.VIP_UPGRADE_CANDIDATES_SQL),
], ids=["cube", "grouping_sets", "vip"])
def test_tasks_follow_the_number_of_sales_per_customer(spark, tiny, monkeypatch, job, sql):
    monkeypatch.setattr(session, "TASK_ROWS", Tables(spark, tiny).book_sales.count() // 12)
    df = job(spark, tiny)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    dealt = re.findall(r"RepartitionByExpression \[customerid#\d+L?\], (\d+)", plan)
    assert dealt and min(int(n) for n in dealt) >= 12
    assert_same(df, tiny, sql)
