"""Buyers, reporting tables and waiting-ride alerts on hand-made rows and in repeated runs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import ts, write_tables
from oracle import rows_of, sql_rows
from quire.plans import buyers, dispatch, reporting
from quire.sources.tables import Tables, column_names, read_table
from quire.streaming import waiting
from quire.streaming.sources import run_to_end, table_stream


def customers(spark, path: str, **people: dict) -> str:
    """Tables with these made-up customers; columns not given are NULL."""
    columns = column_names("shop_customers")
    rows = [tuple(p.get(c) for c in columns) for p in people.values()]
    return write_tables(spark, path, {"shop_customers": rows})


BASE = {"givenname": "Ann", "familyname": "Lee", "state": "NSW", "registered": ts("2020-01-01")}


def test_recommendations_beat_chance(spark, sf001, tmp_path):
    when = dt.datetime(2024, 7, 1)
    listed = buyers.recommend_books(spark, sf001, as_of=when, out_dir=str(tmp_path)).collect()
    owned = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/owned").collect()}
    assert {r.customerid for r in listed} == {c for c, _ in owned}
    assert not owned & {(r.customerid, r.bookid) for r in listed}
    lists: dict[int, list] = {}
    for r in sorted(listed, key=lambda r: (r.customerid, r["rank"])):
        lists.setdefault(r.customerid, []).append(r)
    for rows in lists.values():
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert len({r.bookid for r in rows}) == 10
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.listed == len(listed) and report.hits >= 2 * report.hits_by_chance > 0, report


def test_recommendations_score_every_companion(spark, sf001, monkeypatch):
    monkeypatch.setattr(buyers, "BLOCK_ROWS", 3000)
    t = Tables(spark, sf001)
    books = t.books.select(F.col("id").alias("bookid"))
    past = buyers.purchases(t)
    owned = past.select("customerid", "bookid").distinct()
    near = buyers.companions(past)
    listed = buyers._listed_books(near, owned, books, 7)
    plan = listed._jdf.queryExecution().executedPlan().toString()
    assert "explode(customers" in plan and "Exchange" not in plan.split("explode(customers")[0]  # only lists are shuffled

    pulls, shelves = defaultdict(list), defaultdict(set)
    for r in near.collect():
        pulls[r.bookid].append((r.other_bookid, r.pull))
    for r in owned.collect():
        shelves[r.customerid].add(r.bookid)
    buyers_of = Counter(b for shelf in shelves.values() for b in shelf)
    popular = {r.bookid: buyers_of[r.bookid] / len(shelves) for r in books.collect()}
    got = defaultdict(list)
    for r in sorted(listed.collect(), key=lambda r: (r.customerid, r["rank"])):
        got[r.customerid].append(r)
    assert pulls and got.keys() == shelves.keys()
    for customer, shelf in shelves.items():
        score = {b: p for b, p in popular.items() if b not in shelf}
        for other, pull in (x for b in shelf for x in pulls[b] if x[0] not in shelf):
            score[other] += pull
        assert [r.score for r in got[customer]] == pytest.approx(sorted(score.values(), reverse=True)[:7])
        assert all(r.score == pytest.approx(score[r.bookid]) for r in got[customer])


def test_mailing_list_and_shared_values(spark, tmp_path):
    folder = customers(spark, f"{tmp_path}/t", a=BASE | {"id": 1, "email": " A@x.org"},
                       b=BASE | {"id": 2, "email": "a@X.org ", "registered": ts("2021-01-01")},
                       c=BASE | {"id": 3, "email": "c@x.org", "spam": True}, d=BASE | {"id": 4, "email": "  "},
                       e=BASE | {"id": 5, "email": "e@x.org", "state": " vic"})
    assert [r[:2] for r in buyers.customer_mailing_list(spark, folder).collect()] == [("a@x.org", 2)]
    assert buyers.customer_mailing_list(spark, folder, ["VIC", None]).count() == 0
    assert buyers.customer_mailing_list(spark, folder, []).count() == 2
    assert [tuple(r) for r in buyers.shared_contact_values(spark, folder).collect()] == [("phone", None, 5, False)]


def test_merging_twice_changes_only_the_count(spark, tmp_path):
    folder = customers(spark, f"{tmp_path}/t", a=BASE | {"id": 1, "town": "Ayr", "street": "1 Low St"},
                       b=BASE | {"id": 2, "email": "b@x.org", "registered": ts("2021-01-01")},
                       c=BASE | {"id": 3, "familyname": None}, d=BASE | {"id": 4, "familyname": None})
    merged = {r.id: r for r in buyers.merge_duplicate_customers(spark, folder, f"{tmp_path}/o").collect()}
    assert sorted(merged) == [1, 3, 4]
    assert (merged[1].merged, merged[1].email, merged[1].town, merged[1].street) == (2, "b@x.org", "Ayr", "1 Low St")
    again = customers(spark, f"{tmp_path}/u", **{f"p{i}": r.asDict() for i, r in merged.items()})
    second = buyers.merge_duplicate_customers(spark, again, f"{tmp_path}/p")
    assert rows_of(second.drop("merged")) == rows_of(spark.createDataFrame(list(merged.values()), second.schema).drop("merged"))


def test_fact_table_rerun_and_left_out_lines(spark, tmp_path):
    rows = {"shop_customers": [tuple((BASE | {"id": 1}).get(c) for c in column_names("shop_customers"))],
            "book_sales": [(1, 1, ts("2024-01-01"), None, None), (2, 1, None, None, None), (3, 9, ts("2024-01-01"), None, None),
                           (4, 1, ts("2024-02-01"), None, None)],
            "books": [(6, None, "A", 1900, Decimal(3), None)],
            "sale_items": [(i, sale, 7, 1, Decimal(5)) for i, sale in ((1, 1), (2, 2), (3, 3), (4, 8))] + [
                (5, 1, 6, 2, None), (6, 4, 6, 1, None)]}
    folder, table = write_tables(spark, f"{tmp_path}/t", rows), f"{tmp_path}/fact"
    for _ in range(2):
        got = reporting.sales_fact_table(spark, folder, table)
        assert sorted((r.id, r.month, r.value) for r in got.collect()) == [(5, "2024-01", 6), (6, "2024-02", 3)]
        assert spark.read.parquet(table).count() == 2  # a plain read gives each row once
    left = spark.read.parquet(f"{table}.left_out").select("id", "reason").collect()
    assert sorted(map(tuple, left)) == [(1, "unknown book"), (2, "undated sale"), (3, "unknown customer"), (4, "unknown sale")]
    rows["sale_items"].pop()
    reporting.sales_fact_table(spark, write_tables(spark, f"{tmp_path}/u", rows), table)
    assert [r.id for r in spark.read.parquet(table).collect()] == [5]  # February has no lines any more


def test_journal_without_days(spark, sf001):
    assert dispatch.ride_event_journal(spark, sf001, dt.date(2024, 5, 2), dt.date(2024, 5, 1)).count() == 0


def test_alerts_over_several_batches(spark, sf001, tmp_path):
    source, sink = f"{tmp_path}/in", f"{tmp_path}/sink"
    events = read_table(spark, sf001, "ride_events")
    for part in events.randomSplit([1.0] * 3, seed=3):
        part.coalesce(1).write.mode("append").parquet(source)
        stream = table_stream(spark, source, "ride_events", files="*.parquet", max_files_per_trigger=1)
        run_to_end(waiting.start_waiting_alerts(stream, sink, f"{tmp_path}/checkpoint", compact_every=2))
    got = rows_of(waiting.read_waiting_alerts(spark, sink))
    assert got == sql_rows(sf001, waiting.STREAM_WAITING_RIDE_ALERTS_SQL) and got
