"""Parcels, recalls and accounts: stops on ambiguous ids, files skipped, customers set aside."""

from __future__ import annotations

import glob
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from helpers import d, ts, write_tables
from quire.operators.lookups import look_up
from quire.plans import service
from quire.sources.tables import Tables, column_names


def customer(**values):
    row = {"givenname": "Ann", "state": "NSW", "registered": ts("2020-01-01")} | values
    return tuple(row.get(c) for c in column_names("shop_customers"))


def test_a_parcel_is_never_sent_to_a_guessed_address(spark, tmp_path):
    rows = {"book_sales": [(1, 5, None, None, None), (2, 6, None, None, None), (3, 7, None, ts("2024-01-01").date(), None)],
            "sale_items": [(1, 1, 9, 2, None), (1, 1, 9, 2, None), (2, 1, 8, 0, None), (3, 2, 8, None, None), (4, 3, 9, 1, None)],
            "books": [(9, None, "A", None, None, None)], "shop_customers": [customer(id=5), customer(id=7), customer(id=7)]}
    listed = service.packing_list(spark, write_tables(spark, f"{tmp_path}/t", rows), f"{tmp_path}/out").collect()
    assert [(r.id, r.title, r.givenname) for r in listed] == [(1, "A", "Ann")]  # nobody asked for customer 7
    aside = spark.read.parquet(f"{tmp_path}/out/lines").where("part = 'set_aside'").collect()
    assert sorted(r.id for r in aside) == [2, 3]
    rows["shop_customers"].append(customer(id=5, givenname="Bo"))
    with pytest.raises(PySparkException, match="customer id 5 names more than one row"):
        service.packing_list(spark, write_tables(spark, f"{tmp_path}/u", rows)).count()


def test_look_up_keeps_rows_without_a_match(spark):
    asked = spark.createDataFrame([(1, 1), (2, None), (3, 4)], "id long, k long")
    table = spark.createDataFrame([(1, "x"), (2, None)], "k long, v string")
    assert sorted(map(tuple, look_up(asked, "k", table, "k", {"found": "v"}, "k").collect())) == [
        (1, 1, "x"), (2, None, None), (3, 4, None)]


@pytest.mark.parametrize("column", ["saleid", "bookid"])
def test_either_key_skips_most_files(spark, sf001, tmp_path, column):
    service.store_lines_for_lookups(spark, sf001, f"{tmp_path}/lines", partitions=64)
    ranges = []
    for path in glob.glob(f"{tmp_path}/lines/*.parquet"):
        meta = pq.read_metadata(path)
        at = meta.schema.names.index(column)
        ranges += [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
    values = [r[0] for r in Tables(spark, sf001).sale_items.select(column).distinct().limit(200).collect()]
    read = sum(s.min <= v <= s.max for s in ranges for v in values) / len(values)
    assert len(ranges) > 50 and read < 0.3 * len(ranges)
    stored = spark.read.parquet(f"{tmp_path}/lines")
    assert stored.exceptAll(Tables(spark, sf001).sale_items).count() == 0
    assert stored.count() == Tables(spark, sf001).sale_items.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_accounts_and_refusals_add_up(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    people = {r.id: r for r in Tables(spark, data).shop_customers.collect()}
    accounts = service.open_user_accounts(spark, data, out_dir=str(tmp_path)).collect()
    refused = {r.id: r.missing for r in spark.read.parquet(f"{tmp_path}/refused").collect()}
    assert sorted(r.id for r in accounts) == list(range(1, len(people) - len(refused) + 1)) and refused
    for r in accounts:
        p = people[r.customerid]
        assert (r.first_name, r.last_name, r.phone, r.created_at) == (p.givenname, p.familyname, p.phone, ts("2025-01-01"))
        assert None not in (r.first_name, r.last_name, r.phone)
    assert refused == {i: w for i, p in people.items() if (w := [c for c in service.NEEDED if p[c] is None])}
    report = {r.rule: r["rows"] for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    assert report == {c: sum(c in m for m in refused.values()) for c in service.NEEDED} | {"customers": len(people)}


def linked(people):
    """Groups by plain search from account to account."""
    holders, keys = defaultdict(list), {}
    for p in people:
        own = [("name", p.givenname, p.familyname)] if None not in (p.givenname, p.familyname) else []
        own += [(k, v) for k, v in (("email", (p.email or "").strip().lower()), ("phone", (p.phone or "").strip())) if v]
        keys[p.id] = own
        for k in own:
            holders[k].append(p.id)
    group = {}
    for start in sorted(keys):
        found, todo = set(), [] if start in group else [start]
        while todo:
            if (i := todo.pop()) not in found:
                found.add(i)
                todo += [j for k in keys[i] for j in holders[k]]
        group |= dict.fromkeys(found, (start, len(found)))
    return {(i, *g) for i, g in group.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_linked_accounts_match_a_plain_search(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {tuple(r) for r in service.linked_customer_accounts(spark, data).collect()}
    assert got == linked(Tables(spark, data).shop_customers.collect())
    assert max(n for _, _, n in got) > 2


def test_links_by_way_of_others(spark, tmp_path):
    people = [customer(id=4, email=" A@x.org"), customer(id=2, email="a@x.org", phone="1 "), customer(id=3, phone="1"),
              customer(id=1, phone=" "), customer(id=5, phone=""), customer(id=6, familyname="Lee"), customer(id=7, familyname="Lee")]
    folder = write_tables(spark, f"{tmp_path}/t", {"shop_customers": people})
    assert {tuple(r) for r in service.linked_customer_accounts(spark, folder).collect()} == {
        (4, 2, 3), (2, 2, 3), (3, 2, 3), (1, 1, 1), (5, 5, 1), (6, 6, 2), (7, 6, 2)}


def test_only_months_with_unshipped_sales_are_written_again(spark, tmp_path):
    def files():
        return {month: sorted(glob.glob(f"{tmp_path}/sales/month={month}/*.parquet")) for month in ("2024-10", "2024-11", "2024-12")}

    rows = [(1, 1, ts("2024-10-05"), None, None), (2, 1, ts("2024-11-30 23:59:59"), d("2024-12-02"), None),
            (3, 2, ts("2024-12-01"), None, Decimal(5)), (4, 2, ts("2024-12-09"), d("2024-12-10"), None), (5, 3, None, None, None)]
    tables = write_tables(spark, f"{tmp_path}/t", {"book_sales": rows})
    service.ship_backlog(spark, tables, months=(), folder=f"{tmp_path}/sales")
    before = files()
    for written in (["2024-12"], []):
        service.mark_shipped(spark, f"{tmp_path}/sales", ("2024-11", "2024-12", "2030-01"), d("2025-01-02"))
        after = files()
        assert [m for m in before if after[m] != before[m]] == written
        before = after
    sales = spark.read.parquet(f"{tmp_path}/sales").collect()
    assert {r.id: r.shipped for r in sales} == {
        1: None, 2: d("2024-12-02"), 3: d("2025-01-02"), 4: d("2024-12-10"), 5: None} and len(sales) == 5
    assert service.ship_backlog(spark, write_tables(spark, f"{tmp_path}/u", {})).count() == 0
