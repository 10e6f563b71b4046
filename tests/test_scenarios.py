"""Small hand-made scenarios with results worked out by hand.

All names, ids, phones and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import d, ts, write_tables
from quire.operators.hierarchy import hierarchy_paths, reaching_root
from quire.plans import catalogue, customers, rentals, rides, sales
from quire.sources.tables import SCHEMAS


def _rider(i, role, first="Tom", national=None):
    return (i, role, first, f"Family{i}", national)


def _event(ride, passenger, driver, name, at):
    return (ride, passenger, driver, name, ts(at))


RIDE_SCENARIO = [
    # ride 1: requested, accepted, boarded, finished
    _event(1, 1, None, "ride_requested", "2024-02-01 08:00:00"),
    _event(1, 1, 1, "ride_accepted", "2024-02-01 08:01:00"),
    _event(1, 1, 1, "ride_boarded", "2024-02-01 08:05:00"),
    _event(1, 1, 1, "ride_finished", "2024-02-01 08:30:00"),
    # ride 2: requested, not accepted
    _event(2, 1, None, "ride_requested", "2024-02-02 09:00:00"),
    _event(2, 1, None, "ride_not_accepted", "2024-02-02 09:05:00"),
    # ride 3: requested, cancelled before a driver
    _event(3, 1, None, "ride_requested", "2024-02-03 10:00:00"),
    _event(3, 1, None, " Ride Cancelled", "2024-02-03 10:02:00"),
    # ride 4: requested, accepted, cancelled (arrives out of order, and twice)
    _event(4, 1, 1, "ride_cancelled", "2024-02-04 11:09:00"),
    _event(4, 1, None, "ride_requested", "2024-02-04 11:00:00"),
    _event(4, 1, 1, "RIDE_ACCEPTED", "2024-02-04 11:01:00"),
    _event(4, 1, 1, "ride_cancelled", "2024-02-04 11:09:00"),
]
RIDERS = [_rider(1, "passenger", "Tara"), _rider(2, "passenger", "Tim"), _rider(3, "driver"), _rider(1_000, "x")]


@pytest.fixture()
def ride_dir(spark, tmp_path):
    return write_tables(spark, str(tmp_path), {"riders": RIDERS, "ride_events": RIDE_SCENARIO})


def test_ride_outcomes(spark, ride_dir):
    got = {r["ride_id"]: r["outcome"] for r in rides.ride_outcomes(spark, ride_dir).collect()}
    assert got == {1: "completed", 2: "not accepted", 3: "cancelled after request", 4: "cancelled after accept"}


def test_ride_outcome_driver_and_request_time(spark, ride_dir):
    r4 = [r for r in rides.ride_outcomes(spark, ride_dir).collect() if r["ride_id"] == 4][0]
    assert r4["driver_id"] == 1 and r4["requested_at"] == ts("2024-02-04 11:00:00")


def test_single_driver_passengers(spark, tmp_path):
    riders = [_rider(1, "passenger", "Tara"), _rider(2, "passenger", "Tim"), _rider(7, "driver")]
    events = [_event(1, 1, 7, "ride_accepted", "2024-03-01 08:00:00"),
              _event(2, 1, 7, "ride_accepted", "2024-03-02 08:00:00")]
    folder = write_tables(spark, str(tmp_path / "a"), {"riders": riders, "ride_events": events})
    assert sorted(r["id"] for r in rides.single_driver_passengers(spark, folder).collect()) == [1, 2]
    # A second driver, or an accepted event with no driver, disqualifies passenger 1.
    for extra in (_event(3, 1, 8, "ride_accepted", "2024-03-03 08:00:00"),
                  _event(3, 1, None, "ride_accepted", "2024-03-03 08:00:00")):
        folder = write_tables(spark, str(tmp_path / f"b{extra[2]}"),
                              {"riders": riders + [_rider(8, "driver")], "ride_events": events + [extra]})
        assert [r["id"] for r in rides.single_driver_passengers(spark, folder).collect()] == [2]
    # No drivers at all: nobody qualifies, not even passengers without rides.
    folder = write_tables(spark, str(tmp_path / "c"), {"riders": riders[:2], "ride_events": []})
    assert rides.single_driver_passengers(spark, folder).count() == 0


def test_passengers_cancelled_unassigned(spark, ride_dir):
    got = rides.passengers_cancelled_unassigned(spark, ride_dir).collect()
    assert [r["id"] for r in got] == [1]


def test_ingest_flags_and_rerun_adds_nothing(spark, ride_dir, tmp_path):
    log = str(tmp_path / "log")
    first = rides.ingest_ride_events(spark, ride_dir, log=log)
    assert first.count() == len(RIDE_SCENARIO) - 1
    again = rides.ingest_ride_events(spark, ride_dir, log=log)
    assert again.count() == first.count()
    bad = {r["reason"] for r in first.where(~F.col("valid")).collect()}
    assert bad == {"unknown_driver"}  # driver 1 is a passenger, not a driver


def test_clean_national_ids(spark, tmp_path):
    riders = [(i, "passenger", "A", "B", text) for i, text in
              enumerate(["23", "abc", "-2.5", "99999999999", None, " 7 "])]
    folder = write_tables(spark, str(tmp_path), {"riders": riders})
    got = {r["id"]: r["national_number"] for r in rides.clean_national_ids(spark, folder, fallback=42).collect()}
    assert got == {0: 23, 1: 42, 2: -3, 3: 42, 4: None, 5: 7}


def _customer(i, **kw):
    base = dict(email=None, givenname="Ann", familyname=f"F{i}", street=None, town=None, state="S", postcode=None,
                dob=None, phone=None, spam=None, height=None, vip_status=None, vip_discount=None,
                registered=ts("2022-01-01 00:00:00"))
    base.update(kw)
    return (i, *base.values())


def test_classify_phones(spark, tmp_path):
    phones = ["09120000000", "02112345678", "03187654321", "0999", None]
    folder = write_tables(spark, str(tmp_path), {"shop_customers": [_customer(i, phone=p) for i, p in enumerate(phones)]})
    got = {r["id"]: (r["kind"], r["city"], r["code"], r["number"])
           for r in customers.classify_phones(spark, folder).collect()}
    assert got == {0: ("Mobile", None, None, None), 1: ("City", "tehran", "021", "12345678"),
                   2: ("City", "esfahan", "031", "87654321"), 3: (None,) * 4, 4: (None,) * 4}


def test_ages_on_leap_day_birthdays(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"shop_customers": [_customer(1, dob=d("2000-02-29"))]})
    for as_of, years in ((d("2023-02-28"), 22), (d("2023-03-01"), 23)):
        row = customers.customer_ages(spark, folder, as_of=as_of).collect()[0]
        assert row["years"] == years
        groups = customers.customer_age_groups(spark, folder, as_of=as_of).collect()
        assert groups[0]["age_group"] == 20


def test_height_modes_and_median(spark, tmp_path):
    heights = [Decimal("170.0"), Decimal("170.0"), Decimal("171.0"), Decimal("171.0"), None]
    folder = write_tables(spark, str(tmp_path), {"shop_customers": [_customer(i, height=h) for i, h in enumerate(heights)]})
    modes = sorted(tuple(r) for r in customers.height_modes(spark, folder).collect())
    assert modes == [(170, 2), (171, 2)]
    stats = customers.height_statistics(spark, folder).collect()[0]
    assert stats["median"] == 170.5 and stats["customers"] == 5 and stats["measured"] == 4


def _sale(i, customer, ordered, shipped=None, total=None):
    return (i, customer, ts(ordered) if ordered else None, d(shipped) if shipped else None, total)


def test_delivery_status(spark, tmp_path):
    rows = [_sale(1, 1, "2024-01-01 10:00:00", "2024-01-15"), _sale(2, 1, "2024-01-01 10:00:00", "2024-01-16"),
            _sale(3, 1, "2024-12-26 10:00:00"), _sale(4, 1, "2024-12-25 10:00:00"), _sale(5, 1, "2024-12-18 10:00:00"),
            _sale(6, 1, None, "2024-01-01"), _sale(7, 1, None)]
    folder = write_tables(spark, str(tmp_path), {"book_sales": rows})
    got = {r["status"]: r["sales"] for r in sales.delivery_status(spark, folder, as_of=d("2025-01-01")).collect()}
    assert got == {"Shipped": 2, "Shipped Late": 1, "Current": 1, "Due": 1, "Overdue": 2}


def test_sale_totals_with_and_without_discount(spark, tmp_path):
    items = [(1, 1, 10, 3, Decimal("10")), (2, 1, 11, 1, Decimal("20")), (3, 1, 12, 2, Decimal("5")),
             (3, 1, 12, 2, Decimal("5")),  # the same line loaded twice
             (4, 2, 10, 3, Decimal("10")), (5, 2, 11, 1, Decimal("20")), (6, 2, 12, 2, Decimal("5"))]
    custs = [_customer(1, vip_status=2, vip_discount=Decimal("0.10")), _customer(2)]
    folder = write_tables(spark, str(tmp_path), {"sale_items": items, "shop_customers": custs,
                                                 "book_sales": [_sale(1, 1, "2024-01-01 00:00:00"),
                                                                _sale(2, 2, "2024-01-01 00:00:00")]})
    got = {r["saleid"]: r["total"] for r in sales.sale_totals(spark, folder).collect()}
    assert got == {1: Decimal("59.40"), 2: Decimal("66.00")}


def test_archive_undated_sales(spark, tmp_path):
    items = [(1, 1, 9, 1, None), (2, 1, 7, 2, None), (3, 3, 7, 1, None)]
    folder = write_tables(spark, str(tmp_path / "in"), {
        "book_sales": [_sale(1, 5, None), _sale(2, 6, None), _sale(3, 7, "2024-01-01 00:00:00")],
        "sale_items": items})
    out = str(tmp_path / "out")
    archive = sales.archive_undated_sales(spark, folder, out_dir=out).collect()
    assert [(r["saleid"], r["items"]) for r in archive] == [(1, "7:2;9:1")]
    assert [r["id"] for r in spark.read.parquet(f"{out}/book_sales").collect()] == [3]
    assert [r["id"] for r in spark.read.parquet(f"{out}/sale_items").collect()] == [3]


def test_review_reminder_clamps_to_month_end(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"book_sales": [_sale(1, 1, "2024-01-31 15:30:00")]})
    row = sales.sale_review_reminders(spark, folder).collect()[0]
    assert row["remind_at"] == dt.datetime(2024, 2, 29)


def _author(i, family="Fam", given="Al", other=None, born=None, died=None):
    return (i, given, other, family, born, died, None, None)


def _book(i, author, price=None, genres=None, title="T"):
    return (i, author, title, 2000, price, genres)


def test_not_in_with_a_null_empties_the_result(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"authors": [_author(1), _author(2)],
                                                 "books": [_book(1, 1), _book(2, None)]})
    assert catalogue.authors_not_in_book_list(spark, folder).count() == 0
    assert [r["id"] for r in catalogue.authors_without_books(spark, folder).collect()] == [2]


def test_genre_items_and_bestseller_tag(spark, tmp_path):
    books = [_book(1, 1, genres=" poetry, ,Drama,"), _book(2, 1, genres=None), _book(3, 1, genres="Bestseller"),
             _book(4, 1, genres="a,a")]
    items = [(i, 1, b, 60, None) for i, b in enumerate([1, 1, 2, 2, 3, 3, 4, 4], start=1)]
    folder = write_tables(spark, str(tmp_path), {"books": books, "sale_items": items,
                                                 "book_sales": [_sale(1, 1, "2024-01-01 00:00:00")]})
    rows = [(r["bookid"], r["position"], r["genre"]) for r in catalogue.book_genre_rows(spark, folder).collect()]
    assert sorted(rows) == [(1, 1, "poetry"), (1, 2, "Drama"), (3, 1, "Bestseller"), (4, 1, "a"), (4, 2, "a")]
    tags = {r["id"]: r["tags"] for r in catalogue.tag_bestsellers(spark, folder).collect()}
    assert tags == {1: ["poetry", "Drama", "Bestseller"], 2: ["Bestseller"], 3: ["Bestseller"],
                    4: ["a", "a", "Bestseller"]}
    lists = {r["bookid"]: r["genres"] for r in catalogue.genre_lists(spark, folder).collect()}
    assert lists[1] == "Drama, Poetry" and lists[4] == "A"


def test_tax_rounds_half_up(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"authors": [_author(1, other="Q")],
                                                 "books": [_book(1, 1, price=Decimal("44.75"))]})
    row = catalogue.price_list(spark, folder).collect()[0]
    assert (row["tax"], row["gross"], row["author"]) == (Decimal("4.48"), Decimal("49.23"), "Al Q Fam")


def test_hierarchy_paths(spark, tmp_path):
    staff = [(1, "A", "a", None, None), (2, "B", "b", None, 1), (3, "C", "c", None, 2),
             (4, "X", "x", None, 5), (5, "Y", "y", None, 4),  # a pair supervising each other
             (6, "Z", "z", None, 99)]  # supervisor missing
    folder = write_tables(spark, str(tmp_path), {"employees": staff})
    got = {r["id"]: (r["depth"], r["chain"]) for r in customers.employee_hierarchy_paths(spark, folder).collect()}
    assert got == {1: (1, ""), 2: (2, "A a"), 3: (3, "B b < A a")}


def test_no_text_is_built_round_a_cycle(spark):
    # Cycles of 3 and 5, one with a tail, beside a tree of two levels.
    parents = {1: None, 2: 1, 3: 1, 10: 11, 11: 12, 12: 10, 13: 10, 20: 21, 21: 22, 22: 23, 23: 24, 24: 20}
    nodes = spark.createDataFrame(list(parents.items()), "_id int, _parent int")
    assert sorted(r["_id"] for r in reaching_root(nodes).collect()) == [1, 2, 3]
    paths = hierarchy_paths(nodes.withColumn("name", F.col("_id").cast("string")), "_id", "_parent", "name")
    assert sorted(tuple(r) for r in paths.collect()) == [(1, 1, ""), (2, 2, "1"), (3, 2, "1")]


def _rental(rid, rented, returned=None, changed=None, film=1, customer=1):
    return (rid, 1, film, 1, 1, customer, ts(rented), ts(returned) if returned else None,
            Decimal("1.00") if returned else None, ts(returned) if returned else None, ts(changed or rented))


def test_overdue_audit_boundary(spark, tmp_path):
    films = [(1, "Film", 100, 3, Decimal("0.99"), 1, "Drama")]
    feed = [_rental(1, "2024-01-01 10:00:00", "2024-01-04 10:00:00"),
            _rental(2, "2024-01-01 10:00:00", "2024-01-04 10:00:01"),
            _rental(3, "2024-01-01 10:00:00"),
            _rental(4, "2024-01-01 10:00:00", "2024-02-01 10:00:00", film=99)]
    folder = write_tables(spark, str(tmp_path / "in"), {"films": films, "rentals": feed})
    log = str(tmp_path / "log")
    got = rentals.overdue_audit(spark, folder, log=log).collect()
    assert [(r["rental_id"], r["kept_seconds"], r["allowed_days"]) for r in got] == [(2, 3 * 86400 + 1, 3)]
    assert rentals.overdue_audit(spark, folder, log=log).count() == 0  # nothing new on a rerun
    assert spark.read.parquet(log).count() == 1


def test_current_state_ignores_older_changes(spark, tmp_path):
    feed = [_rental(1, "2024-01-01 10:00:00", changed="2024-01-01 10:00:00"),
            _rental(1, "2024-01-01 10:00:00", "2024-01-03 10:00:00", changed="2024-01-03 10:00:00")]
    table = str(tmp_path / "current")
    stored = [_rental(1, "2024-01-01 10:00:00", "2024-01-09 10:00:00", changed="2024-01-09 10:00:00")]
    spark.createDataFrame(stored, SCHEMAS["rentals"]).write.parquet(table)
    folder = write_tables(spark, str(tmp_path / "in"), {"rentals": feed})
    row = rentals.rental_current_state(spark, folder, table=table).collect()[0]
    assert row["changed_at"] == ts("2024-01-09 10:00:00")


def test_hierarchy_of_any_depth(spark, tmp_path):
    # A single chain 3,000 levels deep: resolved in a dozen rounds, not 3,000.
    n = 3_000
    staff = [(1, "E1", "x", None, None)] + [(i, f"E{i}", "x", None, i - 1) for i in range(2, n + 1)]
    folder = write_tables(spark, str(tmp_path), {"employees": staff})
    got = {r["id"]: (r["depth"], r["chain"]) for r in customers.employee_hierarchy_paths(spark, folder).collect()}
    assert len(got) == n and got[n][0] == n
    assert got[4][1] == "E3 x < E2 x < E1 x"
    assert got[n][1].count(" < ") == n - 2


def test_rollups_of_no_rows_keep_their_grand_total(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {})
    rollup = [tuple(r) for r in sales.revenue_rollup(spark, folder).collect()]
    assert rollup == [(0, None, None, None, None)]
    report = [(r["label"], r["revenue"]) for r in sales.subtotal_report(spark, folder).collect()]
    assert report == [("Grand total", None)]
    payments = [tuple(r) for r in rentals.payment_rollup(spark, folder).collect()]
    assert payments == [(0, None, None, None, 0, None)]
