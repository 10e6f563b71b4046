"""Property tests: column helpers against brute-force Python versions on generated text."""

from __future__ import annotations

import math
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.functions.numbers import clean_integer
from quire.functions.text import list_items
from quire.plans.rides import normalised_name

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
NUMBERISH = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]?-?[0-9]{1,12}(\.[0-9]{1,4})?[ ]?\Z"),
    st.text(alphabet="0123456789.-e ab", max_size=8),
)


def python_clean_integer(text, fallback):
    if text is None:
        return None
    s = text.strip()
    # Decimal text, optionally with an exponent, as numeric text input reads it.
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        return fallback
    try:
        value = math.floor(Decimal(s))
    except InvalidOperation:
        return fallback
    return value if -(2 ** 31) <= value < 2 ** 31 else fallback


@SETTINGS
@given(st.lists(NUMBERISH, min_size=1, max_size=20))
def test_clean_integer_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(clean_integer(F.col("x"), 42)).collect()]
    assert got == [python_clean_integer(t, 42) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab ,\t", max_size=12)), min_size=1, max_size=20))
def test_list_items_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(list_items(F.col("x"))).collect()]
    want = [None if t is None else [p.strip() for p in t.split(",") if p.strip()] for t in texts]
    assert got == want


@SETTINGS
@given(st.lists(st.sampled_from(["ride_accepted", " RIDE_ACCEPTED", "ride accepted ", "Ride_Finished", "ride_paused"]),
                min_size=1, max_size=10))
def test_event_names_normalise(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "x string")
    got = [r[0] for r in df.select(normalised_name(F.col("x"))).collect()]
    assert got == [n.strip().lower().replace(" ", "_") for n in names]


KNOWN = ["ride_requested", "ride_accepted", "ride_boarded", "ride_finished", "ride_not_accepted", "ride_cancelled"]
EVENT = st.tuples(st.integers(1, 4), st.integers(1, 3), st.one_of(st.none(), st.integers(10, 12)),
                  st.sampled_from(KNOWN + ["ride_paused", " RIDE_ACCEPTED", "ride finished"]),
                  st.integers(0, 50))


def python_outcomes(events):
    """Brute-force fold of de-duplicated events into outcomes (made-up events for the test)."""
    import datetime as dt

    seen = {}
    for ride, passenger, driver, name, minute in events:
        seen[(ride, minute)] = (ride, passenger, driver, name.strip().lower().replace(" ", "_"), minute)
    out = {}
    for ride in {k[0] for k in seen}:
        evs = sorted((e for e in seen.values() if e[0] == ride and e[3] in KNOWN), key=lambda e: e[4])
        if not evs:
            continue
        names = {e[3] for e in evs}
        if "ride_finished" in names:
            outcome = "completed"
        elif "ride_not_accepted" in names:
            outcome = "not accepted"
        elif "ride_cancelled" in names and "ride_accepted" in names:
            outcome = "cancelled after accept"
        elif "ride_cancelled" in names:
            outcome = "cancelled after request"
        else:
            outcome = "open"
        drivers = [e[2] for e in evs if e[2] is not None]
        out[ride] = (evs[0][1], drivers[0] if drivers else None,
                     dt.datetime(2024, 1, 1) + dt.timedelta(minutes=evs[0][4]), outcome)
    return out


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=30), st.randoms(use_true_random=False))
def test_ride_outcomes_match_a_brute_force_fold(spark, events, rnd):
    import datetime as dt

    from quire.plans.rides import outcomes

    # Resend some events, then shuffle: arrival order and copies must not matter.
    log = events + rnd.sample(events, k=len(events) // 3)
    rnd.shuffle(log)
    rows = [(r, p, d, n, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m)) for r, p, d, n, m in log]
    # Events sharing (ride, minute) are one event; keep the first written one everywhere.
    first = {}
    for r in rows:
        first.setdefault((r[0], r[4]), r)
    rows = [first[(r[0], r[4])] for r in rows]
    df = spark.createDataFrame(rows, "ride_id long, passenger_id long, driver_id long, event_name string, "
                                     "created_at timestamp_ntz")
    got = {r["ride_id"]: (r["passenger_id"], r["driver_id"], r["requested_at"], r["outcome"])
           for r in outcomes(df).collect()}
    want = python_outcomes([(r[0], r[1], r[2], r[3], int((r[4] - dt.datetime(2024, 1, 1)).total_seconds() // 60))
                            for r in rows])
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 40), st.integers(0, 9)), min_size=1, max_size=30),
       st.randoms(use_true_random=False))
def test_current_rental_state_matches_latest_change(spark, changes, rnd):
    import datetime as dt

    from quire.plans.rentals import current_rentals

    base = dt.datetime(2024, 1, 1)
    rows = {}
    for rental, minute, store in changes:
        rows[(rental, minute)] = (rental, 1, 1, store, 1, 1, base, None, None, None, base + dt.timedelta(minutes=minute))
    feed = list(rows.values())
    feed += rnd.sample(feed, k=len(feed) // 2)  # exact copies
    rnd.shuffle(feed)
    df = spark.createDataFrame(feed, "rental_id bigint, inventory_id bigint, film_id bigint, store_id bigint, "
                                     "staff_id bigint, customer_id bigint, rental_date timestamp_ntz, "
                                     "return_date timestamp_ntz, amount decimal(5,2), payment_date timestamp_ntz, "
                                     "changed_at timestamp_ntz")
    got = {r["rental_id"]: (r["store_id"], r["changed_at"]) for r in current_rentals(df).collect()}
    want = {}
    for row in rows.values():
        if row[0] not in want or row[10] > want[row[0]][1]:
            want[row[0]] = (row[3], row[10])
    assert got == want
