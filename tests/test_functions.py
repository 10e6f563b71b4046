"""Column helpers and small operators, one case per semantic trap."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quire.functions.dates import calendar_age, completed_years, months_later_midnight, ordinal_day, weekday_number
from quire.functions.numbers import clean_integer, exact_bucket, int_div, money
from quire.functions.sorting import as_date, as_number, label_order
from quire.functions.text import capitalised, initcap_words, join_present, list_items, match_key, truncate
from quire.operators.changes import apply_defaults
from quire.operators.quality import check_enum, check_foreign_key, check_not_null, check_unique
from quire.operators.reports import union_summaries
from quire.operators.series import date_series, dense_histogram, number_series
from quire.sources.views import drop, register, register_tables


def one(spark, expr, ddl="x string", value=None):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0]["r"]


def test_integer_division_truncates(spark):
    df = spark.createDataFrame([(20, 3), (-7, 2), (5, 0)], "a int, b int")
    assert [r["q"] for r in df.select(int_div(F.col("a"), F.col("b")).alias("q")).collect()] == [6, -3, None]


def test_word_capitals_follow_any_non_alphanumeric(spark):
    assert one(spark, initcap_words(F.col("x")), value="o'neil-smITH jr") == "O'Neil-Smith Jr"
    assert one(spark, capitalised(F.col("x")), value="sCIENCE fiction") == "Science fiction"


def test_concat_skips_nulls_and_trims_white_space(spark):
    df = spark.createDataFrame([("a", None, "c")], "p string, q string, r string")
    assert df.select(join_present(" ", F.col("p"), F.col("q"), F.col("r"))).collect()[0][0] == "a c"
    assert one(spark, match_key(F.col("x")), value="\t Ab@C.example ") == "ab@c.example"
    assert one(spark, truncate(F.col("x"), 3), value="abcdef") == "abc"


def test_list_items_drop_empty_and_keep_order(spark):
    assert one(spark, list_items(F.col("x")), value=" b, a,,b ,") == ["b", "a", "b"]
    assert one(spark, list_items(F.col("x")), value=None) is None


def test_money_and_ordinals(spark):
    assert one(spark, money(F.col("x")), "x decimal(12,2)", Decimal("1234.50")) == "$1,234.50"
    assert one(spark, money(F.col("x")), "x decimal(12,3)", Decimal("0.125")) == "$0.13"
    days = {1: "1st", 2: "2nd", 3: "3rd", 4: "4th", 11: "11th", 12: "12th", 13: "13th", 21: "21st", 22: "22nd",
            23: "23rd", 31: "31st"}
    for day, text in days.items():
        assert one(spark, ordinal_day(F.col("x")), "x date", dt.date(2024, 1, day)) == text


def test_sunday_is_weekday_zero(spark):
    assert one(spark, weekday_number(F.col("x")), "x date", dt.date(2024, 1, 7)) == 0


def test_ages_by_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2023, 2, 28)), (dt.date(2000, 1, 31), dt.date(2000, 3, 1))],
                               "b date, a date")
    y, m, d = calendar_age(F.col("b"), F.col("a"))
    rows = df.select(y, m, d, completed_years(F.col("b"), F.col("a"))).collect()
    assert [tuple(r) for r in rows] == [(22, 11, 28, 22), (0, 1, 1, 0)]


def test_month_end_clamp(spark):
    got = one(spark, months_later_midnight(F.col("x"), 1), "x timestamp_ntz", dt.datetime(2023, 1, 31, 10))
    assert got == dt.datetime(2023, 2, 28)


def test_clean_integer(spark):
    df = spark.createDataFrame([(t,) for t in ["23", "abc", "-2.5", "99999999999", None, "2147483647"]], "x string")
    got = [r[0] for r in df.select(clean_integer(F.col("x"), 42)).collect()]
    assert got == [23, 42, -3, 42, None, 2147483647]


def test_exact_tie_buckets(spark):
    df = spark.createDataFrame([(c,) for c in range(1, 11)], "c long")
    got = [r[0] for r in df.select(exact_bucket(F.col("c"), 4, F.lit(10))).collect()]
    assert got == [1, 1, 1, 2, 2, 3, 3, 3, 4, 4]


def test_sort_keys(spark):
    df = spark.createDataFrame([("10", "2024-03-01", "b"), ("9", "2023-12-31", "z"), ("x", "bad", "a")],
                               "n string, d string, l string")
    by_number = [r["n"] for r in df.orderBy(as_number(F.col("n")).asc_nulls_last()).collect()]
    by_date = [r["d"] for r in df.orderBy(as_date(F.col("d")).asc_nulls_last()).collect()]
    by_label = [r["l"] for r in df.orderBy(label_order(F.col("l"), ["z", "a", "b"])).collect()]
    assert (by_number, by_date, by_label) == (["9", "10", "x"], ["2023-12-31", "2024-03-01", "bad"], ["z", "a", "b"])


def test_series(spark):
    assert date_series(spark, dt.date(2023, 1, 1), dt.date(2023, 5, 1)).count() == 121
    assert date_series(spark, dt.date(2023, 5, 1), dt.date(2023, 1, 1)).count() == 0
    assert [r["n"] for r in number_series(spark, 3, 5).collect()] == [3, 4, 5]
    df = spark.createDataFrame([(1990,), (1990,), (2010,), (None,)], "decade int")
    assert sorted(tuple(r) for r in dense_histogram(df, "decade", 10, "n").collect()) == [
        (1990, 2), (2000, 0), (2010, 1)]


def test_checks(spark):
    rooms = spark.createDataFrame([("r1", None)], "id string, coordinates array<double>")
    rooms = apply_defaults(rooms, {"tag_ids": F.array().cast("array<string>")})
    assert rooms.collect()[0]["tag_ids"] == []
    assert [tuple(r) for r in check_not_null(rooms, "id", ["tag_ids", "coordinates"]).collect()] == [
        ("r1", "coordinates", "not_null")]
    keys = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k int")
    assert sorted(tuple(r) for r in check_unique(keys, ["k"]).collect()) == [(1, 2)]
    got = {(r["k"], r["rows"]) for r in check_unique(keys, ["k"], primary=True).collect()}
    assert got == {(None, 2), (1, 2)}
    child = spark.createDataFrame([(1,), (3,), (None,)], "pid int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert [r["pid"] for r in check_foreign_key(child, parent, "pid", "id").collect()] == [3]
    events = spark.createDataFrame([("ride_accepted",), ("ride_paused",)], "e string")
    got = [r["ordinal"] for r in check_enum(events, "e", ["ride_requested", "ride_accepted"]).collect()]
    assert got == [2, None]


def test_union_of_summaries_pads_and_removes_repeats(spark):
    a = spark.createDataFrame([("state", "x", 3), ("state", "x", 3)], "level string, state string, n int")
    b = spark.createDataFrame([("total", 3)], "level string, n int")
    got = sorted(tuple(r) for r in union_summaries(a, b).collect())
    assert got == [("state", "x", 3), ("total", None, 3)]


def test_views(spark, tiny):
    names = register_tables(spark, tiny)
    assert "book_sales" in names
    assert spark.sql("SELECT count(*) FROM book_sales").collect()[0][0] > 0
    v = register(spark, "dated_sales", spark.table("book_sales").where("ordered IS NOT NULL"))
    assert v.count() <= spark.table("book_sales").count()
    assert drop(spark, "dated_sales")


def test_decimal_to_integer_rounds(spark):
    from quire.functions.numbers import to_int_rounded

    df = spark.createDataFrame([(Decimal("234.567"),), (Decimal("-2.5"),), (Decimal("2.4"),)], "x decimal(6,3)")
    assert [r[0] for r in df.select(to_int_rounded(F.col("x"))).collect()] == [235, -3, 2]


def test_a_list_without_separator_is_one_item(spark):
    assert one(spark, list_items(F.col("x")), value="poetry") == ["poetry"]
