"""Header names, strict dates, amounts and missing tokens, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.functions.dates import date_of_key, parse_dmy
from salesmart.functions.money import cents, parse_sales, sales_in_range
from salesmart.functions.text import is_missing
from salesmart.operators.clean import column_modes, normalize_columns, parse_dates, rename_clean


def test_header_cleaning_replaces_each_space_and_hyphen(spark):
    df = spark.createDataFrame([(1, 2)], "`a - b` int, `Sub-Category` int")
    assert rename_clean(df).columns == ["a___b", "Sub_Category"]
    with pytest.raises(ValueError, match="collide"):
        rename_clean(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))


def test_normalize_columns_rejects_colliding_names(spark):
    files = spark.createDataFrame([("f1.csv", "Order ID,Order-ID")], "file_name string, header_line string")
    with pytest.raises(PySparkException, match="f1.csv"):
        normalize_columns(files).collect()
    ok = spark.createDataFrame([("f2.csv", "Row  ID,Sub-Category")], "file_name string, header_line string")
    assert [r["clean_name"] for r in normalize_columns(ok).orderBy("position").collect()] == [
        "Row__ID",
        "Sub_Category",
    ]


def test_dates_amounts_and_tokens(spark):
    rows = [("7-3-2021", "826.81"), ("31-02-2021", "1,204.50"), ("2021-07-14", "USD 88.31"),
            ("29-02-2020", "-0.005"), ("NA", "1e2"), (" 7-3-2021", "100000000")]
    df = spark.createDataFrame(rows, "d string, s string")
    got = df.select(
        parse_dmy("d").alias("date"),
        parse_sales("s").alias("amount"),
        is_missing("d").alias("missing"),
    ).collect()
    assert [r["date"] for r in got] == [dt.date(2021, 3, 7), None, None, dt.date(2020, 2, 29), None, None]
    assert [r["missing"] for r in got] == [False, False, False, False, True, False]
    assert got[1]["amount"] is None and got[2]["amount"] is None
    ranges = [r["ok"] for r in df.select(sales_in_range(parse_sales("s")).alias("ok")).collect()]
    assert ranges[5] is False and ranges[0] is True
    fitting = df.where(sales_in_range(parse_sales("s")))
    amounts = {r["s"]: r["c"] for r in fitting.select("s", cents(parse_sales("s")).alias("c")).collect()}
    assert amounts["-0.005"] == Decimal("-0.01") and amounts["1e2"] == Decimal("100.00")
    with pytest.raises(PySparkException):
        df.where("s = '100000000'").select(cents(parse_sales("s"))).collect()


def test_strict_dates_fail_on_unreadable_text(spark):
    lines = spark.createDataFrame([("f", 1, "07-03-2021", "NA"), ("f", 2, "2021-07-14", "")],
                                  "file_name string, line_no bigint, order_date string, ship_date string")
    with pytest.raises(PySparkException, match="2021-07-14"):
        parse_dates(lines).collect()
    ok = parse_dates(lines.where("line_no = 1")).collect()[0]
    assert ok["Order_Date"] == dt.date(2021, 3, 7) and ok["Ship_Date"] is None


def test_modes_break_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [("10", 10, None), ("9", 9, None), ("10", 9, None), ("9", 10, None)],
        "s string, n bigint, e string",
    )
    modes = {r["column_name"]: r for r in column_modes(df, ["s", "n", "e"]).collect()}
    assert modes["s"]["s"] == "10" and modes["n"]["i"] == 9 and "e" not in modes


def test_line_breaks_and_long_keys_are_no_amounts_or_dates(spark):
    row = spark.range(1).select(
        parse_sales(F.lit("12.5\n")).alias("amount"),
        parse_dmy(F.lit("01-02-2021\n")).alias("date"),
        date_of_key(F.lit(202101011)).alias("long_key"),
        date_of_key(F.lit(20210101)).cast("string").alias("key"),
    )
    assert tuple(row.first()) == (None, None, None, "2021-01-01")
