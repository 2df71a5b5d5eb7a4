"""Monthly sales, categories, baskets and data checks against values worked out by hand; all rows are made up."""

import datetime as dt

import pytest

from basketry.operators.quality import invoice_line_quality
from basketry.operators.sales import basket_pairs, category_report, monthly_sales
from basketry.sources import RAW_SCHEMA, type_invoice_lines


def typed(spark, rows):
    """Lines from (invoice, stock code, quantity, time, price, customer, country), described by their stock code."""
    return type_invoice_lines(spark.createDataFrame([(no, code, code, *rest) for no, code, *rest in rows], RAW_SCHEMA))


def test_monthly_sales_grow_only_from_the_month_before(spark):
    got = monthly_sales(typed(spark, [
        ("1", "A", 2, "2021-01-05 10:00:00", 3.0, 1, "UK"), ("1", "A", 2, "2021-01-05 10:00:00", 3.0, 1, "UK"),
        ("2", "B", 1, "2021-01-20 10:00:00", None, 2, "FR"), ("1", "B", 1, "2021-01-21 10:00:00", 4.0, 1, "FR"),
        ("3", "A", -1, "2021-02-02 10:00:00", 3.0, None, "UK"), ("4", "A", 5, "2021-02-03 10:00:00", 3.0, 1, "UK"),
        ("6", "A", 1, "2021-02-10 10:00:00", 2.0, 3, None), ("5", "A", 1, "2021-04-01 10:00:00", 3.0, 1, "UK"),
        ("7", "A", -2, "2021-04-02 10:00:00", 3.0, 4, "DE"), ("8", "A", 1, "2021-05-02 10:00:00", 3.0, 4, "DE")]))
    assert {(r.month.month, r.country): tuple(r)[2:] for r in got.collect()} == {
        (1, "UK"): (12.0, 1, 1, None), (1, "FR"): (4.0, 2, 2, None), (1, None): (16.0, 2, 2, None),
        (2, "UK"): (12.0, 2, 1, 0.0), (2, None): (14.0, 3, 2, -0.125),
        (4, "UK"): (3.0, 1, 1, None), (4, "DE"): (-6.0, 1, 1, None), (4, None): (-3.0, 2, 2, None),
        (5, "DE"): (3.0, 1, 1, None), (5, None): (3.0, 1, 1, None)}
    assert {r.month for r in got.collect()} == {dt.date(2021, month, 1) for month in (1, 2, 4, 5)}


def test_categories_sell_in_the_window_and_return_at_any_time(spark):
    lines = typed(spark, [
        ("1", "A", 2, "2021-01-01 10:00:00", 3.0, 1, "UK"), ("2", "B", -1, "2021-01-02 10:00:00", 4.0, 2, "UK"),
        ("3", "C", 1, "2021-01-02 11:00:00", 5.0, 1, "UK"), ("4", "D", 1, "2021-01-03 00:00:00", 1.0, None, "UK"),
        ("5", "A", -7, "2021-01-03 09:00:00", 3.0, 3, "UK"), ("6", "E", -1, "no time", 3.0, 3, "UK")])
    categories = spark.createDataFrame(
        [("A", "Kitchen"), ("B", "Kitchen"), ("C", None), ("E", "Toys"), ("Z", "Unsold")], "stock_code string, category string")
    assert {r.category: tuple(r)[1:] for r in category_report(lines, categories).collect()} == {
        "Kitchen": (1, 2.0, 0.25, 2, 3, 2, pytest.approx(2 / 3)),
        "Uncategorised": (2, 6.0, 0.75, 1, 2, 0, 0.0),
        "Toys": (0, 0.0, 0.0, 0, 1, 1, 1.0)}


def test_baskets_are_sets_of_bought_products(spark):
    day = "2021-01-01 10:00:00"
    lines = typed(spark, [(no, code, quantity, day, 1.0, 1, "UK") for no, code, quantity in [
        ("1", "B", 1), ("1", "A", 1), ("1", "A", 4), ("2", "A", 1), ("2", "B", 1), ("2", "C", 1), ("3", "A", 1),
        ("4", "B", 1), ("4", "C", -1), ("5", "A", 0), ("5", "B", 1), ("6", None, 1)]])
    [pair] = basket_pairs(lines, min_baskets=1).collect()
    assert tuple(pair) == ("A", "B", 3, 0.6, 0.75, 0.75, pytest.approx(0.9375))
    assert basket_pairs(lines, min_baskets=3).count() == 0


def test_quality_counts_every_failing_row(spark):
    refund = ("C1", "A", "MUG", -1, "2021-02-30 10:00:00", 1.0, None, "UK")
    unpriced = ("4", "A", "MUG", 1, "2021-02-03 10:00:00", None, 1, "UK")
    rows = [refund, refund, unpriced, unpriced, ("c2", "A", None, 1, " 2021-02-03 10:00:00 ", 0.0, 1, "UK"),
            ("3", "A", "MUG", 1, None, -2.0, 1, None)]
    expected = {"unparsed_time": 3, "null_customer": 2, "null_description": 1, "null_price": 2, "zero_price": 1,
                "negative_price": 1, "negative_quantity": 2, "refund_prefix": 2, "repeated_row": 2}
    assert dict(map(tuple, invoice_line_quality(spark.createDataFrame(rows, RAW_SCHEMA)).collect())) == expected
    assert dict(map(tuple, invoice_line_quality(spark.createDataFrame([], RAW_SCHEMA)).collect())) == dict.fromkeys(expected, 0)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_a_basket_never_become_rows(spark):
    lines = typed(spark, [(str(i), code, 1, "2021-01-05 10:00:00", 1.0, 1, "UK") for i in range(3) for code in "ABC"])
    lines = lines.union(typed(spark, [("9", "A", 1, "2021-01-01 10:00:00", 1.0, 1, "UK"), ("8", "A", 1, "2021-01-09 10:00:00", 1.0, 1, "UK")]))
    pairs = basket_pairs(lines, min_baskets=2)
    assert {(r.product_a, r.product_b, r.basket_count) for r in pairs.collect()} == {("A", "B", 3), ("A", "C", 3), ("B", "C", 3)}
    assert "invoice_no" not in plan(pairs)


def test_repeated_rows_are_told_apart_without_moving_them(spark):
    rows = [("1", "A", "x", 1, "t", 0.0, 1, "UK"), ("1", "A", "x", 1, "t", -0.0, 1, "UK"), ("1", "A", None, 1, "t", None, None, "UK"),
            ("1", "A", None, 1, "t", None, None, "UK"), ("1", "A", "", 1, "t", None, None, "UK"), ("1A", "", "-", 1, "t", None, None, "UK")]
    checks = invoice_line_quality(spark.createDataFrame(rows, RAW_SCHEMA))
    assert dict(map(tuple, checks.collect()))["repeated_row"] == 2
    assert "hashpartitioning(" in plan(checks) and "hashpartitioning(invoice_no" not in plan(checks)
