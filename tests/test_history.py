"""Retention, purchase intervals, matched returns and scores against values worked out by hand."""

import datetime as dt

import pytest

from basketry.operators import history as H
from basketry.operators import rfm as R
from basketry.operators import segments as S
from basketry.plans import tables as T
from basketry.sources import RAW_SCHEMA, type_invoice_lines


def lines(spark, rows):
    """Typed lines from (invoice, product, quantity, time, customer), all made up."""
    raw = [(no, code, code, quantity, time, 1.0, customer, "UK") for no, code, quantity, time, customer in rows]
    return type_invoice_lines(spark.createDataFrame(raw, RAW_SCHEMA))


def test_returns_skip_their_own_invoice_and_later_purchases(spark):
    day = "2021-03-0{} 10:00:00".format
    got = {r.invoice_no: (r.purchase_invoice_no, r.days_to_return) for r in H.match_returns(lines(spark, [
        ("1", "A", 5, day(1), 7), ("2", "A", 5, day(3), 7), ("3", "A", 5, day(3), 7),
        ("4", "A", -1, day(5), 7), ("4", "A", 2, day(5), 7), ("4", "A", 1, day(4), 7),
        ("5", "B", -1, day(2), 7), ("6", "B", 1, day(3), 7), ("7", "A", -1, day(6), 8),
        ("2", "A", -2, day(3), 7)])).collect()}
    assert got == {"4": ("2", 2), "5": (None, None), "7": (None, None), "2": ("3", 0)}


def test_intervals_cross_months_and_count_whole_days(spark):
    got = H.repeat_purchase_intervals(lines(spark, [
        ("1", "A", 1, "2021-01-31 23:00:00", 7), ("2", "A", 1, "2021-02-01 01:00:00", 7),
        ("3", "A", 1, "2021-02-04 01:00:00", 7), ("3", "B", 1, "2021-02-04 01:00:00", 7),
        ("4", "A", 1, "2021-02-01 00:00:00", 8), ("5", "A", -1, "2021-02-03 00:00:00", 8)]))
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 0.5), (3, 1, 1, 1.0)]


def test_retention_keeps_months_without_buyers(spark):
    got = H.cohort_retention(lines(spark, [
        ("1", "A", 1, "2021-01-05 00:00:00", 7), ("2", "A", 1, "2021-01-06 00:00:00", 8),
        ("3", "A", 1, "2021-03-01 00:00:00", 7), ("4", "A", -1, "2021-02-01 00:00:00", 8)]))
    january = dt.date(2021, 1, 1)
    assert sorted(map(tuple, got.collect())) == [
        (january, dt.date(2021, 2, 1), 1, 2, 0, 0.0), (january, dt.date(2021, 3, 1), 2, 2, 1, 0.5)]


@pytest.mark.parametrize("recencies, scores", [([0, 0, 3, 9, 9], [4, 4, 3, 1, 1]), ([4], [1]), ([1, 2], [3, 1]), ([], [])])
def test_scores_count_strictly_worse_customers(spark, recencies, scores):
    rows = spark.createDataFrame([(i, r, 1) for i, r in enumerate(recencies)],
                                 "customer_id bigint, recency bigint, frequency bigint").selectExpr(
        "*", "cast(customer_id as decimal(38,4)) as monetary")
    assert [r.r_score for r in R.rfm_scores(rows).orderBy("customer_id").collect()] == scores


def test_migration_counts_every_customer_of_both_windows(spark, small_folder):
    windows = T.report_windows(spark, small_folder)
    rfm = R.rfm_by_window(T.invoice_lines(spark, small_folder), windows)
    sizes = {r.window_id: r["count"] for r in rfm.groupBy("window_id").count().collect()}
    moves = S.segment_migration(rfm, windows).collect()
    pairs = {(r.from_window_id, r.to_window_id) for r in moves}
    assert len(pairs) == sum(n >= 5 for n in sizes.values()) - 1
    for pair in pairs:
        mine = [r for r in moves if (r.from_window_id, r.to_window_id) == pair]
        assert sum(r.customer_count for r in mine if r.from_cluster is not None) == sizes[pair[0]]
        assert sum(r.customer_count for r in mine if r.to_cluster is not None) == sizes[pair[1]]
        for cluster in {r.from_cluster for r in mine} - {None}:
            assert sum(r.from_share for r in mine if r.from_cluster == cluster) == pytest.approx(1)
