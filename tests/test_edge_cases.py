"""Operator results on the hand-made edge rows, checked against values worked out by hand."""

import pytest

from basketry.operators import customers as C
from basketry.operators import geography as G
from basketry.operators import lines as L
from basketry.operators import overview as O
from basketry.operators import products as P
from basketry.operators import rfm as R
from edge_rows import END, START, edge_lines


@pytest.fixture(scope="module")
def lines(spark):
    return edge_lines(spark)


@pytest.fixture(scope="module")
def window(lines):
    return L.filter_dates(lines, START, END)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_filter_dates_cuts_at_midnight(lines, window):
    assert window.count() == 9
    assert L.filter_dates(lines, START, END, whole_end_day=True).count() == 10


def test_default_window_uses_data_extent(lines):
    # Data runs 2021-01-01 to 2021-04-10; line 10 is after midnight of the last day.
    assert L.window_lines(lines).count() == 9


def test_overview_counts(window):
    row = O.overview_counts(window).collect()[0]
    assert (row.customer_count, row.product_count) == (5, 5)


def test_country_line_counts_count_lines(window):
    assert as_dict(G.country_line_counts(window), "country", "line_count") == {"UK": 4, "DE": 2, "FR": 2}


def test_product_quantities(window):
    assert as_dict(P.product_quantities(window), "description", "quantity") == {"MUG": 20, "LAMP": 6, "VASE": -1}


def test_customer_activity_counts_whole_periods(window):
    act = C.customer_activity(window)
    days = as_dict(act, "customer_id", "active_days")
    assert days == {1: 0, 2: 16, 3: 0, 4: 0, 5: 0}
    assert C.average_active_days(act).collect()[0][0] == pytest.approx(3.2)


def test_refund_share_uses_both_definitions(window):
    row = O.refund_share(window).collect()[0]
    assert (row.total_orders, row.refund_orders, row.refund_pct) == (8, 3, 37.5)


def test_monthly_refunds_skip_empty_months(window):
    rows = [(r.month_label, r.refund_count) for r in O.monthly_refunds(window).collect()]
    assert rows == [("February 2021", 1), ("April 2021", 1)]


def test_return_rates_ignore_the_window(lines):
    rates = {r.description: (r.return_count, r.line_count) for r in P.product_return_rates(lines).collect()}
    assert rates == {"MUG": (2, 6), "LAMP": (0, 3), "VASE": (1, 1)}
    assert P.significant_returns(P.product_return_rates(lines)).count() == 0
    only = P.significant_returns(P.product_return_rates(lines), min_lines=0).collect()
    assert [r.description for r in only] == ["MUG"]


def test_profit_totals(window):
    row = O.profit_totals(window).collect()[0]
    assert (row.total_sales, row.total_cost, row.total_profit) == (103.0, 72.1, 30.9)


def test_significant_products(window):
    rows = P.significant_products(P.product_profit(window)).collect()
    assert [(r.description, r.total_sales, r.total_quantity, r.total_profit) for r in rows] == [
        ("MUG", 50.0, 20, 15.0)]


def test_product_feedback_full_outer(window):
    fb = {r.description: (r.satisfaction_score, r.dissatisfaction_score)
          for r in P.product_feedback(window).collect()}
    assert fb == {"MUG": (5.0, 5.0), "LAMP": (1.25, 0.0), "VASE": (0.0, 1.25)}


def test_product_scorecard_matches_parts(lines, window):
    card = {r.description: r for r in P.product_scorecard(lines, START, END).collect()}
    assert card["MUG"].net_quantity == 20 and card["MUG"].line_count == 6
    assert card["VASE"].satisfaction_score == 0.0 and card["VASE"].dissatisfaction_score == 1.25


def test_rfm(window):
    got = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in R.rfm(window).collect()}
    assert got == {1: (97, 2, 70.0), 2: (67, 2, 0.0), 3: (8, 1, -7.0), 4: (7, 1, 10.0), 5: (5, 1, 0.0)}


def test_rfm_summary_rounding(window):
    row = R.rfm_summary(R.rfm_exact(window)).collect()[0]
    assert (row.avg_recency, row.avg_frequency, row.avg_monetary) == (36.8, 1.4, 14.6)


def test_orders_equal_frequency(window):
    orders = as_dict(C.orders_per_customer(window), "customer_id", "order_count")
    freq = as_dict(R.rfm(window), "customer_id", "frequency")
    assert orders == freq


def test_customer_360_laws(window):
    rows = C.customer_360(window).collect()
    assert all(r.order_count == r.frequency and r.recency >= 0 and r.active_days >= 0 for r in rows)


def test_cost_plus_profit_is_sales(window):
    row = O.profit_totals(window).collect()[0]
    assert row.total_cost + row.total_profit == pytest.approx(row.total_sales)


def test_scores_in_range(window):
    for r in P.product_feedback(window).collect():
        assert 0 <= r.satisfaction_score <= 5 and 0 <= r.dissatisfaction_score <= 5


def test_results_survive_repartitioning(window):
    a = sorted(R.rfm(window).collect())
    b = sorted(R.rfm(window.repartition(7)).collect())
    assert a == b


def test_dashboard_overview_on_an_empty_window(lines):
    empty = L.filter_dates(lines, "2030-01-01", "2030-01-31")
    row = O.dashboard_overview(lines, empty).collect()[0]
    assert row.customer_count == 0 and row.total_orders == 0
    assert row.refund_pct is None and row.avg_recency is None and row.avg_monetary is None


def test_country_points_drop_unlocated(spark, window):
    # Coordinates made up for the test.
    gaz = spark.createDataFrame([("UK", 54.0, -2.0), ("FR", None, 2.0), ("XX", 1.0, 1.0)],
                                "country string, latitude double, longitude double")
    pts = G.country_points(G.country_line_counts(window), gaz).collect()
    assert [(r.country, r.line_count) for r in pts] == [("UK", 4)]
    card = {r.country: r for r in G.country_scorecard(window, gaz).collect()}
    assert card["FR"].latitude is None and card["DE"].longitude is None and card["UK"].latitude == 54.0


def test_top_n_ties_break_by_key(window):
    worst = P.worst_products(P.product_quantities(window)).collect()
    assert [r.description for r in worst] == ["VASE", "LAMP", "MUG"]
    assert [r["rank"] for r in worst] == [1, 2, 3]
