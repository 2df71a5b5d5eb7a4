"""Churn scores and recommendations: hand-made rows, and foresight on the last 90 days."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.operators import churn as CH
from basketry.operators import recommendations as R
from basketry.operators.rfm import rfm
from basketry.plans import jobs

DAY = dt.date(2024, 6, 1)


def _lines(spark, rows):
    """Lines of (customer, invoice, day offset from DAY, quantity), made up for the tests."""
    return spark.createDataFrame(
        [(c, i, dt.datetime(2024, 6, 1, 9) + dt.timedelta(d), q) for c, i, d, q in rows],
        "customer_id long, invoice_no string, invoice_ts timestamp_ntz, quantity long").withColumn("unit_price", F.lit(2).cast("decimal(18,4)"))


def test_state_is_rfm_before_the_day(spark):
    rows = [(1, "a", -30, 5), (1, "a", -30, 1), (1, "b", -10, -2), (2, "c", -100, 1), (None, "d", -3, 1), (1, "e", 0, 9), (3, "f", 5, 1)]
    lines = _lines(spark, rows)
    found = CH.customer_state(CH.invoice_summary(lines), DAY).select("customer_id", "recency", "frequency", "monetary")
    expected = rfm(lines.where(F.col("invoice_ts") < F.lit(DAY).cast("timestamp_ntz")))
    assert sorted(found.collect()) == sorted(expected.collect()) == [(1, 7, 2, 8.0), (2, 97, 1, 2.0)]


def test_only_purchases_from_the_day_on_count_as_staying(spark):
    # One comes back at once, one only returns goods, one comes back after the horizon, one is gone.
    rows = [(c, f"x{c}", -5, 1) for c in (1, 2, 3, 4)] + [(1, "a", 0, 0), (2, "b", 3, -1), (3, "c", 40, 1)]
    summary = CH.invoice_summary(_lines(spark, rows))
    state = CH.customer_state(summary, DAY)
    outcome = lambda days: {r.customer_id: r.churned for r in CH.with_outcome(state, summary, DAY, days).collect()}
    assert outcome(None) == {1: False, 2: True, 3: False, 4: True}
    assert outcome(30) == {1: False, 2: True, 3: True, 4: True}


def test_one_outcome_gives_even_odds(spark):
    summary = CH.invoice_summary(_lines(spark, [(1, "a", -5, 1), (2, "b", -4, 1)]))
    assert {r.churn_score for r in CH.churn_scores(summary, DAY).collect()} == {0.5}


def test_churn_is_foretold(spark, medium_folder, scratch):
    found = jobs.churn_risk(spark, medium_folder, os.path.join(scratch, "out")).toPandas()
    ranks, gone = found["churn_score"].rank(), found["churned"]
    n = gone.sum()
    right = (ranks[gone].sum() - n * (n + 1) / 2) / (n * (len(found) - n))
    assert len(found) >= 400 and right >= 0.7
    assert found["churn_score"].between(0, 1).all() and found["customer_id"].is_unique
    now = spark.read.parquet(os.path.join(scratch, "out", "churn_scores"))
    assert now.count() >= len(found) and now.where("churn_score is null").isEmpty()


def by_hand(purchases, n):
    """Recommendations by counting every pair of products."""
    held = defaultdict(set)
    for customer, product in purchases:
        if customer is not None and product is not None:
            held[customer].add(product)
    products = sorted(set().union(*held.values()))
    buyers = {p: sum(p in x for x in held.values()) for p in products}
    both = lambda p, q: sum(p in x and q in x for x in held.values())
    out = {}
    for customer, mine in held.items():
        score = {p: sum(both(q, p) / buyers[q] for q in mine) / len(mine) + R.POPULARITY * buyers[p] / max(buyers.values())
                 for p in products if p not in mine}
        for rank, p in enumerate(sorted(score, key=lambda p: (-round(score[p], 12), p))[:n], 1):
            out[customer, rank] = (p, pytest.approx(score[p]))
    return out


def test_recommendations_are_those_counted_by_hand(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 4)  # several blocks for few products
    rows = [(c, f"p{(c * k * k + k) % 11}") for c in range(12) for k in range(1, 2 + c % 5)]
    rows += [(99, f"p{i}") for i in range(10)] + [(98, f"p{i}") for i in range(11)] + [(None, "p1"), (1, None), (0, "é"), (0, "é")]
    found = R.recommended_products(spark.createDataFrame(rows, "customer_id long, description string").repartition(3), 3)
    got = {(r.customer_id, r["rank"]): (r.description, r.score) for r in found.collect()}
    assert got == by_hand(rows, 3)
    assert [r for r in got if r[0] == 98] == [(98, 1)]  # only one product was left to buy


def test_nothing_sold_gives_nothing(spark):
    assert R.recommended_products(spark.createDataFrame([(None, "x")], "customer_id long, description string")).collect() == []


def test_recommendations_are_followed_more_often_than_chance(spark, medium_folder, scratch):
    out = os.path.join(scratch, "out")
    found = jobs.product_recommendations(spark, medium_folder, out).toPandas()
    assert (found.groupby("customer_id")["rank"].agg(list).apply(lambda ranks: sorted(ranks) == [1, 2, 3, 4, 5])).all()
    assert not found.duplicated(["customer_id", "description"]).any()
    in_order = found.sort_values(["customer_id", "rank"])
    assert (in_order.groupby("customer_id")["score"].diff().dropna() <= 0).all()
    # Over all products and customers, some 1.3% of what was left to buy was bought.
    assert found["bought_later"].mean() > 2 * 0.013
    assert spark.read.parquet(os.path.join(out, "recommendations")).count() >= len(found)


def test_customers_are_counted_in_many_tasks_before_the_model_learns(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(CH, "_vectors", lambda rows, real=CH._vectors: seen.append(rows) or real(rows))
    rows = [(i / 4, 1.0, 1.0, i % 3 == 0) for i in range(40)]
    assert CH.fit_churn_model(spark.createDataFrame(rows, [*CH._SIGNALS, "churned"]))
    plan = seen[0]._jdf.queryExecution().analyzed().toString()
    assert "Repartition 1, true" in plan and "Repartition 1, false" not in plan
