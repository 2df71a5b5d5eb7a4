"""Who will stop buying: a model fitted on one quarter and applied to the next.

The model learns how customers looked before an earlier day and which of them bought
nothing in the days after it.  It is then applied to how they look now, so no score draws
on what it predicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import elapsed_days, line_sales

HORIZON_DAYS = 90
_SIGNALS = ["recency_signal", "frequency_signal", "lateness_signal"]


def invoice_summary(lines: DataFrame) -> DataFrame:
    """One row per customer, invoice and time, with its sales and whether anything was bought: all that is needed of the lines."""
    return lines.groupBy("customer_id", "invoice_no", "invoice_ts").agg(
        F.sum(line_sales()).alias("sales"), F.max(F.col("quantity") >= 0).alias("purchase"))


def customer_state(summary: DataFrame, day: dt.date) -> DataFrame:
    """Recency, frequency and monetary of every customer by their invoices before ``day``, and signals for the model.

    Recency counts from the latest invoice before ``day``.  Signals grow with the logarithm of
    recency, of frequency, and of recency relative to the customer's usual time between invoices.
    """
    before = summary.where(F.col("invoice_ts") < F.lit(day).cast("timestamp_ntz"))
    anchor = before.select(F.max("invoice_ts")).scalar()
    per_customer = before.where("customer_id is not null").groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)).alias("monetary"))
    known = per_customer.withColumn("recency", elapsed_days(anchor, "last_ts"))
    usual_gap = elapsed_days("last_ts", "first_ts") / F.greatest(F.col("frequency") - 1, F.lit(1))
    # Rounded, so that the many customers who look alike become one row for the model.
    signal = lambda value: F.round(F.log1p(value) * 4) / 4
    return known.select("customer_id", "recency", "frequency", "monetary", signal("recency").alias(_SIGNALS[0]),
                        signal("frequency").alias(_SIGNALS[1]), signal(8 * F.col("recency") / (usual_gap + 7)).alias(_SIGNALS[2]))


def with_outcome(state: DataFrame, summary: DataFrame, day: dt.date, days: int | None = None) -> DataFrame:
    """Add ``churned``: whether the customer bought nothing from ``day`` on, or within ``days`` from then."""
    later = summary.where(F.col("purchase") & (F.col("invoice_ts") >= F.lit(day).cast("timestamp_ntz")))
    if days is not None:
        later = later.where(F.col("invoice_ts") < F.lit(day + dt.timedelta(days)).cast("timestamp_ntz"))
    buyers = later.select("customer_id", F.lit(True).alias("bought")).distinct()
    return state.join(buyers, "customer_id", "left").withColumn("churned", F.col("bought").isNull()).drop("bought")


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_SIGNALS, outputCol="features").transform(rows)


def fit_churn_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Logistic regression on customers with an outcome; none if all share one.

    Customers with equal signals and outcome are one weighted row, of which there are some
    thousands at most.  In one partition and in order, they always give the same model.
    They are counted in many tasks before they go there.
    """
    alike = examples.groupBy(*_SIGNALS, F.col("churned").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")).repartition(1).sortWithinPartitions(*_SIGNALS, "label").persist()
    try:
        if alike.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(weightCol="weight", regParam=1e-4).fit(_vectors(alike))
    finally:
        alike.unpersist()


def churn_scores(summary: DataFrame, day: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Every customer with an invoice before ``day``, and ``churn_score``, the chance that they buy nothing in the time after it.

    The model learns from the ``horizon`` days before ``day``.  If those show one outcome only,
    the score is 0.5.
    """
    learned = day - dt.timedelta(horizon)
    model = fit_churn_model(with_outcome(customer_state(summary, learned), summary, learned, horizon))
    state = customer_state(summary, day)
    if model is None:
        return state.drop(*_SIGNALS).withColumn("churn_score", F.lit(0.5))
    scored = model.transform(_vectors(state))
    return scored.select("customer_id", "recency", "frequency", "monetary", vector_to_array("probability")[1].alias("churn_score"))
