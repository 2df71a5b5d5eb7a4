"""Customer tables: invoices per customer, activity span, rankings, a 360 view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import elapsed_days, line_sales, short_id
from basketry.operators.ranking import top_n


def _known(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("customer_id").isNotNull())


def orders_per_customer(window: DataFrame) -> DataFrame:
    """Distinct invoice numbers per non-null customer, refunds included."""
    return _known(window).groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("order_count"))


def customer_activity(window: DataFrame) -> DataFrame:
    """First and last line time per customer and whole 24-hour periods between them."""
    return _known(window).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
    ).withColumn("active_days", elapsed_days("last_purchase", "first_purchase"))


def average_active_days(activity: DataFrame) -> DataFrame:
    """Mean active span over all customers, one-time buyers' zeros included."""
    return activity.agg(F.avg("active_days").alias("avg_active_days"))


def top_customers(orders: DataFrame, n: int = 5) -> DataFrame:
    return top_n(orders, [F.col("order_count").desc(), F.col("customer_id").asc()], n,
                 ["customer_id", "order_count"])


def bottom_customers(orders: DataFrame, n: int = 5) -> DataFrame:
    return top_n(orders, [F.col("order_count").asc(), F.col("customer_id").asc()], n,
                 ["customer_id", "order_count"])


def customer_360(window: DataFrame) -> DataFrame:
    """Activity span, invoice count and RFM of every customer from one aggregate.

    One shuffle serves all three tables, and ``order_count`` equals
    ``frequency`` by construction.
    """
    anchor = window.select(F.max("invoice_ts")).scalar()
    totals = _known(window).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("order_count"),
        F.coalesce(F.sum(line_sales()), F.lit(0).cast("decimal(38,4)")).alias("monetary"),
    )
    return totals.select(
        "customer_id",
        short_id("customer_id").alias("short_customer_id"),
        "first_purchase",
        "last_purchase",
        elapsed_days("last_purchase", "first_purchase").alias("active_days"),
        "order_count",
        elapsed_days(anchor, F.col("last_purchase")).alias("recency"),
        F.col("order_count").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )
