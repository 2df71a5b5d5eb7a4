"""Headline figures of the dashboard: counts, refund share, monthly refunds, profit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import elapsed_days, line_sales, month_label, month_start
from basketry.operators.lines import DEFAULT_MARGIN, return_lines

def zero_money():
    return F.lit(0).cast("decimal(38,4)")


def _margin(margin: Decimal | float | Column) -> Column:
    return margin if isinstance(margin, Column) else F.lit(Decimal(str(margin)))


def overview_counts(window: DataFrame) -> DataFrame:
    """Exact distinct customers (non-null) and distinct stock codes."""
    return window.agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("stock_code").alias("product_count"),
    )


def approx_overview_counts(window: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the same two counts (relative error about ``rsd``).

    Each task keeps a fixed-size sketch, so no shuffle of distinct values is
    needed however large the window is.
    """
    return window.agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customer_count_estimate"),
        F.approx_count_distinct("stock_code", rsd).cast("double").alias("product_count_estimate"),
    )


def _is_refund() -> Column:
    return (F.col("quantity") < 0) | F.col("invoice_no").startswith("C")


def refund_share(window: DataFrame) -> DataFrame:
    """Distinct invoices, distinct invoices with a refund line, and their percentage."""
    agg = window.agg(
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count_distinct(F.when(_is_refund(), F.col("invoice_no"))).alias("refund_orders"),
    )
    return agg.withColumn(
        "refund_pct",
        F.try_divide((F.col("refund_orders") * 100).cast("double"), F.col("total_orders").cast("double")))


def monthly_refunds(window: DataFrame) -> DataFrame:
    """Return lines (negative quantity) per calendar month; months without any are absent."""
    return (return_lines(window)
            .groupBy(month_start("invoice_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("refund_count"))
            .select("month", month_label("month").alias("month_label"), "refund_count")
            .orderBy("month"))


def profit_totals(window: DataFrame, margin: Decimal | float | Column = DEFAULT_MARGIN) -> DataFrame:
    """Net sales, cost under a flat margin, and profit; exact decimals inside."""
    sales = line_sales()
    agg = window.agg(
        F.coalesce(F.sum(sales), zero_money()).alias("sales"),
        F.coalesce(F.sum(sales * (F.lit(1) - _margin(margin))), zero_money()).alias("cost"),
    )
    return agg.select(
        F.col("sales").cast("double").alias("total_sales"),
        F.col("cost").cast("double").alias("total_cost"),
        (F.col("sales") - F.col("cost")).cast("double").alias("total_profit"),
    )


def dashboard_overview(lines: DataFrame, window: DataFrame,
                       margin: Decimal | float | Column = DEFAULT_MARGIN) -> DataFrame:
    """Every headline number of the descriptive dashboard in one row.

    The line-level figures come from one aggregate over the window; the
    per-customer means from one aggregate over the customer table, which is
    itself a single grouped pass (first/last time, invoices, net sales).
    """
    sales = line_sales()
    headline = window.agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("stock_code").alias("product_count"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count_distinct(F.when(_is_refund(), F.col("invoice_no"))).alias("refund_orders"),
        F.coalesce(F.sum(sales), zero_money()).alias("sales"),
        F.coalesce(F.sum(sales * (F.lit(1) - _margin(margin))), zero_money()).alias("cost"),
        F.max("invoice_ts").alias("anchor"),
    )
    customers = window.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.coalesce(F.sum(sales), zero_money()).alias("monetary"),
    )
    anchor = window.select(F.max("invoice_ts")).scalar()
    n = F.count(F.lit(1))
    means = customers.agg(
        F.avg(elapsed_days("last_ts", "first_ts")).alias("avg_active_days"),
        F.avg(elapsed_days(anchor, F.col("last_ts"))).alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        (F.sum("monetary").cast("double") / F.nullif(n, F.lit(0))).alias("avg_monetary"),
    )
    bounds = lines.agg(F.min("invoice_ts").alias("min_ts"), F.max("invoice_ts").alias("max_ts"))
    # Each one-row aggregate enters as a struct-valued scalar subquery, so the
    # three are combined without any join.
    one = bounds.select(
        "min_ts", "max_ts",
        headline.select(F.struct(*headline.columns)).scalar().alias("h"),
        means.select(F.struct(*means.columns)).scalar().alias("m"),
    ).select("min_ts", "max_ts", "h.*", "m.*")
    return one.select(
        "min_ts", "max_ts", "customer_count", "product_count", "avg_active_days",
        "total_orders", "refund_orders",
        F.try_divide((F.col("refund_orders") * 100).cast("double"),
                     F.col("total_orders").cast("double")).alias("refund_pct"),
        F.col("sales").cast("double").alias("total_sales"),
        F.col("cost").cast("double").alias("total_cost"),
        (F.col("sales") - F.col("cost")).cast("double").alias("total_profit"),
        "avg_recency", "avg_frequency", "avg_monetary",
    )
