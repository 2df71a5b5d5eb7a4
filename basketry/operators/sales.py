"""Sales by month, by merchandising category, and by products bought together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import line_sales, month_start
from basketry.operators.lines import default_range, in_range, purchase_lines
from basketry.operators.products import zero_money
from basketry.operators.together import counted_together, product_numbers
from basketry.session import reliable_checkpoint

UNCATEGORISED = "Uncategorised"


def monthly_sales(window: DataFrame) -> DataFrame:
    """Net sales, invoices and customers per month and country, and per month for all countries.

    The rows for all countries have a null country.  Growth compares with the calendar month
    directly before and is null where that month is missing or had no positive sales.
    """
    dated = window.select(month_start("invoice_ts").alias("month"), "country", "invoice_no", "customer_id",
                          line_sales().alias("sales"))
    totals = (dated.groupingSets([["month", "country"], ["month"]], "month", "country")
              .agg(F.grouping("country").alias("all_countries"),
                   F.coalesce(F.sum("sales"), zero_money()).cast("double").alias("net_sales"),
                   F.count_distinct("invoice_no").alias("invoice_count"),
                   F.count_distinct("customer_id").alias("customer_count"))
              .filter("all_countries = 1 or country is not null"))
    before = Window.partitionBy("country").orderBy("month")
    previous = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("net_sales").over(before))
    return totals.withColumn("previous", previous).select(
        "month", "country", "net_sales", "invoice_count", "customer_count",
        F.when(F.col("previous") > 0, (F.col("net_sales") - F.col("previous")) / F.col("previous"))
        .alias("sales_growth"))


def category_report(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, customers and return rate per merchandising category.

    Sales figures cover the default date range, return rates all lines.  Products without a
    category count as ``Uncategorised``.
    """
    start, end = default_range(lines)
    inside = in_range(F.col("invoice_ts"), start, end, pushable=False)
    named = lines.join(categories.select("stock_code", "category"), "stock_code", "left").select(
        F.coalesce("category", F.lit(UNCATEGORISED)).alias("category"), "quantity", "customer_id",
        line_sales().alias("sales"), inside.alias("inside"))
    report = named.groupBy("category").agg(
        F.coalesce(F.sum(F.when(F.col("inside"), F.col("quantity"))), F.lit(0)).alias("net_quantity"),
        F.coalesce(F.sum(F.when(F.col("inside"), F.col("sales"))), zero_money()).cast("double").alias("total_sales"),
        F.count_distinct(F.when(F.col("inside"), F.col("customer_id"))).alias("customer_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("quantity") < 0).alias("return_count"))
    everything = F.sum("total_sales").over(Window.partitionBy(F.lit(0)))
    return report.withColumn("everything", everything).select(
        "category", "net_quantity", "total_sales",
        F.try_divide("total_sales", "everything").alias("sales_share"),
        "customer_count", "line_count", "return_count",
        (F.col("return_count") / F.col("line_count")).alias("return_rate"))


def basket_pairs(window: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Products found together on more than ``min_baskets`` invoices, with support, confidence and lift.

    A pair cannot be more frequent than its products, so rarer products leave the baskets
    before pairs are counted.
    """
    items = purchase_lines(window).filter("invoice_no is not null and description is not null").select("invoice_no", "description")
    often = items.groupBy("description").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > min_baskets)
    numbered = product_numbers(often.select("description"))
    baskets = reliable_checkpoint(items.join(F.broadcast(numbered), "description", "left").groupBy("invoice_no")
                                  .agg(F.collect_set("product").alias("products")).select("products"))
    n = baskets.count()
    counts = reliable_checkpoint(counted_together(baskets, numbered.count(), lambda counts: np.nonzero(counts > min_baskets)))
    product = counts.filter("product = other").join(numbered, "product")
    a = product.select("product", F.col("description").alias("product_a"), F.col("baskets").alias("n_a"))
    b = product.select(F.col("product").alias("other"), F.col("description").alias("product_b"), F.col("baskets").alias("n_b"))
    pairs = counts.filter("product < other").join(F.broadcast(a), "product").join(F.broadcast(b), "other")
    together = F.col("baskets")
    return pairs.select(
        "product_a", "product_b", together.alias("basket_count"), (together / n).alias("support"),
        (together / F.col("n_a")).alias("confidence_ab"), (together / F.col("n_b")).alias("confidence_ba"),
        (together / F.col("n_a") / (F.col("n_b") / n)).alias("lift"))
