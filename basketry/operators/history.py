"""What customers do over time: retention, time between purchases, matched returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import elapsed_days, month_start
from basketry.operators.lines import purchase_lines, return_lines


def customer_purchases(window: DataFrame) -> DataFrame:
    """Purchase lines of known customers; returns are not purchases."""
    return purchase_lines(window).filter(F.col("customer_id").isNotNull())


def cohort_retention(window: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy again in every later month.

    Months in which nobody of a cohort bought are kept with 0.  Each customer is reduced to
    the set of their active months, so what follows the first shuffle is small.
    """
    customers = (customer_purchases(window).groupBy("customer_id")
                 .agg(F.collect_set(month_start("invoice_ts")).alias("months")))
    active = (customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n")))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"), F.max("month").alias("latest"))
    # One row per cohort is left: the latest month of all cohorts is found among those few rows.
    last = F.max("latest").over(Window.partitionBy(F.lit(0)))
    later = (cohorts.withColumn("last", last).filter("cohort_month < last")
             .withColumn("month", F.explode(F.expr("sequence(add_months(cohort_month, 1), last, interval 1 month)"))))
    size = F.col("by_month")[F.col("cohort_month")]
    buyers = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return later.select(
        "cohort_month", "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        size.alias("cohort_size"), buyers.alias("active_customers"),
        (buyers / size).alias("retention"))


def repeat_purchase_intervals(window: DataFrame) -> DataFrame:
    """How many whole days pass between a customer's consecutive purchase invoices.

    Purchases are put in order within a customer's month, and the months then linked by their
    first and last purchase, so that one very busy account is spread over many tasks.
    """
    purchases = (customer_purchases(window).groupBy("customer_id", "invoice_no")
                 .agg(F.min("invoice_ts").alias("ts")).withColumn("month", month_start("ts")))
    in_month = Window.partitionBy("customer_id", "month").orderBy("ts")
    within = purchases.select("customer_id", elapsed_days("ts", F.lag("ts").over(in_month)).alias("interval_days"))
    months = purchases.groupBy("customer_id", "month").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    between = months.select("customer_id", elapsed_days("first", F.lag("last").over(by_month)).alias("interval_days"))
    lengths = (within.unionByName(between).filter(F.col("interval_days").isNotNull())
               .groupBy("interval_days").agg(F.count(F.lit(1)).alias("interval_count"),
                                             F.count_distinct("customer_id").alias("customer_count")))
    # At most one row per day of the data's span is left.
    everything = Window.partitionBy(F.lit(0))
    upto = everything.orderBy("interval_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lengths.withColumn("cumulative_share", F.sum("interval_count").over(upto)
                              / F.sum("interval_count").over(everything))


def match_returns(window: DataFrame) -> DataFrame:
    """Each return with the customer's latest earlier purchase of that product on another invoice.

    A return is all negative lines of one customer, invoice and stock code.  Returns and purchases
    of a customer and product run through one ordered pass that carries the latest purchase along,
    and the latest one of a different invoice than that, so no return is paired with every purchase.
    """
    known = window.filter(F.col("customer_id").isNotNull())
    keys = ["customer_id", "stock_code", "invoice_no"]
    returns = return_lines(known).groupBy(*keys).agg(
        F.min("invoice_ts").alias("ts"), (-F.sum("quantity")).alias("returned_units"))
    bought = known.filter("quantity > 0").select(*keys, F.col("invoice_ts").alias("ts")).distinct()
    events = returns.unionByName(bought, allowMissingColumns=True)

    is_return = F.col("returned_units").isNotNull()
    in_time = Window.partitionBy("customer_id", "stock_code").orderBy("ts", is_return, F.col("invoice_no").desc())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    purchase = F.when(~is_return, F.struct("invoice_no", "ts"))
    before = F.last(purchase, ignorenulls=True).over(earlier)
    carried = (events.withColumn("before", before)
               .withColumn("latest", F.last(purchase, ignorenulls=True).over(so_far))
               .withColumn("other", F.last(F.when(~is_return & (F.col("before.invoice_no") != F.col("invoice_no")),
                                                  F.col("before")), ignorenulls=True).over(so_far)))
    match = F.when(F.col("latest.invoice_no") != F.col("invoice_no"), F.col("latest")).otherwise(F.col("other"))
    return carried.filter(is_return).withColumn("match", match).select(
        "customer_id", "invoice_no", "stock_code", F.col("ts").alias("return_ts"), "returned_units",
        F.col("match.invoice_no").alias("purchase_invoice_no"), F.col("match.ts").alias("purchase_ts"),
        elapsed_days("ts", "match.ts").alias("days_to_return"))
