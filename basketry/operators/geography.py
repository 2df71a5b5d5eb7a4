"""Country tables.  Country text is compared exactly: case and trailing spaces matter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import line_sales
from basketry.operators.ranking import top_n


def _countried(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("country").isNotNull())


def country_line_counts(window: DataFrame) -> DataFrame:
    """Lines (not invoices) per country."""
    return _countried(window).groupBy("country").agg(F.count(F.lit(1)).alias("line_count"))


def top_countries(counts: DataFrame, n: int = 5) -> DataFrame:
    return top_n(counts, [F.col("line_count").desc(), F.col("country").asc()], n,
                 ["country", "line_count"])


def bottom_countries(counts: DataFrame, n: int = 5) -> DataFrame:
    return top_n(counts, [F.col("line_count").asc(), F.col("country").asc()], n,
                 ["country", "line_count"])


def _located(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "country", "latitude", "longitude")


def country_points(counts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Line counts with map coordinates; countries that cannot be located are dropped."""
    return counts.join(_located(gazetteer), "country").select(
        "country", "line_count", "latitude", "longitude")


def country_scorecard(window: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Lines, invoices, customers, net sales, return lines and coordinates per country."""
    agg = _countried(window).groupBy("country").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.coalesce(F.sum(line_sales()), F.lit(0).cast("decimal(38,4)")).cast("double").alias("total_sales"),
        F.count_if(F.col("quantity") < 0).alias("return_line_count"),
    )
    return agg.join(_located(gazetteer), "country", "left").select(
        "country", "line_count", "invoice_count", "customer_count", "total_sales",
        "return_line_count", "latitude", "longitude")
