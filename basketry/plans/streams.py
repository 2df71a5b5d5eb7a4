"""Stream reports: run a running aggregate over a folder's invoice lines to completion.

Each call starts a fresh query with its own checkpoint and results table in
the session's shared checkpoint folder, processes everything available
(``availableNow``), and returns the results table in the report's columns.
Production use runs the same aggregates continuously with
:func:`basketry.streaming.running.run_into_table` and a fixed checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.session import checkpoint_dir
from basketry.streaming import running as RUN
from basketry.streaming.keyed_table import KeyedTable


def line_source(folder: str) -> str:
    """Stream source for the folder's invoice lines (a file or a dataset folder).

    A stream takes a single file only as a pattern, so one letter stands in brackets;
    the pattern matches this name and no other.
    """
    return f"{folder.rstrip('/')}/invoice_lines.parque[t]"


def run_stream(spark: SparkSession, aggregate: DataFrame, keys: list[str], name: str,
               base: str | None = None) -> KeyedTable:
    """Run ``aggregate`` until the source is drained; return its results table."""
    root = (base or f"{checkpoint_dir(spark)}/streams/{name}-{uuid.uuid4().hex}").rstrip("/")
    table = KeyedTable(spark, f"{root}/table", keys)
    query = RUN.run_into_table(aggregate, table, f"{root}/checkpoint")
    query.awaitTermination()
    return table


def _finished(spark: SparkSession, table: KeyedTable, schema: str) -> DataFrame:
    df = table.read()
    return df if df is not None else spark.createDataFrame([], schema)


def stream_country_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    agg = RUN.country_line_counts(RUN.invoice_line_stream(spark, line_source(folder)))
    table = run_stream(spark, agg, ["country"], "country_line_counts")
    return _finished(spark, table, "country string, line_count bigint").select("country", "line_count")


def stream_product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    agg = RUN.product_return_rates(RUN.invoice_line_stream(spark, line_source(folder)))
    table = run_stream(spark, agg, ["description"], "product_return_rates")
    return _finished(spark, table, "description string, line_count bigint, return_count bigint, "
                     "return_rate double").select("description", "line_count", "return_count", "return_rate")


def stream_monthly_refunds(spark: SparkSession, folder: str) -> DataFrame:
    agg = RUN.monthly_refunds(RUN.invoice_line_stream(spark, line_source(folder)))
    table = run_stream(spark, agg, ["month"], "monthly_refunds")
    return _finished(spark, table, "month date, month_label string, refund_count bigint").select(
        "month", "month_label", "refund_count")


def stream_rfm(spark: SparkSession, folder: str) -> DataFrame:
    agg = RUN.customer_totals(RUN.invoice_line_stream(spark, line_source(folder)))
    table = run_stream(spark, agg, ["customer_id"], "customer_totals")
    totals = _finished(spark, table, "customer_id bigint, last_ts timestamp_ntz, frequency bigint, "
                       "monetary decimal(38,4)")
    return RUN.rfm_view(totals)
