"""Running aggregates over a stream of raw invoice lines.

Each builder turns the line stream into an update-mode aggregate whose
state lives in the query's checkpoint, so a restart resumes exactly where
the last committed micro-batch ended.  No watermark is used: late lines are
counted in their own month or customer however late they come, which means
state is kept for every key (months, countries, products and customers are
all bounded by the business, not by time).  ``run_into_table`` upserts each
micro-batch's changed keys into a :class:`KeyedTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.columns import elapsed_days, line_sales, month_label, month_start, parse_invoice_ts
from basketry.sources.invoices import RAW_SCHEMA
from basketry.streaming.keyed_table import KeyedTable


def invoice_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw invoice lines read as a stream with the declared schema.

    ``source`` is a folder (or glob) that new Parquet files land in; files are
    taken in arrival order.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def country_line_counts(stream: DataFrame) -> DataFrame:
    return stream.filter(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("line_count"))


def product_return_rates(stream: DataFrame) -> DataFrame:
    return stream.filter(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("quantity") < 0).alias("return_count"),
    ).withColumn("return_rate", F.col("return_count").cast("double") / F.col("line_count").cast("double"))


def monthly_refunds(stream: DataFrame) -> DataFrame:
    ts = parse_invoice_ts("invoice_date")
    return (stream.filter((F.col("quantity") < 0) & ts.isNotNull())
            .groupBy(month_start(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("refund_count"))
            .select("month", month_label("month").alias("month_label"), "refund_count"))


def customer_totals(stream: DataFrame) -> DataFrame:
    """Per customer (null included): latest time, distinct invoices and net sales.

    Distinct invoices are counted by deduplicating (customer, invoice) pairs
    in state, keyed by the pair, so a customer with a large share of all
    invoices never becomes one huge state row.  The null customer's row
    carries the latest time of anonymous lines, which the anchor needs.
    """
    lines = stream.select(
        "customer_id", "invoice_no", parse_invoice_ts("invoice_date").alias("invoice_ts"),
        line_sales(F.col("quantity"), F.col("unit_price").cast("decimal(18,4)")).alias("sales"),
    ).filter(F.col("invoice_ts").isNotNull())
    amounts = lines.select("customer_id", "invoice_ts", "sales", F.lit(0).alias("new_invoice"))
    invoices = lines.dropDuplicates(["customer_id", "invoice_no"]).select(
        "customer_id", F.lit(None).cast("timestamp_ntz").alias("invoice_ts"),
        F.lit(None).cast("decimal(38,4)").alias("sales"), F.lit(1).alias("new_invoice"))
    return amounts.unionByName(invoices).groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.sum("new_invoice").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("sales"), F.lit(0).cast("decimal(38,4)")).alias("monetary"),
    )


def rfm_view(totals: DataFrame) -> DataFrame:
    """RFM from the running customer table; the anchor is its latest time overall."""
    anchor = totals.select(F.max("last_ts")).scalar()
    return totals.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "last_ts", elapsed_days(anchor, F.col("last_ts")).alias("recency"),
        "frequency", F.col("monetary").cast("double").alias("monetary"))


def run_into_table(aggregate: DataFrame, table: KeyedTable, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the aggregate, upserting every micro-batch's changed keys into ``table``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the upsert reads it twice
        try:
            table.upsert(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
