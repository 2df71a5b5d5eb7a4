"""The invoice-line export: declared schema, strict time parsing, typed lines.

Every analytic reads the *typed* lines::

    invoice_no STRING, stock_code STRING, description STRING, quantity BIGINT,
    invoice_ts TIMESTAMP_NTZ, unit_price DECIMAL(18,4), customer_id BIGINT,
    country STRING

Typing keeps every row: repeated lines stay, text is not trimmed or
re-cased, and a time that cannot be parsed becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from basketry.functions.columns import MONEY, parse_invoice_ts

#: Columns of the raw export as the order system writes them.
RAW_SCHEMA = StructType([
    StructField("invoice_no", StringType()),
    StructField("stock_code", StringType()),
    StructField("description", StringType()),
    StructField("quantity", LongType()),
    StructField("invoice_date", StringType()),
    StructField("unit_price", DoubleType()),
    StructField("customer_id", LongType()),
    StructField("country", StringType()),
])

TYPED_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country",
]

#: CamelCase header names of the spreadsheet-style CSV export, mapped to ours.
CSV_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}


def _require_columns(found: list[str], source: str) -> None:
    missing = [f.name for f in RAW_SCHEMA.fields if f.name not in found]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")


def read_raw_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet export with the declared schema.

    The file's own schema is checked first (footer metadata only), because a
    declared read schema would silently fill a missing column with nulls.
    """
    _require_columns(spark.read.parquet(path).columns, path)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def type_invoice_lines(raw: DataFrame, time_layout: str | None = None) -> DataFrame:
    """Turn raw export rows into typed lines, one output row per input row."""
    return raw.select(
        "invoice_no",
        "stock_code",
        "description",
        F.col("quantity").cast("bigint").alias("quantity"),
        parse_invoice_ts("invoice_date", time_layout).alias("invoice_ts"),
        F.col("unit_price").cast(MONEY).alias("unit_price"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "country",
    )


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Typed lines straight from the raw Parquet export (lazy)."""
    return type_invoice_lines(read_raw_invoice_lines(spark, path))


def read_invoice_csv(spark: SparkSession, path: str, time_layout: str | None = None,
                     line_breaks: bool = True) -> DataFrame:
    """Typed lines from a headed UTF-8 CSV export, a file or a folder of them.

    Columns are found by name, in snake_case or as the spreadsheet export writes them.  A quoted
    field may hold commas, doubled quotes, backslashes and line breaks, and keeps its outer
    spaces; empty fields are null.  In files whose lines end in CR LF, so do line breaks inside
    fields, and there they become LF.  Every field is read as text first and cast with
    ``try_cast``, so a bad number becomes null instead of failing the job.  Customer ids written
    as ``17850.0`` (a float export) are read through a decimal.  ``time_layout`` states how
    times are written, such as ``dd/MM/yyyy HH:mm``, if not as ``yyyy-MM-dd HH:mm:ss``.

    A file with line breaks inside fields can only be read by one task, so a large export should
    come in many files.  If no field has any, ``line_breaks=False`` lets tasks share a file.
    """
    text = (spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
            .option("inferSchema", False).csv(path))
    renamed = text.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(CSV_HEADERS.get(c, c)) for c in text.columns])
    _require_columns(renamed.columns, path)
    raw = renamed.select(
        "invoice_no", "stock_code", "description",
        F.col("quantity").try_cast("decimal(20,0)").cast("bigint").alias("quantity"),
        "invoice_date",
        F.col("unit_price").try_cast("double").alias("unit_price"),
        F.col("customer_id").try_cast("decimal(20,0)").cast("bigint").alias("customer_id"),
        "country",
    )
    return type_invoice_lines(raw, time_layout)
