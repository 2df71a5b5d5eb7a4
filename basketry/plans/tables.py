"""Where each input table lives inside a data folder, and cached readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import (
    read_gazetteer,
    read_invoice_lines,
    read_product_categories,
    read_report_windows,
    read_segment_personas,
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoice lines of ``folder`` (parsed lazily from the raw export)."""
    return read_invoice_lines(spark, table_path(folder, "invoice_lines"))


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_gazetteer(spark, table_path(folder, "gazetteer"))


def segment_personas(spark: SparkSession, folder: str) -> DataFrame:
    return read_segment_personas(spark, table_path(folder, "segment_personas"))


def report_windows(spark: SparkSession, folder: str) -> DataFrame:
    return read_report_windows(spark, table_path(folder, "report_windows"))


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_product_categories(spark, table_path(folder, "product_categories"))
