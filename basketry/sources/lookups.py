"""Small fixed lookup tables: country coordinates, product categories, personas, saved requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

GAZETTEER_SCHEMA = StructType([
    StructField("country", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

CATEGORY_SCHEMA = StructType([
    StructField("stock_code", StringType()),
    StructField("category", StringType()),
])

PERSONA_SCHEMA = StructType([
    StructField("cluster_rank", IntegerType()),
    StructField("persona", StringType()),
    StructField("action", StringType()),
])

REPORT_WINDOW_SCHEMA = StructType([
    StructField("window_id", LongType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("n_clusters", IntegerType()),
    StructField("label", StringType()),
])


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    found = spark.read.parquet(path).columns
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, GAZETTEER_SCHEMA)


def read_product_categories(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CATEGORY_SCHEMA)


def read_segment_personas(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PERSONA_SCHEMA)


def read_report_windows(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, REPORT_WINDOW_SCHEMA)
