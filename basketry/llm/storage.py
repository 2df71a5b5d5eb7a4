"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.session import checkpoint_dir

#: Bytes, before compression, that one bucket holds.
BUCKET_BYTES = 32 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other run uses, inside ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then start from files: a lost executor repeats a read, not the
    work before it, and every reader sees the same rows.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def filed(df: DataFrame, key: str, size: int, name: str) -> DataFrame:
    """Write ``df`` in buckets of ``key``, one for so much of its ``size`` in bytes, so that joins and groups by it move no row."""
    spark = df.sparkSession
    # With fewer buckets than shuffle partitions, a join would deal the rows out again.
    buckets = min(100_000, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1))
    table = f"{name}_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", new_folder(spark, name)).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name: the files are the table's own folder, and are still read
    return found
