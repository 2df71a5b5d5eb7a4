"""Top-n helper shared by every leaderboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column in front.

    ``orderBy(...).limit(n)`` plans as a partial top-n per partition followed by
    one merge of at most ``n`` rows per partition, so the input is never fully
    sorted; the rank is then numbered over those ``n`` rows only.
    """
    picked = df.orderBy(*order).limit(n)
    ranked = picked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols = columns if columns is not None else df.columns
    return ranked.select("rank", *cols)
