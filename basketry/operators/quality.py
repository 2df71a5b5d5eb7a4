"""Data checks on the raw export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import parse_invoice_ts
from basketry.sources.invoices import RAW_SCHEMA

#: The checks, in report order.
CHECKS = [
    "unparsed_time", "null_customer", "null_description", "null_price", "zero_price",
    "negative_price", "negative_quantity", "refund_prefix", "repeated_row",
]


def row_digest(columns: list[str]) -> Column:
    """128 bits of the SHA-256 of all ``columns``: equal for equal rows, nulls included, and different for others.

    Each value's text follows its length, so that no two rows are written alike.
    """
    def written(name: str) -> Column:
        value = F.col(name)
        if name == "unit_price":
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # 0 and -0 are equal
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.substring(F.unhex(F.sha2(F.concat(*map(written, columns)).cast("binary"), 256)), 1, 16)


def invoice_line_quality(raw: DataFrame) -> DataFrame:
    """Rows failing each check, one row per check (all nine, 0 when none fail).

    Repeated rows are all rows minus the distinct ones.  To tell those apart, only a
    digest of each row is shuffled; the other checks are counted where the rows are.
    """
    digests = raw.select(row_digest([f.name for f in RAW_SCHEMA.fields]).alias("digest"))
    distinct = digests.distinct().select(F.count(F.lit(1))).scalar()

    price = F.col("unit_price")
    counts = raw.agg(
        F.count_if(parse_invoice_ts("invoice_date").isNull()).alias("unparsed_time"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("description").isNull()).alias("null_description"),
        F.count_if(price.isNull()).alias("null_price"),
        F.count_if(price == 0).alias("zero_price"),
        F.count_if(price < 0).alias("negative_price"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("invoice_no").startswith("C")).alias("refund_prefix"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("repeated_row", F.col("rows") - distinct).drop("rows")
    return counts.unpivot([], CHECKS, "check", "bad_rows")
