"""Line-level operators: data extent, the dashboard's date window, line filters.

The date window keeps ``start 00:00 <= invoice_ts <= end 00:00``: the end
bound is the end *date* at midnight, so later lines on the last day are out
(``whole_end_day=True`` keeps the whole last day).  Null times never match.
The default range runs from the earliest to the latest parsed date; it is
planned as scalar subqueries, so no driver round trip or join is needed and
Spark merges the two bounds into one aggregate.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import line_sales

DEFAULT_MARGIN = Decimal("0.30")

DateLike = _dt.date | str | Column


def _as_date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def date_bounds(lines: DataFrame) -> DataFrame:
    """One row: earliest and latest parsed time and their calendar dates."""
    return lines.agg(
        F.min("invoice_ts").alias("min_ts"),
        F.max("invoice_ts").alias("max_ts"),
    ).select(
        "min_ts",
        "max_ts",
        F.col("min_ts").cast("date").alias("default_start"),
        F.col("max_ts").cast("date").alias("default_end"),
    )


def default_range(lines: DataFrame) -> tuple[Column, Column]:
    """Lazy start and end dates of the whole data, as scalar-subquery columns."""
    start = lines.select(F.min("invoice_ts").cast("date")).scalar()
    end = lines.select(F.max("invoice_ts").cast("date")).scalar()
    return start, end


def in_range(ts: Column, lo_date: Column, hi_date: Column, whole_end_day: bool = False,
             pushable: bool = True) -> Column:
    """``lo 00:00 <= ts <= hi 00:00`` (or ``< hi + 1 day`` with ``whole_end_day``).

    With ``pushable`` the test is two comparisons, which a Parquet scan of a
    typed table can use to skip row groups.  Otherwise it is written as
    ``|ts - mid| <= half`` so that a computed ``ts`` (such as text parsed on
    the fly) is evaluated once per row instead of twice; the two forms are
    equal because the range is whole days, so ``half`` is a whole number of
    half days.
    """
    lo = lo_date.cast("timestamp_ntz")
    if whole_end_day:
        return (ts >= lo) & (ts < F.date_add(hi_date, 1).cast("timestamp_ntz"))
    hi = hi_date.cast("timestamp_ntz")
    if pushable:
        return (ts >= lo) & (ts <= hi)
    half = (hi - lo) / 2
    return F.abs(ts - (lo + half)) <= half


def filter_dates(lines: DataFrame, start: DateLike | None = None,
                 end: DateLike | None = None, whole_end_day: bool = False) -> DataFrame:
    """Keep lines with ``start 00:00 <= invoice_ts <= end 00:00``.

    ``start`` / ``end`` default to the data's own first and last dates.  With
    literal dates and a typed Parquet table the bounds reach the scan as
    pushed filters.
    """
    default_start, default_end = (None, None)
    if start is None or end is None:
        default_start, default_end = default_range(lines)
    lo = _as_date(start) if start is not None else default_start
    hi = _as_date(end) if end is not None else default_end
    literal = all(v is not None and not isinstance(v, Column) for v in (start, end))
    # Stored lines are partitioned by month: their time is no computed column, and whole months fall away.
    stored = "month" in lines.columns
    if stored:
        lines = lines.filter(F.col("month").between(F.trunc(lo, "month"), F.trunc(hi, "month")))
    return lines.filter(in_range(F.col("invoice_ts"), lo, hi, whole_end_day, pushable=literal or stored))


def window_lines(lines: DataFrame) -> DataFrame:
    """The default dashboard window: first to last date, midnight cut on the last day."""
    return filter_dates(lines)


def refund_lines(lines: DataFrame) -> DataFrame:
    """Negative quantity, or an invoice number starting with capital ``C``."""
    return lines.filter((F.col("quantity") < 0) | F.col("invoice_no").startswith("C"))


def return_lines(lines: DataFrame) -> DataFrame:
    """Negative quantity only; the invoice prefix is ignored."""
    return lines.filter(F.col("quantity") < 0)


def purchase_lines(lines: DataFrame, min_quantity: int = 0) -> DataFrame:
    """Quantity at or above ``min_quantity`` (zero-quantity lines are kept)."""
    return lines.filter(F.col("quantity") >= F.lit(min_quantity))


def with_sales(lines: DataFrame, name: str = "sales") -> DataFrame:
    """Add quantity x unit price as an exact decimal (null price gives null)."""
    return lines.withColumn(name, line_sales())


def _margin_column(margin: Decimal | float | Column) -> Column:
    if isinstance(margin, Column):
        return margin
    return F.lit(Decimal(str(margin))).cast("decimal(10,4)")


def line_sales_cost(lines: DataFrame, margin: Decimal | float | Column = DEFAULT_MARGIN) -> DataFrame:
    """Add each line's sales value and its assumed cost ``sales x (1 - margin)``, as doubles."""
    sales = line_sales()
    cost = sales * (F.lit(1) - _margin_column(margin))
    return lines.select(*lines.columns, sales.cast("double").alias("sales"),
                        cost.cast("double").alias("cost"))
