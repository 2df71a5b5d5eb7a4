"""Scalar column functions.

These are the few places where the obvious Spark function gives a different
answer from the one the dashboard needs, so each is written once here:

* time text is parsed strictly and as a zone-less time;
* elapsed days are whole 24-hour periods, not calendar-date differences;
* rounding is half to even on the binary value (or on the shortest decimal
  text for money, as currency display does);
* money is summed as an exact decimal and only turned into a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Exact type for unit prices; sums of sales use DECIMAL(38, 4).
MONEY = DecimalType(18, 4)

#: The only accepted time layout: ``yyyy-MM-dd HH:mm:ss`` with optional white
#: space around it.  Anything else (day-first, no seconds, date only, ``n/a``)
#: is rejected before the cast, because a plain cast would accept some of them.
TIME_TEXT_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_ts(text: Column | str, layout: str | None = None) -> Column:
    """Parse invoice time text into TIMESTAMP_NTZ; bad or impossible text gives null.

    The cast to TIMESTAMP_NTZ never consults the session time zone, so a time
    inside a daylight-saving gap keeps its wall-clock value.  ``layout`` is a Spark
    datetime pattern, such as ``d/M/yyyy H:mm``, for exports that write times otherwise.
    """
    if layout is not None:
        # A CSV field is the one place where Spark parses a zone-less time by pattern and gives null for bad text.
        return F.from_csv(F.regexp_replace(_col(text), r"^\s+|\s+$", ""), F.lit("ts timestamp_ntz"),
                          {"timestampNTZFormat": layout, "sep": "\u0001", "quote": ""})["ts"]
    # No match extracts '', which try_cast turns into null like any bad text.
    return F.regexp_extract(_col(text), TIME_TEXT_PATTERN, 1).try_cast("timestamp_ntz")


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down.

    23:00 to 01:00 the next day is 0 days.  Works on TIMESTAMP_NTZ, where the
    difference is a day-time interval whose DAY field is exactly this count
    for non-negative differences.
    """
    return F.extract(F.lit("DAY"), _col(later) - _col(earlier)).cast("bigint")


def line_sales(quantity: Column | str = "quantity",
               unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price as an exact decimal, sign kept (null price gives null)."""
    return _col(quantity).cast("decimal(20,0)") * _col(unit_price)


def money_to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale by 10^places, round half to even, unscale (0.25 -> 0.2, 1.015 -> 1.01)."""
    factor = float(10 ** places)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def round_decimal_text(c: Column | str, places: int) -> Column:
    """Half-even rounding of a double's shortest decimal text (1.015 -> 1.02)."""
    return F.bround(_col(c), places)


def short_id(c: Column | str, width: int = 8) -> Column:
    """First ``width`` characters of an integer id written in decimal."""
    return F.substring(_col(c).cast("bigint").cast("string"), 1, width)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a zone-less time, as a DATE."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_label(month: Column | str) -> Column:
    """Full English month name and four-digit year, e.g. ``April 2024``."""
    return F.date_format(_col(month), "MMMM yyyy")
