"""Column expressions shared by the operators.  All run inside the JVM."""

from basketry.functions.columns import (
    MONEY,
    elapsed_days,
    line_sales,
    money_to_double,
    month_label,
    month_start,
    parse_invoice_ts,
    round_decimal_text,
    round_half_even,
    short_id,
)

__all__ = [
    "MONEY",
    "elapsed_days",
    "line_sales",
    "money_to_double",
    "month_label",
    "month_start",
    "parse_invoice_ts",
    "round_decimal_text",
    "round_half_even",
    "short_id",
]
