"""Readers for the invoice-line export and the small lookup tables."""

from basketry.sources.invoices import (
    RAW_SCHEMA,
    TYPED_COLUMNS,
    read_invoice_csv,
    read_invoice_lines,
    read_raw_invoice_lines,
    type_invoice_lines,
)
from basketry.sources.lookups import (
    CATEGORY_SCHEMA,
    GAZETTEER_SCHEMA,
    PERSONA_SCHEMA,
    REPORT_WINDOW_SCHEMA,
    read_gazetteer,
    read_product_categories,
    read_report_windows,
    read_segment_personas,
)

__all__ = [
    "CATEGORY_SCHEMA",
    "GAZETTEER_SCHEMA",
    "PERSONA_SCHEMA",
    "RAW_SCHEMA",
    "REPORT_WINDOW_SCHEMA",
    "TYPED_COLUMNS",
    "read_gazetteer",
    "read_invoice_csv",
    "read_invoice_lines",
    "read_product_categories",
    "read_raw_invoice_lines",
    "read_report_windows",
    "read_segment_personas",
    "type_invoice_lines",
]
