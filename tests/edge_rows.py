"""Hand-made invoice lines covering the semantic edge cases (made up for the tests)."""

from basketry.sources import RAW_SCHEMA, type_invoice_lines

# invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
EDGE_ROWS = [
    ("1001", "A1", "MUG", 12, "2021-01-01 23:00:00", 2.50, 1, "UK"),
    ("1001", "B2", "LAMP", 2, "2021-01-01 23:00:00", 10.00, 1, "UK"),
    ("1002", "A1", "MUG", 8, "2021-01-02 01:00:00", 2.50, 1, "UK"),
    ("1003", "A9", "MUG", 4, "2021-01-15 12:00:00", 2.50, 2, "FR"),
    ("C1004", "A9", "MUG", -4, "2021-02-01 09:00:00", 2.50, 2, "FR"),
    ("1005", "D4", "VASE", -1, "2021-04-01 10:00:00", 7.00, 3, "DE"),
    ("C1006", "B2", "LAMP", 1, "2021-04-02 10:00:00", 10.00, 4, "DE"),
    ("1007", "E5", None, 0, "2021-04-05 00:00:00", None, 5, None),
    ("1008", "B2", "LAMP", 3, "2021-04-10 00:00:00", 10.00, None, "UK"),
    ("1009", "A1", "MUG", 5, "2021-04-10 15:00:00", 2.50, 1, "UK"),
    ("C1010", "A1", "MUG", -2, "not-a-date", 2.50, 2, "FR"),
]

START, END = "2021-01-01", "2021-04-10"


def edge_raw(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)


def edge_lines(spark):
    return type_invoice_lines(edge_raw(spark))
