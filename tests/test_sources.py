"""Readers: declared schema, missing columns, CSV round trip."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import rfm as R
from basketry.operators.lines import filter_dates
from basketry.operators.overview import approx_overview_counts, overview_counts
from basketry.operators.lines import window_lines
from basketry.plans import jobs
from basketry.plans import tables as T
from basketry.sources import read_invoice_csv, read_raw_invoice_lines
from edge_rows import END, START, edge_lines, edge_raw

CAMEL = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def test_edge_rows_survive_a_csv_round_trip(spark, scratch):
    raw = edge_raw(spark)
    # Write with the spreadsheet export's CamelCase headers and float-looking customer ids.
    text = raw.select([F.col(c).cast("string").alias(h) for c, h in zip(raw.columns, CAMEL)]).withColumn(
        "CustomerID", F.concat(F.col("CustomerID"), F.lit(".0")))
    path = os.path.join(scratch, "lines_csv")
    text.coalesce(1).write.option("header", True).csv(path)
    back = read_invoice_csv(spark, path)
    assert sorted(back.collect(), key=repr) == sorted(edge_lines(spark).collect(), key=repr)
    got = {r.customer_id: r.monetary for r in R.rfm(filter_dates(back, START, END)).collect()}
    assert got == {1: 70.0, 2: 0.0, 3: -7.0, 4: 10.0, 5: 0.0}


#: Fields that a careless reader breaks, made up for the tests.
HARD_TEXT = ['a, b', 'say "hi"', '"', "back\\slash\\", "two\nlines", "old\rmac", "dos\r\nlines", "  outer  ", "CAFÉ 字", "#1", "", None]


def _exported(path, times, headers=CAMEL, line_end="\n"):
    """Write one CSV line per hard text, its time in turn from ``times``."""
    import csv
    with open(path, "w", encoding="utf-8", newline="") as file:
        out = csv.writer(file, lineterminator=line_end)
        out.writerow(headers)
        for i, text in enumerate(HARD_TEXT):
            row = dict(zip(CAMEL, [i, "A1", text, -3 if i else "many", times[i % len(times)], 2.55, f"{i}.0", text]))
            out.writerow([row[h] for h in headers])


def test_hard_text_survives_in_any_column_order(spark, scratch):
    for headers, line_end in ((CAMEL, "\n"), (CAMEL[::-1], "\n"), (CAMEL, "\r\n")):
        path = os.path.join(scratch, f"{headers[0]}{len(line_end)}.csv")
        _exported(path, ["2024-01-31 14:05:00"], headers, line_end)
        expected = [text.replace(line_end, "\n") if text else None for text in HARD_TEXT]
        rows = {int(r.invoice_no): r for r in read_invoice_csv(spark, path).collect()}
        assert [rows[i].description for i in range(len(HARD_TEXT))] == expected
        assert [rows[i].country for i in range(len(HARD_TEXT))] == expected
        assert rows[0].quantity is None and rows[1].quantity == -3 and rows[7].customer_id == 7
        assert str(rows[0].unit_price) == "2.5500" and rows[0].invoice_ts == dt.datetime(2024, 1, 31, 14, 5)


def test_stated_time_layout(spark, scratch):
    times = {" 31/01/2024 14:05 ": dt.datetime(2024, 1, 31, 14, 5), "30/02/2023 09:00": None, "1/02/2023 09:00": None,
             "2023-02-01 09:00:00": None, "n/a": None, '"31/01/2024 14:05"': None, "31/01/2024 14:05:00": None,
             # Clocks in New York skip this hour; a time without a zone exists all the same.
             "10/03/2024 02:30": dt.datetime(2024, 3, 10, 2, 30)}
    path = os.path.join(scratch, "times.csv")
    _exported(path, list(times))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            rows = {int(r.invoice_no): r.invoice_ts for r in read_invoice_csv(spark, path, "dd/MM/yyyy HH:mm").collect()}
            assert [rows[i] for i in range(len(times))] == list(times.values())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_job_publishes_lines_and_reports_lost_times(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    _exported(path, ["31/01/2024 14:05", "n/a", None])
    stats = jobs.load_invoice_csv(spark, path, os.path.join(scratch, "out"), "dd/MM/yyyy HH:mm")
    assert stats == {"rows": 12, "null_times": 8}
    assert jobs.read_typed_lines(spark, os.path.join(scratch, "out")).where("invoice_ts = '2024-01-31 14:05:00'").count() == 4


def test_csv_without_a_column_fails(spark, scratch):
    path = os.path.join(scratch, "narrow.csv")
    _exported(path, ["n/a"], CAMEL[:-1])
    with pytest.raises(ValueError, match="country"):
        read_invoice_csv(spark, path)


def test_missing_column_fails(spark, scratch):
    path = os.path.join(scratch, "broken")
    edge_raw(spark).drop("country").write.parquet(path)
    with pytest.raises(ValueError, match="country"):
        read_raw_invoice_lines(spark, path)


def test_typing_keeps_every_row(spark, small_folder):
    raw = read_raw_invoice_lines(spark, T.table_path(small_folder, "invoice_lines"))
    assert T.invoice_lines(spark, small_folder).count() == raw.count()


def test_approximate_counts_within_five_percent(spark, medium_folder):
    window = window_lines(T.invoice_lines(spark, medium_folder))
    exact = overview_counts(window).collect()[0]
    approx = approx_overview_counts(window).collect()[0]
    assert abs(approx.customer_count_estimate - exact.customer_count) <= 0.05 * exact.customer_count
    assert abs(approx.product_count_estimate - exact.product_count) <= 0.05 * exact.product_count
