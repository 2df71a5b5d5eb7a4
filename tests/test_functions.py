"""Column functions: strict time parsing, whole days, rounding, short ids."""

import datetime as dt


from basketry.functions import elapsed_days, parse_invoice_ts, round_decimal_text, round_half_even, short_id


def test_parse_is_strict_and_lenient_about_spaces(spark):
    texts = [" 2023-01-02 09:00:00 ", "2023-02-30 09:00:00", "31/01/2024 14:05", "", "n/a", None,
             "2023-1-2 9:00:00", "2023-01-02", "2023-01-02T09:00:00", "\t2024-02-29 10:29:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_invoice_ts("t")).collect()]
    assert got[0] == dt.datetime(2023, 1, 2, 9, 0)
    assert got[1:9] == [None] * 8
    assert got[9] == dt.datetime(2024, 2, 29, 10, 29)


def test_parse_keeps_wall_clock_in_a_daylight_saving_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
        assert df.select(parse_invoice_ts("t")).collect()[0][0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_takes_a_stated_layout_outside_utc(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = [" 10/3/2024 2:30", "31/12/2023 14:05", "31/2/2024 9:00", "2024-03-10 02:30:00", "n/a", "", None]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(parse_invoice_ts("t", "d/M/yyyy H:mm")).collect()]
        assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2023, 12, 31, 14, 5)] + [None] * 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_elapsed_days_are_24_hour_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 2, 1)),
                                (dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 17, 11, 59)),
                                (dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 17, 12))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_days("b", "a")).collect()] == [0, 15, 16]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(0.25, 1.015, 2.5)], "a double, b double, c double")
    row = df.select(round_half_even("a", 1), round_half_even("b", 2), round_decimal_text("b", 2),
                    round_half_even("c", 0)).collect()[0]
    assert tuple(row) == (0.2, 1.01, 1.02, 2.0)


def test_short_id(spark):
    df = spark.createDataFrame([(123456789012,), (42,), (-1234567890,)], "id long")
    assert [r[0] for r in df.select(short_id("id")).collect()] == ["12345678", "42", "-1234567"]
