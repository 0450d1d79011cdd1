"""Column helpers, checked against plain Python on small made-up rows."""

from datetime import date, datetime

from pyspark.sql import functions as F

from ledgerlens.functions import channel_letter, customer_period, day_period, norm_code
from ledgerlens.functions.dates import add_months


def test_month_shift_clamps_to_the_month_end():
    assert add_months(datetime(2025, 3, 31, 10), -1) == datetime(2025, 2, 28, 10)
    assert add_months(datetime(2024, 3, 31), -1) == datetime(2024, 2, 29)
    assert add_months(datetime(2025, 1, 15), -13) == datetime(2023, 12, 15)


def test_period_bounds():
    assert customer_period(date(2025, 1, 1), date(2025, 6, 30)).end == datetime(2025, 6, 30, 23, 59)
    assert day_period(date(2025, 6, 1), date(2025, 6, 30)).end == datetime(2025, 6, 30)


def test_codes_and_channels(spark):
    df = spark.createDataFrame([("f ",), (" F",), ("",), (None,), ("mob",)], "v string")
    got = df.select(norm_code("v").alias("n"), channel_letter("v").alias("c")).collect()
    assert [r.n for r in got] == ["F", " F", "", None, "MOB"]
    assert [r.c for r in got] == ["F", " ", None, None, "M"]
