"""Scalar rules: money rounding, codes, text forms of numbers and dates, periods."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerkit.functions.calendar import report_period
from ledgerkit.functions.codes import currency_class, ledger_code, ledger_number, side_sign
from ledgerkit.functions.money import to_roubles
from ledgerkit.functions.text import decimal_comma_text, normalize_code, parse_decimal
from ledgerkit.plans.cleanse import truncation_length


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_decimal_comma(spark):
    got = one_col(spark, ["1,5", "2.5", "129554", "", None, "-3,25", "1.2.3", "1 000", "abc"], "string", parse_decimal)
    assert got == [D("1.5"), D("2.5"), D("129554"), None, None, D("-3.25"), None, None, None]


def test_normalize_code(spark):
    got = one_col(spark, ["840.0", "036", "", None, "12345", "64345", "0", "abc", "000"], "string", normalize_code)
    assert got == ["840", "36", "0", "0", "123", "643", "0", None, "0"]


def test_decimal_comma_text(spark):
    got = one_col(spark, [D("0"), D("129554"), D("12.5"), D("-0.00000001"), D("41438833.634")],
                  "decimal(23,8)", decimal_comma_text)
    assert got == ["0,0", "129554,0", "12,5", "-0,00000001", "41438833,634"]


@settings(max_examples=30, deadline=None)
@given(st.decimals(min_value=-10**14, max_value=10**14, places=8, allow_nan=False, allow_infinity=False))
def test_decimal_text_round_trip(spark, value):
    df = spark.createDataFrame([(value,)], "v decimal(23,8)")
    back = df.select(parse_decimal(decimal_comma_text(F.col("v")))).first()[0]
    assert back == value


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("0.000000005"), D("1")), (D("-0.000000005"), D("1")), (D("10"), None)],
                               "a decimal(23,9), r decimal(14,8)")
    got = [r[0] for r in df.select(to_roubles(F.col("a"), F.col("r"))).collect()]
    assert got == [D("0.00000001"), D("-0.00000001"), D("10")]


def test_codes(spark):
    df = spark.createDataFrame([("30102810000000000001", "643", "А"), ("4080784000000000000X", "840", "A"),
                                ("abcde000000000000000", "810", "П")], "n string, c string, s string")
    got = df.select(ledger_code(F.col("n")), ledger_number(F.col("n")), currency_class(F.col("c")),
                    side_sign(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("30102", 30102, "RUB", 1), ("40807", 40807, "VAL", -1),
                                       ("abcde", None, "RUB", -1)]


def test_report_period():
    assert report_period("2018-03-31") == (dt.date(2018, 2, 1), dt.date(2018, 2, 28))
    assert report_period("2018-01-01") == (dt.date(2017, 12, 1), dt.date(2017, 12, 31))


def test_truncation_rules():
    assert truncation_length("code_iso_char") is None
    assert truncation_length("currency_code") is None
    assert truncation_length("some_code") == 10
    assert truncation_length("char_type") == 30
    assert truncation_length("ledger_account_name") == 255
    assert truncation_length("account_number") is None
