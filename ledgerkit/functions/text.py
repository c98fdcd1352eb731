"""Text forms of numbers, codes and dates used by extracts and report files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.money import MONEY

# A number with an optional sign and one optional decimal comma or dot.
DECIMAL_TEXT = r"^-?[0-9]+([.,][0-9]+)?$"
# Digits with an optional dot-decimal part, as numeric codes arrive.
CODE_TEXT = r"^[0-9]+(\.[0-9]+)?$"


def decimal_comma_text(c: Column) -> Column:
    """Plain decimal text with a comma mark: trailing zeros dropped, one digit kept.

    ``0`` becomes ``0,0``, ``129554`` becomes ``129554,0`` and ``12.5`` ``12,5``.
    """
    # A plain cast may write small numbers with an exponent, depending on the session.
    plain = F.translate(F.format_number(c.cast(MONEY), 8), ",", "")
    trimmed = F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1")
    trimmed = F.regexp_replace(trimmed, r"\.$", ".0")
    return F.translate(trimmed, ".", ",")


def parse_decimal(c: Column, dtype=MONEY) -> Column:
    """Exact decimal from text with a comma or dot mark; anything else is NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), F.translate(c, ",", ".").try_cast(dtype))


def normalize_code(c: Column, width: int = 3) -> Column:
    """Numeric code: empty is '0'; the integer part without leading zeros, cut to width."""
    int_part = F.regexp_extract(c, r"^([0-9]+)", 1)
    no_zeros = F.regexp_replace(int_part, r"^0+(?=[0-9])", "")
    return (F.when(c.isNull() | (c == ""), F.lit("0"))
             .when(c.rlike(CODE_TEXT), F.substring(no_zeros, 1, width)))


def iso_date_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")
