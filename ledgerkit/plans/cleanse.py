"""Cleansing rules for extract fields, chosen by column name.

* dates: one format per file and column, the first of ``d.M.yyyy`` and
  ``yyyy-MM-dd`` under which any value parses; unparsed or missing dates
  become 2018-01-01, end dates included (this closes open-ended versions).
* amounts and rates: decimal comma or dot, exact.
* numeric codes: missing is '0'; integer part without leading zeros, 3 chars.
* text: ``*_code`` (except currency_code) cut to 10, ``*char_type*`` to 30,
  ``*name*`` to 255 characters; NULL stays NULL.
* integers: their digits; anything else is a ``bad_integer`` violation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType

from ledgerkit.functions.text import normalize_code, parse_decimal
from ledgerkit.schemas import TableSpec

DATE_FORMATS = ("d.M.yyyy", "yyyy-MM-dd")
DEFAULT_DATE = dt.date(2018, 1, 1)
DATE_COLUMNS = ("data_actual_date", "data_actual_end_date", "start_date", "end_date", "on_date", "oper_date")
AMOUNT_COLUMNS = ("credit_amount", "debet_amount", "balance_out", "reduced_cource")
CODE_COLUMNS = ("currency_code", "code_iso_num")
INTEGER_TEXT = r"^-?[0-9]+$"


def truncation_length(column_name: str) -> int | None:
    """Length a text column is cut to, by its name; first rule wins."""
    if column_name.endswith("_code") and column_name != "currency_code":
        return 10
    if "char_type" in column_name:
        return 30
    if "name" in column_name:
        return 255
    return None


def truncate_expr(column_name: Column, value: Column) -> Column:
    """The same rule as an expression over a column-name column."""
    return (F.when(column_name.endswith("_code") & (column_name != "currency_code"), F.substring(value, 1, 10))
             .when(column_name.contains("char_type"), F.substring(value, 1, 30))
             .when(column_name.contains("name"), F.substring(value, 1, 255))
             .otherwise(value))


def parse_date(value: Column, fmt: Column) -> Column:
    out = None
    for f in DATE_FORMATS:
        p = F.try_to_date(value, f)
        out = F.when(fmt == f, p) if out is None else out.when(fmt == f, p)
    return out


def chosen_format(counts: list[Column]) -> Column:
    """The first format whose count of parsed values is positive, else NULL."""
    out = None
    for f, c in zip(DATE_FORMATS, counts):
        out = F.when(c > 0, F.lit(f)) if out is None else out.when(c > 0, F.lit(f))
    return out


def date_formats_long(cells: DataFrame) -> DataFrame:
    """(file_name, column_name, format) over long-form date cells."""
    agg = cells.groupBy("file_name", "column_name").agg(
        *[F.count(F.try_to_date("value", f)).alias(f"_n{i}") for i, f in enumerate(DATE_FORMATS)])
    return agg.select("file_name", "column_name",
                      chosen_format([F.col(f"_n{i}") for i in range(len(DATE_FORMATS))]).alias("format"))


def cleanse_wide(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed columns from raw text columns named ``<col>`` (one per spec column).

    Adds ``_defaulted_<col>`` for dates and ``_bad_<col>`` for integers.  The
    date format is chosen per file by one aggregate over every date column.
    """
    dates = [c.name for c in spec.columns if isinstance(c.dtype, DateType)]
    if dates:
        fmts = raw.groupBy("file_name").agg(*[
            chosen_format([F.count(F.try_to_date(d, f)) for f in DATE_FORMATS]).alias(f"_fmt_{d}") for d in dates])
        raw = raw.join(fmts, "file_name")
    out = [F.col("file_name"), F.col("line_no")]
    for c in spec.columns:
        v = F.col(c.name)
        if isinstance(c.dtype, DateType):
            parsed = parse_date(v, F.col(f"_fmt_{c.name}"))
            out += [F.coalesce(parsed, F.lit(DEFAULT_DATE)).alias(c.name), parsed.isNull().alias(f"_defaulted_{c.name}")]
        elif isinstance(c.dtype, DecimalType):
            out.append(parse_decimal(v, c.dtype).alias(c.name))
        elif c.name in CODE_COLUMNS:
            out.append(normalize_code(v).alias(c.name))
        elif isinstance(c.dtype, (LongType, IntegerType)):
            ok = v.rlike(INTEGER_TEXT)
            out += [F.when(ok, v.try_cast(c.dtype)).alias(c.name),
                    (v.isNotNull() & (~ok | v.try_cast(c.dtype).isNull())).alias(f"_bad_{c.name}")]
        else:
            n = truncation_length(c.name)
            out.append((F.substring(v, 1, n) if n else v).alias(c.name))
    out.append(F.col("_raw_key"))
    return raw.select(*out)
