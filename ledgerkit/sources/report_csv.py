"""Trial-balance text files: semicolon separated, decimal comma, UTF-8.

Export writes a header of the column names and one line per report row in
ledger-account order, dates as ``yyyy-MM-dd``, numbers as plain decimals with
a comma mark and NULL as an empty field.  Import maps header names by lower
case and accepts a comma or a dot mark; unreadable dates become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from ledgerkit.functions.text import decimal_comma_text, iso_date_text, parse_decimal
from ledgerkit.schemas import REPORT

SEPARATOR = ";"


def report_lines(report: DataFrame, columns=None) -> DataFrame:
    """(line_no, line) of the file for ``report``: header first, rows by ledger account."""
    cols = columns or REPORT.names
    spec = {c.name: c for c in REPORT.columns}

    def field(name):
        dtype = spec[name].dtype if name in spec else None
        c = F.col(name)
        if isinstance(dtype, DateType):
            text = iso_date_text(c)
        elif isinstance(dtype, DecimalType):
            text = decimal_comma_text(c)
        else:
            text = c.cast("string")
        return F.coalesce(text, F.lit(""))

    rows = report.select(F.lit(1).alias("_part"), F.col("ledger_account").alias("_order"),
                         F.concat_ws(SEPARATOR, *[field(c) for c in cols]).alias("line"))
    header = report.sparkSession.createDataFrame(
        [(0, "", SEPARATOR.join(c.lower() for c in cols))], "_part int, _order string, line string")
    both = header.unionByName(rows)
    w = Window.orderBy("_part", "_order")
    return both.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def write_report_file(report: DataFrame, folder: str) -> str:
    """Write the report as one UTF-8 text file in ``folder``.

    A report has one row per ledger account and month, so one writer task is
    enough; the lines are sorted inside it.
    """
    lines = report_lines(report)
    (lines.coalesce(1).sortWithinPartitions("line_no").select("line")
          .write.mode("overwrite").option("lineSep", "\n").text(folder))
    return folder


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, line) of a written report file, in file order."""
    raw = spark.read.text(folder).select(F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    return raw.select(F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"), "line")


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse a report file into the typed report columns.

    Fields are read as text and typed by name, so a file whose columns come in
    another order or case still loads.
    """
    raw = (spark.read.option("header", True).option("sep", SEPARATOR).option("quote", '"')
           .option("inferSchema", False).option("encoding", "UTF-8").csv(path))
    by_lower = {c.lower(): c for c in raw.columns}
    out = []
    for col in REPORT.columns:
        src = by_lower.get(col.name)
        c = F.col(f"`{src}`") if src else F.lit(None).cast("string")
        if isinstance(col.dtype, DateType):
            typed = F.try_to_date(c, "yyyy-MM-dd")
        elif isinstance(col.dtype, DecimalType):
            typed = parse_decimal(c, col.dtype)
        else:
            typed = F.when(c != "", c)
        out.append(typed.cast(col.dtype).alias(col.name))
    return raw.select(*out)
