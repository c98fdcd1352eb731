"""Report edits and version comparison."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerkit.functions.money import MONEY
from ledgerkit.schemas import MEASURES

_EIGHT = Decimal("0.00000001")


@F.pandas_udf(MONEY)
def _scaled(values: pd.Series, factors: pd.Series) -> pd.Series:
    """value x product(factors), exact, rounded half away from zero to 8 places.

    Spark's decimal products cap precision at 38 digits and would drop scale
    when several factors meet one cell; Python decimals keep every digit.
    """
    out = []
    for v, fs in zip(values, factors):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            out.append(None)
            continue
        x = Decimal(v)
        for f in (fs if fs is not None else ()):
            x *= Decimal(f)
        out.append(x.quantize(_EIGHT, rounding=ROUND_HALF_UP))
    return pd.Series(out, dtype=object)


def adjust_report(report: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Multiply report cells by the factors requested for them.

    Adjustments match on (from_date, ledger_account, column_name), exactly.
    A cell listed several times takes every factor; unknown rows or columns
    have no effect; totals are left as they were unless adjusted themselves.
    Only cells that have a factor pass through Python; ``report`` is read twice,
    so store it first if it is costly.
    """
    row = ["from_date", "ledger_account"]
    factors = (adjustments.where(F.col("column_name").isin(*MEASURES)).groupBy(*row, "column_name")
               .agg(F.collect_list(F.col("factor").cast("string")).alias("factors")))
    values = F.create_map(*[x for m in MEASURES for x in (F.lit(m), F.col(m).cast(MONEY))])
    cells = report.join(factors, row).select(*row, "column_name", _scaled(F.element_at(values, F.col("column_name")), F.col("factors")).alias("value"))
    edited = cells.groupBy(*row).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("_edited"))
    new = {m: F.coalesce(F.try_element_at("_edited", F.lit(m)), F.col(m)).cast(MONEY).alias(m) for m in MEASURES}
    return report.join(edited, row, "left").select(*[new.get(c, F.col(c)) for c in report.columns])


def report_diff(original: DataFrame, modified: DataFrame, keys=("from_date", "ledger_account"),
                measure: str = "balance_out_rub") -> DataFrame:
    """Cells of ``measure`` present in both versions, non-NULL and different."""
    keys = list(keys)
    o = original.select(*keys, F.col(measure).alias("original_balance"))
    m = modified.select(*keys, F.col(measure).alias("modified_balance"))
    j = o.join(m, keys).where(F.col("original_balance").isNotNull() & F.col("modified_balance").isNotNull()
                              & (F.col("original_balance") != F.col("modified_balance")))
    diff = F.round(F.col("modified_balance") - F.col("original_balance"), 2).cast(DecimalType(24, 2))
    return j.select(*keys, "original_balance", "modified_balance", diff.alias("difference"))
