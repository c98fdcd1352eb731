"""Exchange rates by interval.

``rate(c, d)`` is the ``reduced_cource`` of currency ``c``'s interval that
holds day ``d`` (latest start if several); with none, or a NULL rate, it is 1.
An expired rate is not carried forward.

For a bounded range of days the intervals are expanded into a grid of one row
per currency and day, so every lookup becomes an equi-join.  The grid has at
most currencies x days rows, independent of the fact tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.money import RATE, unit_rate
from ledgerkit.operators.versions import day_spine


def rate_grid(rates: DataFrame, first, last) -> DataFrame:
    """(currency_rk, on_date, rate) for every day in [first, last] an interval holds.

    ``rate`` keeps a NULL rate as NULL so callers can tell a fallback apart.
    """
    days = day_spine(
        rates.select("currency_rk", "data_actual_date", "data_actual_end_date", "reduced_cource"),
        "data_actual_date", "data_actual_end_date", first, last,
    )
    return days.groupBy("currency_rk", "on_date").agg(
        F.max_by("reduced_cource", "data_actual_date").cast(RATE).alias("rate")
    )


def attach_rate(df: DataFrame, grid: DataFrame, currency: str, day: str, out: str = "rate") -> DataFrame:
    """Left-join the grid; ``out`` is the rate, NULL where none applies.

    Adds ``<out>_found`` telling whether an interval held the day.
    """
    g = grid.select(
        F.col("currency_rk").alias("_rate_cur"), F.col("on_date").alias("_rate_day"),
        F.col("rate").alias(out), F.lit(True).alias(f"{out}_found"),
    )
    cond = (F.col(currency) == F.col("_rate_cur")) & (F.col(day) == F.col("_rate_day"))
    return (df.join(g, cond, "left")
              .drop("_rate_cur", "_rate_day")
              .withColumn(f"{out}_found", F.coalesce(F.col(f"{out}_found"), F.lit(False))))


def effective_rate(rate: Column) -> Column:
    """The rate used for conversion: NULL or missing becomes 1."""
    return F.coalesce(rate, unit_rate())
