"""What a late change of exchange rates does to stored marts.

Turnovers in account currency are stored, so changed roubles come from them,
not from the postings.  Balances are compared only for accounts that
moved money on a changed day in a changed currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.money import to_roubles
from ledgerkit.operators.rates import effective_rate, rate_grid
from ledgerkit.plans.marts import TURNOVER_COLUMNS, account_balance_range, account_versions_by_day

DIFFERENCES = "on_date date, account_rk bigint, rub_before decimal(23,8), rub_after decimal(23,8), difference decimal(24,8)"


def changed_rates(before: DataFrame, after: DataFrame, first, last) -> DataFrame:
    """(currency_rk, on_date, new_rate) for each day of the range on which a currency now converts at another rate."""
    old = rate_grid(before, first, last).withColumnRenamed("rate", "old_rate")
    both = rate_grid(after, first, last).join(old, ["currency_rk", "on_date"], "full")
    new = effective_rate(F.col("rate"))
    return both.where(new != effective_rate(F.col("old_rate"))).select("currency_rk", "on_date", new.alias("new_rate"))


def restated_turnover(turnover: DataFrame, accounts: DataFrame, changed: DataFrame) -> DataFrame:
    """The turnover rows of the given days at the new rates; ``touched`` marks those whose rate changed, ``moved`` those whose roubles did."""
    rows = account_versions_by_day(accounts, turnover.select(*TURNOVER_COLUMNS)).join(changed, ["currency_rk", "on_date"], "left")

    def roubles(side: str):
        return F.when(F.col("new_rate").isNull(), F.col(f"{side}_rub")).otherwise(to_roubles(F.col(side), F.col("new_rate")))

    sides = ("credit_amount", "debet_amount")
    rows = rows.withColumns({f"{side}_new": roubles(side) for side in sides})
    same = F.lit(True)
    for side in sides:
        same = same & F.col(f"{side}_rub").eqNullSafe(F.col(f"{side}_new"))
    return rows.withColumn("moved", ~same).withColumns({f"{side}_rub": F.col(f"{side}_new") for side in sides}).select(
        *TURNOVER_COLUMNS, F.col("new_rate").isNotNull().alias("touched"), "moved")


def balance_differences(balance_mart: DataFrame, turnover_mart: DataFrame, accounts: DataFrame, touched: DataFrame, day_before, first, last) -> DataFrame:
    """Stored balances of the touched accounts that the stored turnovers no longer lead to, with what they lead to now."""
    def mine(df: DataFrame) -> DataFrame:
        return df.join(touched, "account_rk", "left_semi")

    prior = mine(balance_mart.where(F.col("on_date") == F.lit(day_before)))
    rolled = account_balance_range(prior, mine(turnover_mart), mine(accounts), first, last).select(
        "on_date", "account_rk", F.col("balance_out_rub").alias("rub_after"))
    stored = balance_mart.where(F.col("on_date").between(F.lit(first), F.lit(last)))
    return (stored.join(rolled, ["on_date", "account_rk"]).where(~F.col("balance_out_rub").eqNullSafe(F.col("rub_after")))
            .select("on_date", "account_rk", F.col("balance_out_rub").alias("rub_before"), "rub_after",
                    (F.col("rub_after") - F.col("balance_out_rub")).cast("decimal(24,8)").alias("difference")))
