"""Checks and views over the detail tables and marts, for the ledger team.

Each function takes DataFrames and returns a DataFrame; none collects data to
the driver.  Dates default to the first quarter of 2018, the span the marts
are built for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.calendar import as_day, day_lit, months_between
from ledgerkit.functions.codes import currency_class, ledger_code, ledger_number, side_sign
from ledgerkit.functions.money import MONEY, RATE, or_zero, to_roubles, unit_rate
from ledgerkit.operators.rates import attach_rate, rate_grid
from ledgerkit.operators.versions import day_spine, one_version_a_day, valid_on, versions_valid_at
from ledgerkit.plans.marts import SEED_DATE, SPAN_FIRST, account_versions_by_day


def unmatched_posting_sides(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posting sides whose account has no version valid on the posting date."""
    legs = postings.select("oper_date", F.inline(F.array(
        F.struct(F.lit("credit").alias("side"), F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").cast(MONEY).alias("amount")),
        F.struct(F.lit("debit").alias("side"), F.col("debet_account_rk").alias("account_rk"),
                 F.col("debet_amount").cast(MONEY).alias("amount")))))
    sides = legs.groupBy("oper_date", "side", "account_rk").agg(
        F.count(F.lit(1)).alias("sides"), F.sum("amount").cast(MONEY).alias("amount"))
    v = accounts.select(F.col("account_rk").alias("_rk"), "data_actual_date", "data_actual_end_date")
    unmatched = sides.join(v, (F.col("account_rk") == F.col("_rk"))
                           & valid_on(F.col("oper_date"), "data_actual_date", "data_actual_end_date"),
                           "left_anti")
    known = accounts.select("account_rk").distinct().withColumn("known", F.lit(True))
    return (unmatched.join(known, "account_rk", "left")
            .select("oper_date", "side", "account_rk", F.coalesce("known", F.lit(False)).alias("known"),
                    "sides", "amount"))


def overlapping_account_versions(accounts: DataFrame) -> DataFrame:
    """Pairs of versions of one account whose inclusive intervals overlap.

    Versions of one account are few (one per change of its attributes), so
    the self-join on ``account_rk`` meets only a handful of candidates each.
    """
    a = accounts.select("account_rk", F.col("data_actual_date").alias("first_start"),
                        F.col("data_actual_end_date").alias("first_end"))
    b = accounts.select(F.col("account_rk").alias("_rk"), F.col("data_actual_date").alias("second_start"),
                        F.col("data_actual_end_date").alias("second_end"))
    j = a.join(b, (a.account_rk == b._rk) & (a.first_start < b.second_start)
               & (b.second_start <= a.first_end))
    return j.select("account_rk", "first_start", "second_start",
                    F.col("second_start").alias("overlap_start"),
                    F.least("first_end", "second_end").alias("overlap_end"))


def account_validity_gaps(accounts: DataFrame) -> DataFrame:
    """Maximal runs of days between an account's versions covered by none."""
    w = (Window.partitionBy("account_rk").orderBy("data_actual_date", "data_actual_end_date")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev_end = F.max("data_actual_end_date").over(w)
    v = accounts.select("account_rk", "data_actual_date", "data_actual_end_date").withColumn("_prev_end", prev_end)
    gaps = v.where(F.col("_prev_end").isNotNull()
                   & (F.col("data_actual_date") > F.date_add("_prev_end", 1)))
    return gaps.select(
        "account_rk", F.date_add("_prev_end", 1).alias("gap_start"),
        F.date_sub("data_actual_date", 1).alias("gap_end"),
        F.datediff("data_actual_date", "_prev_end").cast("int") - 1).toDF(
        "account_rk", "gap_start", "gap_end", "days")


def missing_exchange_rates(turnover_with_version: DataFrame) -> DataFrame:
    """Foreign-currency turnover converted at the fallback rate 1."""
    t = turnover_with_version.where(~F.col("currency_code").isin("643", "810")
                                    & (~F.col("rate_found") | F.col("rate").isNull()))
    return t.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("debet_amount").cast(MONEY).alias("debet_amount"),
        F.sum("credit_amount").cast(MONEY).alias("credit_amount"))


POSTING_COLUMNS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Identical posting rows occurring more than once (NULL equals NULL)."""
    return (postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def dormant_accounts(balance_mart: DataFrame, turnover_mart: DataFrame, first, last) -> DataFrame:
    """Accounts with a month-end balance row and no turnover in that month."""
    ends = [b for _, b in months_between(first, last)]
    closing = balance_mart.where(F.col("on_date").isin(ends)).select(
        F.trunc("on_date", "MM").alias("month_start"), "account_rk", "balance_out_rub")
    active = turnover_mart.where(F.col("on_date").between(day_lit(first), day_lit(last))).select(
        F.trunc("on_date", "MM").alias("month_start"), "account_rk")
    return closing.join(active, ["month_start", "account_rk"], "left_anti")


def exchange_rate_on_date(currencies: DataFrame, rates: DataFrame, on_date) -> DataFrame:
    """The conversion rate of each currency on ``on_date``, 1 as fallback."""
    d = as_day(on_date)
    cur = currencies.select("currency_rk").distinct().withColumn("on_date", day_lit(d))
    r = attach_rate(cur, rate_grid(rates, d, d), "currency_rk", "on_date")
    return r.select("currency_rk", F.coalesce(F.col("rate"), unit_rate()).cast(RATE).alias("rate"),
                    (~F.col("rate_found") | F.col("rate").isNull()).alias("fallback"))


def approx_distinct_accounts_daily(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct accounts per day, and exact posting rows."""
    legs = postings.select("oper_date", F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(1).alias("posting")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(0).alias("posting")))))
    return legs.groupBy("oper_date").agg(
        F.approx_count_distinct("account_rk", rsd).cast("double").alias("accounts_est"),
        F.sum("posting").cast("long").alias("exact_rows"))


def ledger_turnover_day(turnover_with_version: DataFrame) -> DataFrame:
    t = turnover_with_version.select(
        "on_date", ledger_code(F.col("account_number")).alias("ledger_account"),
        currency_class(F.col("currency_code")).alias("currency_class"),
        "debet_amount_rub", "credit_amount_rub")
    return t.groupBy("on_date", "ledger_account", "currency_class").agg(
        F.sum("debet_amount_rub").cast(MONEY).alias("debet_amount_rub"),
        F.sum("credit_amount_rub").cast(MONEY).alias("credit_amount_rub"),
        F.count(F.lit(1)).alias("accounts"))


def currency_exposure_month_end(balance_with_version: DataFrame, first, last) -> DataFrame:
    ends = [b for _, b in months_between(first, last)]
    b = balance_with_version.where(F.col("on_date").isin(ends))
    return b.groupBy("on_date", "currency_code").agg(
        F.sum("balance_out").cast(MONEY).alias("balance_out"),
        F.sum("balance_out_rub").cast(MONEY).alias("balance_out_rub"),
        F.count(F.lit(1)).alias("accounts"))


def account_statement(balance_with_version: DataFrame) -> DataFrame:
    """Opening, turnover and closing per account-day in account currency.

    The opening is the previous day's closing (0 after a gap), which the
    roll-forward gives as closing minus the signed movement of the day.
    """
    b = balance_with_version
    opening = (F.col("balance_out") - F.col("sign") * (F.col("debet_amount") - F.col("credit_amount"))).cast(MONEY)
    return b.select("on_date", "account_rk", "char_type", opening.alias("balance_in"),
                    "debet_amount", "credit_amount", "balance_out")


def top_accounts_by_turnover(turnover_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the largest rouble turnover per month.

    The rank filter lets Spark keep only the top rows per month in each task
    before the shuffle, so no month is gathered whole into one task.
    """
    t = turnover_mart.select(
        F.trunc("on_date", "MM").alias("month_start"), "account_rk",
        (F.coalesce("debet_amount_rub", F.lit(0)) + F.coalesce("credit_amount_rub", F.lit(0))).alias("t"))
    per = t.groupBy("month_start", "account_rk").agg(F.sum("t").cast(MONEY).alias("turnover_rub"))
    w = Window.partitionBy("month_start").orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month_start", "rank", "account_rk", "turnover_rub"))


def ledger_balance_day(balance_with_version: DataFrame, ledgers: DataFrame, first, last) -> DataFrame:
    """Daily rouble balances per ledger account and currency class."""
    led = day_spine(ledgers.select("ledger_account", "start_date", "end_date"), "start_date", "end_date",
                    first, last).select(F.col("ledger_account").alias("_ledger"), F.col("on_date").alias("_day"))
    led = led.distinct()
    b = balance_with_version.withColumn("_num", ledger_number(F.col("account_number")))
    j = b.join(led, (b._num == led._ledger) & (b.on_date == led._day), "left_semi")
    j = j.select("on_date", ledger_code(F.col("account_number")).alias("ledger_account"),
                 currency_class(F.col("currency_code")).alias("currency_class"), "balance_out_rub")
    return j.groupBy("on_date", "ledger_account", "currency_class").agg(
        F.sum("balance_out_rub").cast(MONEY).alias("balance_out_rub"), F.count(F.lit(1)).alias("accounts"))


def accounts_valid_on(accounts: DataFrame, ledgers: DataFrame, on_date) -> DataFrame:
    d = as_day(on_date)
    acc = versions_valid_at(accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", d)
    led = versions_valid_at(ledgers, ["ledger_account"], "start_date", "end_date", d).select(
        F.col("ledger_account").alias("_ledger"), "chapter")
    j = acc.join(led, ledger_number(acc.account_number) == F.col("_ledger"), "left")
    return j.select("account_rk", "account_number", ledger_code(F.col("account_number")).alias("ledger_account"),
                    "chapter", "char_type", "currency_code",
                    currency_class(F.col("currency_code")).alias("currency_class"))


def preview_rows(postings: DataFrame, on_date, n: int = 20) -> DataFrame:
    """The first n postings of a day in a fixed order, ranked 1..n.

    ``orderBy().limit()`` runs as a per-task top-n followed by a merge.
    """
    order = [F.col(c).asc_nulls_first() for c in POSTING_COLUMNS[1:]]
    top = postings.where(F.col("oper_date") == day_lit(on_date)).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *POSTING_COLUMNS)


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Postings and roubles between each pair of debited and credited ledger accounts, per month.

    Postings are summed per day and pair of accounts before any join, so each
    side's account version and rate are looked up once for all of them.
    """
    first, last = postings.agg(F.min("oper_date"), F.max("oper_date")).first()
    pairs = postings.groupBy("oper_date", "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("postings"), *[F.sum(c).cast(MONEY).alias(c) for c in ("debet_amount", "credit_amount")])
    versions = one_version_a_day(accounts.select("account_rk", "data_actual_date", "data_actual_end_date", "account_number", "currency_rk"),
                                 "account_rk", "data_actual_date", "data_actual_end_date")
    grid = rate_grid(rates, first or SPAN_FIRST, last or SPAN_FIRST)
    for side in ("debet", "credit"):
        v = versions.select(F.col("account_rk").alias("_rk"), F.col("data_actual_date").alias("_from"), F.col("data_actual_end_date").alias("_to"),
                            ledger_code(F.col("account_number")).alias(f"{side}_ledger"), F.col("currency_rk").alias("_currency"))
        pairs = pairs.join(v, (F.col(f"{side}_account_rk") == F.col("_rk")) & valid_on(F.col("oper_date"), "_from", "_to"), "left")
        pairs = attach_rate(pairs, grid, "_currency", "oper_date")
        roubles = F.when(F.col("_rk").isNotNull(), F.col(f"{side}_amount") * F.coalesce(F.col("rate"), unit_rate()))
        pairs = pairs.withColumn(f"{side}_rub", roubles).drop("_rk", "_from", "_to", "_currency", "rate", "rate_found")
    return pairs.groupBy(F.trunc("oper_date", "MM").alias("month_start"), "debet_ledger", "credit_ledger").agg(
        F.sum("postings").alias("postings"), F.sum("debet_rub").cast(MONEY).alias("debet_amount_rub"),
        F.sum("credit_rub").cast(MONEY).alias("credit_amount_rub"))


def revaluation(balance_mart: DataFrame, accounts: DataFrame, rates: DataFrame, first, last) -> DataFrame:
    """Foreign-currency balances at each month-end's rate, with the gain against their stored roubles.

    A rise is a gain on an active account and a loss on any other.
    """
    closing = balance_mart.where(F.col("on_date").isin([end for _, end in months_between(first, last)]))
    held = account_versions_by_day(accounts, closing).where(currency_class(F.col("currency_code")) == "VAL")
    held = attach_rate(held, rate_grid(rates, first, last), "currency_rk", "on_date").withColumn("rate", F.coalesce(F.col("rate"), unit_rate()))
    held = held.withColumn("revalued_rub", to_roubles(F.col("balance_out"), F.col("rate")))
    gain = side_sign(F.col("char_type")) * (F.col("revalued_rub") - F.col("balance_out_rub"))
    return held.select("on_date", "account_rk", "currency_rk", "rate", "balance_out", "balance_out_rub", "revalued_rub", gain.cast("decimal(24,8)").alias("gain"))


def overdrawn_periods(spans: DataFrame) -> DataFrame:
    """Runs of consecutive days on which an account's balance is below zero, with each run's lowest day.

    ``spans`` are the balances as ``marts.balance_spans`` gives them.
    """
    below = spans.where(F.col("balance_out") < 0)
    account = Window.partitionBy("account_rk").orderBy("first_day")
    goes_on = F.lag("last_day").over(account) == F.date_sub("first_day", 1)
    below = below.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(account))
    lowest = F.min(F.struct("balance_out", "first_day", "balance_out_rub"))
    return below.groupBy("account_rk", "_run").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), lowest.alias("l")).select(
        "account_rk", "first_day", "last_day", F.col("l.balance_out").alias("lowest_balance"),
        F.col("l.balance_out_rub").alias("lowest_balance_rub"), F.col("l.first_day").alias("lowest_day"))


def balance_ageing(spans: DataFrame, last) -> DataFrame:
    """Each account's closing rouble balance, split by the days on which its money came in, first in, first out.

    What was paid out came from the oldest money, so a positive balance consists
    of the latest rises: going back from ``last``, each day covers what later
    ones have not.  A negative balance consists of falls in the same way.
    ``spans`` are balances through ``last`` as ``marts.balance_spans`` gives them, with the
    opening snapshot as spans of one day; its part has no day.
    """
    account = Window.partitionBy("account_rk")
    forward = account.orderBy("first_day")
    previous = F.when(F.lag("last_day").over(forward) == F.date_sub("first_day", 1), F.lag("balance_out_rub").over(forward))
    b = spans.select("account_rk", F.col("first_day").alias("on_date"), (or_zero(F.col("balance_out_rub")) - or_zero(previous)).alias("_move"),
                     F.max(F.when(F.col("last_day") == day_lit(last), F.col("balance_out_rub"))).over(account).alias("_closing"))
    grown = b.withColumn("_part", F.when(F.col("_closing") > 0, F.col("_move")).otherwise(-F.col("_move"))).where((F.col("_closing") != 0) & (F.col("_part") > 0))
    later = F.sum("_part").over(account.orderBy(F.col("on_date").desc()).rowsBetween(Window.unboundedPreceding, -1))
    parts = grown.withColumn("_part", F.least(F.col("_part"), F.abs("_closing") - or_zero(later))).where("_part > 0")
    came_in = F.when(F.col("on_date") > day_lit(SEED_DATE), F.col("on_date"))
    return parts.select("account_rk", came_in.alias("came_in"),
                        F.when(F.col("_closing") > 0, F.col("_part")).otherwise(-F.col("_part")).cast(MONEY).alias("amount"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and number of rows, copies included."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
