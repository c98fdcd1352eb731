"""The building blocks of the marts, each runnable on its own over whole tables.

Every job here calls the same functions the marts use, so each step of a
month close can be inspected separately.  Dates default to the first
quarter of 2018 (or January, for the month-grained steps).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions.calendar import day_lit, period_end, period_start
from ledgerkit.functions.codes import ROUBLE_CODES, currency_class as currency_class_expr
from ledgerkit.functions.codes import ledger_code as ledger_code_expr, ledger_number, side_sign
from ledgerkit.functions.money import MONEY, RATE, or_zero, unit_rate
from ledgerkit.jobs.exchange import trial_balance_in_memory
from ledgerkit.operators.versions import day_spine, valid_on, versions_valid_at
from ledgerkit.plans import marts, trial_balance as tb
from ledgerkit.sources import report_csv
from ledgerkit.sources.tables import read_ledger

FIRST, LAST = marts.SPAN_FIRST, marts.SPAN_LAST
JANUARY = (dt.date(2018, 1, 1), dt.date(2018, 1, 31))
POSTING_COLUMNS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]


def filter_on_date(spark: SparkSession, source_dir: str, on_date="2018-01-31") -> DataFrame:
    """Postings of one day; the date filter prunes the scan."""
    return read_ledger(spark, source_dir).postings.where(F.col("oper_date") == day_lit(on_date))


def filter_period(spark: SparkSession, source_dir: str, first="2018-02-01", last="2018-02-28") -> DataFrame:
    """Postings of an inclusive period."""
    return read_ledger(spark, source_dir).postings.where(F.col("oper_date").between(day_lit(first), day_lit(last)))


def snapshot_valid_at(spark: SparkSession, source_dir: str, on_date="2018-02-28") -> DataFrame:
    """Every account version valid on a date; a NULL end never matches."""
    acc = read_ledger(spark, source_dir).accounts
    return acc.where(valid_on(day_lit(on_date), "data_actual_date", "data_actual_end_date"))


def filter_in_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions held in roubles: currency code in the rouble list."""
    return read_ledger(spark, source_dir).accounts.where(F.col("currency_code").isin(*ROUBLE_CODES))


def union_posting_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each posting as its credit leg and its debit leg, the other amount 0."""
    return marts.posting_legs(read_ledger(spark, source_dir).postings, FIRST, LAST)


def sum_by_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit sums per credit account and debit sums per debit account, per day."""
    p = read_ledger(spark, source_dir).postings.where(F.col("oper_date").between(day_lit(FIRST), day_lit(LAST)))
    legs = p.select("oper_date", F.inline(F.array(
        F.struct(F.lit("credit").alias("side"), F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").alias("amount")),
        F.struct(F.lit("debit").alias("side"), F.col("debet_account_rk").alias("account_rk"),
                 F.col("debet_amount").alias("amount")))))
    return legs.groupBy(F.col("oper_date").alias("on_date"), "side", "account_rk").agg(
        F.sum("amount").cast(MONEY).alias("amount"))


def join_valid_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sides joined to the account version valid that day; unknown accounts drop."""
    L = read_ledger(spark, source_dir)
    j = marts.account_versions_by_day(L.accounts, marts.daily_sides(L.postings, FIRST, LAST))
    return j.select("on_date", "account_rk", "credit_amount", "debet_amount", "currency_rk", "char_type")


def join_rate_or_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each (day, account) turnover with the rate it converts at; no rate means 1."""
    t = marts.account_turnover_range(*_ptr(spark, source_dir), FIRST, LAST, with_version=True)
    return t.select("on_date", "account_rk", "currency_rk",
                    F.coalesce("rate", unit_rate()).cast(RATE).alias("rate"), (~F.col("rate_found") | F.col("rate").isNull()).alias("defaulted"))


def sum_converted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Native and rate-weighted sums per (day, account): the turnover mart."""
    return marts.account_turnover_range(*_ptr(spark, source_dir), FIRST, LAST)


def money_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact product of a day's debit sum and rate, and its 8-place rounding."""
    t = marts.account_turnover_range(*_ptr(spark, source_dir), FIRST, LAST, with_version=True)
    exact = F.col("debet_amount").cast(MONEY) * F.coalesce(F.col("rate"), unit_rate()).cast(RATE)
    return t.select("on_date", "account_rk", "debet_amount", exact.alias("exact_rub"),
                    exact.cast(MONEY).alias("debet_amount_rub"))


def signed_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit minus credit for active accounts, credit minus debit otherwise."""
    t = marts.account_turnover_range(*_ptr(spark, source_dir), FIRST, LAST, with_version=True)
    mv = side_sign(F.col("char_type")) * (or_zero(F.col("debet_amount")) - or_zero(F.col("credit_amount")))
    return t.select("on_date", "account_rk", "char_type", mv.cast(MONEY).alias("movement"))


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of each account version, clipped to the quarter."""
    acc = read_ledger(spark, source_dir).accounts
    return day_spine(acc, "data_actual_date", "data_actual_end_date", FIRST, LAST).select(
        "account_rk", "data_actual_date", "on_date")


def join_day_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid account-day with that day's turnover, 0 for idle accounts."""
    L = read_ledger(spark, source_dir)
    spine = day_spine(L.accounts, "data_actual_date", "data_actual_end_date", FIRST, LAST)
    spine = spine.groupBy("account_rk", "on_date").agg(F.max("data_actual_date").alias("data_actual_date"))
    tv = marts.account_turnover_range(L.postings, L.accounts, L.rates, FIRST, LAST)
    j = spine.join(tv, ["account_rk", "on_date"], "left")
    return j.select("on_date", "account_rk", or_zero(F.col("debet_amount")).alias("debet_amount"),
                    or_zero(F.col("credit_amount")).alias("credit_amount"))


def running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances rolled forward as a running sum per account and island of days."""
    L = read_ledger(spark, source_dir)
    return marts.balance_range_from_tables(L.balances, L.postings, L.accounts, L.rates)


def join_previous_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each balance row with the same account's balance of exactly one day earlier.

    Both come from one computation of the balances, before their days become rows.
    """
    L = read_ledger(spark, source_dir)
    seed = marts.seed_opening_balances(L.balances, L.rates)
    turnover = marts.account_turnover_range(L.postings, L.accounts, L.rates, FIRST, LAST)
    return marts.previous_days(marts.balance_spans(seed, turnover, L.accounts, FIRST, LAST), FIRST)


def join_ledger_prefix(spark: SparkSession, source_dir: str, on_date="2018-01-31") -> DataFrame:
    """Accounts valid on a date joined to the chart of accounts by their five-digit prefix."""
    L = read_ledger(spark, source_dir)
    acc = versions_valid_at(L.accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", on_date)
    led = versions_valid_at(L.ledgers, ["ledger_account"], "start_date", "end_date", on_date)
    j = acc.join(led, ledger_number(acc.account_number) == led.ledger_account)
    return j.select("account_rk", acc.account_number, led.ledger_account, "chapter")


def _periods(spark):
    return tb._periods_frame(spark, [JANUARY])


def distinct_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct reporting attributes of the accounts in January's report."""
    L = read_ledger(spark, source_dir)
    rep = tb.reporting_accounts(L.accounts, L.ledgers, _periods(spark))
    return rep.select("account_rk", "ledger_account", "chapter", "char_type", "currency_class").distinct()


def join_fact_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """January's opening, turnover and closing facts of each reporting account."""
    L = read_ledger(spark, source_dir)
    seed = marts.seed_opening_balances(L.balances, L.rates)
    tv = marts.account_turnover_range(L.postings, L.accounts, L.rates, *JANUARY)
    bal = marts.account_balance_range(seed, tv, L.accounts, *JANUARY).unionByName(seed)
    p = _periods(spark)
    rep = tb.reporting_accounts(L.accounts, L.ledgers, p)
    facts = tb.month_facts(bal, tv, p)
    return rep.join(facts, ["from_date", "account_rk"]).select(
        "from_date", "account_rk", "ledger_account", "currency_class", "bin", "deb", "cre", "bout")


def min_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One chapter and one side per ledger account of January's report."""
    L = read_ledger(spark, source_dir)
    rep = tb.reporting_accounts(L.accounts, L.ledgers, _periods(spark))
    return rep.groupBy("ledger_account").agg(F.min("chapter").alias("chapter"),
                                             F.min("char_type").alias("characteristic"))


def sum_by_currency_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sums pivoted into rouble and foreign-currency columns, per month and ledger."""
    r = trial_balance_in_memory(read_ledger(spark, source_dir), tb.month_on_dates("2018-01-01", "2018-03-01"))
    return r.select("from_date", "ledger_account", *[c for c in tb.REPORT_COLUMNS[5:] if not c.endswith("_total")])


def join_report_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening, turnover and closing sections side by side, ledgers without facts as zeros."""
    r = trial_balance_in_memory(read_ledger(spark, source_dir), tb.month_on_dates("2018-01-01", "2018-03-01"))
    return r.select("from_date", "ledger_account", "balance_in_total", "turn_deb_total", "turn_cre_total",
                    "balance_out_total")


def null_safe_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report totals as rouble plus foreign parts, missing parts counted as 0."""
    r = trial_balance_in_memory(read_ledger(spark, source_dir), tb.month_on_dates("2018-01-01", "2018-03-01"))
    return r.select("from_date", "ledger_account", *[c for c in tb.REPORT_COLUMNS[5:] if c.endswith("_total")])


def sort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """January's report ranked by ledger account as text."""
    r = trial_balance_in_memory(read_ledger(spark, source_dir), ["2018-02-01"])
    w = Window.orderBy("ledger_account")
    return r.select(F.row_number().over(w).alias("rank"), *tb.REPORT_COLUMNS)


def format_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """January's report as the text lines of its export file."""
    r = trial_balance_in_memory(read_ledger(spark, source_dir), ["2018-02-01"])
    return report_csv.report_lines(r)


def ledger_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account number's ledger account as text and as a number."""
    acc = read_ledger(spark, source_dir).accounts
    return acc.select("account_rk", "data_actual_date", "account_number",
                      ledger_code_expr(F.col("account_number")).alias("ledger_account"),
                      ledger_number(F.col("account_number")).alias("ledger_number"))


def currency_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account version's currency class: RUB for rouble codes, VAL otherwise."""
    acc = read_ledger(spark, source_dir).accounts
    return acc.select("account_rk", "data_actual_date", "currency_code",
                      currency_class_expr(F.col("currency_code")).alias("currency_class"))


def report_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every posting date: the previous month's first and last day, and the day before it."""
    days = read_ledger(spark, source_dir).postings.select("oper_date").distinct()
    return days.select("oper_date", period_start(F.col("oper_date")).alias("from_date"),
                       period_end(F.col("oper_date")).alias("to_date"),
                       F.date_sub(period_start(F.col("oper_date")), 1).alias("opening_date"))


def project_columns(spark: SparkSession, source_dir: str, run_date="2018-04-01") -> DataFrame:
    """Turnover rows projected for the mart, stamped with the run's date as a constant."""
    t = marts.account_turnover_range(*_ptr(spark, source_dir), FIRST, LAST)
    return t.select(day_lit(run_date).alias("run_date"), *marts.TURNOVER_COLUMNS)


def _ptr(spark, source_dir):
    L = read_ledger(spark, source_dir)
    return L.postings, L.accounts, L.rates


