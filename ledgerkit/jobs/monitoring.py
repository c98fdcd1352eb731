"""Monitoring and review jobs over the first quarter of 2018.

These compute from the detail tables directly and leave the stored marts alone:
they are read-only views a ledger team runs between month closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.plans import marts, monitoring as mon, trial_balance as tb
from ledgerkit.session import computed, written
from ledgerkit.sources.tables import read_ledger, read_table

FIRST, LAST = marts.SPAN_FIRST, marts.SPAN_LAST


def _turnover(spark, source_dir, with_version=False):
    L = read_ledger(spark, source_dir)
    return marts.account_turnover_range(L.postings, L.accounts, L.rates, FIRST, LAST, with_version)


def _balances(spark, source_dir):
    """The quarter's balances with their account versions; days are filled in as they are read."""
    L = read_ledger(spark, source_dir)
    _, spans = _spans(L)
    return L, marts.span_days(computed(spans, "balance-spans"), with_version=True)


def unmatched_posting_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    L = read_ledger(spark, source_dir)
    return mon.unmatched_posting_sides(L.postings, L.accounts)


def overlapping_account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.overlapping_account_versions(read_ledger(spark, source_dir).accounts)


def account_validity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.account_validity_gaps(read_ledger(spark, source_dir).accounts)


def missing_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.missing_exchange_rates(_turnover(spark, source_dir, with_version=True))


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.duplicate_postings(read_ledger(spark, source_dir).postings)


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    L, bal = _balances(spark, source_dir)
    tv = marts.account_turnover_range(L.postings, L.accounts, L.rates, FIRST, LAST)
    return mon.dormant_accounts(bal, tv, FIRST, LAST)


def exchange_rate_on_date(spark: SparkSession, source_dir: str, on_date="2018-02-07") -> DataFrame:
    L = read_ledger(spark, source_dir)
    return mon.exchange_rate_on_date(L.currencies, L.rates, on_date)


def approx_distinct_accounts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.approx_distinct_accounts_daily(read_ledger(spark, source_dir).postings)


def ledger_turnover_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.ledger_turnover_day(_turnover(spark, source_dir, with_version=True))


def currency_exposure_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    _, bal = _balances(spark, source_dir)
    return mon.currency_exposure_month_end(bal, FIRST, LAST)


def account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    _, bal = _balances(spark, source_dir)
    return mon.account_statement(bal)


def top_accounts_by_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.top_accounts_by_turnover(_turnover(spark, source_dir))


def ledger_balance_day(spark: SparkSession, source_dir: str) -> DataFrame:
    L, bal = _balances(spark, source_dir)
    return mon.ledger_balance_day(bal, L.ledgers, FIRST, LAST)


def ledger_correspondence_month(spark: SparkSession, source_dir: str) -> DataFrame:
    L = read_ledger(spark, source_dir)
    return mon.ledger_correspondence(L.postings, L.accounts, L.rates)


def revalue_foreign_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    L = read_ledger(spark, source_dir)
    balances = marts.balance_range_from_tables(L.balances, L.postings, L.accounts, L.rates, marts.SEED_DATE, LAST)
    return computed(mon.revaluation(balances, L.accounts, L.rates, FIRST, LAST), "revaluation")


def overdrawn_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    _, spans = _spans(read_ledger(spark, source_dir))
    return computed(mon.overdrawn_periods(spans), "overdrawn-periods")


def _spans(L):
    """The opening balances, and the quarter's balances as spans of unchanged days."""
    seed = marts.seed_opening_balances(L.balances, L.rates)
    turnover = marts.account_turnover_range(L.postings, L.accounts, L.rates, FIRST, LAST)
    return seed, marts.balance_spans(seed, turnover, L.accounts, FIRST, LAST)


def _marts(L):
    """Turnovers with their account versions, stored so that all readers share one scan of the postings, and balances from the seed on."""
    seed = marts.seed_opening_balances(L.balances, L.rates)
    turnover = written(marts.account_turnover_range(L.postings, L.accounts, L.rates, FIRST, LAST, with_version=True), "turnover")
    return turnover, marts.account_balance_range(seed, turnover, L.accounts, FIRST, LAST).unionByName(seed)


def balance_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    seed, spans = _spans(read_ledger(spark, source_dir))
    columns = ["account_rk", "first_day", "last_day", "balance_out_rub"]
    opening = seed.select("account_rk", F.col("on_date").alias("first_day"), F.col("on_date").alias("last_day"), "balance_out_rub")
    return computed(mon.balance_ageing(spans.select(*columns).unionByName(opening), LAST), "balance-ageing")


def roll_difference_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    L = read_ledger(spark, source_dir)
    turnover, balances = _marts(L)
    return tb.roll_difference_causes(L.accounts, L.ledgers, balances, turnover, tb.month_on_dates("2018-01-01", "2018-03-01"))


def accounts_valid_on(spark: SparkSession, source_dir: str, on_date="2018-02-28") -> DataFrame:
    L = read_ledger(spark, source_dir)
    return mon.accounts_valid_on(L.accounts, L.ledgers, on_date)


def preview_rows(spark: SparkSession, source_dir: str, on_date="2018-01-31", n: int = 20) -> DataFrame:
    return mon.preview_rows(read_ledger(spark, source_dir).postings, on_date, n)


COUNTED_TABLES = ("md_account_d", "md_currency_d", "md_exchange_rate_d", "md_ledger_account_s",
                  "ft_balance_f", "ft_posting_f", "extract_lines", "report_adjustments", "etl_log_events")


def table_row_counts(spark: SparkSession, source_dir: str, tables=COUNTED_TABLES) -> DataFrame:
    return mon.table_row_counts({t: read_table(spark, source_dir, t) for t in tables})


def trial_balance_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    L = read_ledger(spark, source_dir)
    on_dates = tb.month_on_dates("2018-01-01", "2018-03-01")
    seed = marts.seed_opening_balances(L.balances, L.rates)
    tv = marts.account_turnover_range(L.postings, L.accounts, L.rates, FIRST, LAST)
    bal = marts.account_balance_range(seed, tv, L.accounts, FIRST, LAST).unionByName(seed)
    return tb.consistency(computed(tb.trial_balance(L.accounts, L.ledgers, bal, tv, on_dates), "trial-balance"))
