"""Month close: seed, daily turnovers, daily balances and the trial balance.

Each step writes its mart by day and is audited with a STARTED event and a
SUCCESS or FAILED event carrying the rows written; per-day counts go to the
slice log.  Later steps read the stored marts back, which cuts the lineage
between steps: a lost executor recomputes at most one step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit import schemas as S
from ledgerkit.functions.calendar import as_day, days_between, report_period
from ledgerkit.plans import marts, restate, trial_balance as tb
from ledgerkit.plans.audit import AuditLog
from ledgerkit.session import store_root, written
from ledgerkit.sources.tables import Ledger, read_ledger
from ledgerkit.store import Store

TURNOVER = S.TURNOVER_MART.name
BALANCE = S.BALANCE_MART.name
REPORT = S.REPORT.name


class MonthClose:
    """Runs the mart steps against one store, auditing every step."""

    def __init__(self, spark: SparkSession, ledger: Ledger, store: Store):
        self.spark, self.ledger, self.store = spark, ledger, store
        self.audit = AuditLog(store)

    def _step(self, process: str, step: str, work: Callable[[], dict]) -> dict:
        log_id = self.audit.start(process)
        try:
            counts = work()
        except Exception as exc:
            self.audit.failure(log_id, process, f"{type(exc).__name__}: {exc}")
            raise
        self.audit.slices(log_id, step, counts)
        self.audit.success(log_id, process, sum(counts.values()))
        return counts

    def turnover_mart(self) -> DataFrame:
        return self.store.read(TURNOVER, S.TURNOVER_MART.schema)

    def balance_mart(self) -> DataFrame:
        return self.store.read(BALANCE, S.BALANCE_MART.schema)

    def stored_balances(self, day: dt.date) -> DataFrame:
        return self.balance_mart().where(F.col("on_date") == F.lit(day))

    def seed(self, seed_date=marts.SEED_DATE) -> dict:
        s = as_day(seed_date)
        L = self.ledger
        return self._step("seed_opening_balances", "seed", lambda: self.store.replace_days(
            marts.seed_opening_balances(L.balances, L.rates, s), BALANCE, "on_date", [s]))

    def turnover(self, first, last, days=None) -> dict:
        """Turnovers for [first, last], or for only ``days`` of that range."""
        L = self.ledger
        df = marts.account_turnover_range(L.postings, L.accounts, L.rates, first, last)
        return self._step("account_turnover", "turnover", lambda: self.store.replace_days(
            df, TURNOVER, "on_date", days or days_between(first, last)))

    def balance(self, first, last) -> dict:
        """Balances for [first, last] from the stored day before ``first``, which must be there."""
        a = as_day(first)
        prior = self.stored_balances(a - dt.timedelta(days=1))
        if prior.isEmpty():
            raise ValueError(f"no balances are stored for {a - dt.timedelta(days=1)}; balances of {a} cannot start without them")
        turnover = self.turnover_mart().where(F.col("on_date").between(F.lit(a), F.lit(as_day(last))))
        spans = marts.balance_spans(prior, turnover, self.ledger.accounts, a, last)
        return self._step("account_balance", "balance", lambda: self.store.replace_days(
            marts.span_days(marts.weekly_spans(spans)), BALANCE, "on_date", days_between(a, last), gathered=True))

    def restate_rates(self, before: DataFrame, first, last) -> DataFrame:
        """Bring the marts of [first, last] up to date after rates arrived late; returns the restated balances.

        ``before`` holds the rates the marts were computed with.  Only days
        whose rows change are written.  Balances are compared with what the
        stored turnovers lead to, so a run that stopped between the two marts
        is finished by the next one, and a further run finds nothing to do.
        The opening snapshot keeps the rate it was seeded with.
        """
        a, b, accounts = as_day(first), as_day(last), self.ledger.accounts
        changed = written(restate.changed_rates(before, self.ledger.rates, a, b), "changed-rates")
        days = sorted(r[0] for r in changed.select("on_date").distinct().collect())
        if not days:
            return self.spark.createDataFrame([], restate.DIFFERENCES)
        stored = self.turnover_mart().where(F.col("on_date").isin(days)).select(*marts.TURNOVER_COLUMNS)
        turnover = written(restate.restated_turnover(stored, accounts, changed), "restated-turnover")
        if moved := sorted(r[0] for r in turnover.where("moved").select("on_date").distinct().collect()):
            self._step("restate_turnover", "turnover", lambda: self.store.replace_days(
                turnover.select(*marts.TURNOVER_COLUMNS), TURNOVER, "on_date", moved))

        touched = turnover.where("touched").select("account_rk").distinct()
        moves = self.turnover_mart().where(F.col("on_date").between(F.lit(days[0]), F.lit(b)))
        differences = written(restate.balance_differences(
            self.balance_mart(), moves, accounts, touched, days[0] - dt.timedelta(days=1), days[0], b), "restated-balances")
        if moved := sorted(r[0] for r in differences.select("on_date").distinct().collect()):
            # Rolled forward from the day before, which stays, so the days to replace need not be read and copied.
            spans = marts.balance_spans(self.stored_balances(days[0] - dt.timedelta(days=1)), moves, accounts, days[0], b)
            self._step("restate_balance", "balance", lambda: self.store.replace_days(
                marts.span_days(marts.weekly_spans(spans)), BALANCE, "on_date", moved, gathered=True))
        return differences

    def report(self, on_dates) -> dict:
        df = tb.trial_balance(self.ledger.accounts, self.ledger.ledgers, self.balance_mart(),
                              self.turnover_mart(), on_dates)
        months = [report_period(d)[0] for d in on_dates]
        return self._step("trial_balance", "report", lambda: self.store.replace_days(
            df, REPORT, "from_date", months))

    def report_rows(self, on_dates) -> DataFrame:
        months = [report_period(d)[0] for d in on_dates]
        return self.store.read(REPORT).where(F.col("from_date").isin(months)).select(*tb.REPORT_COLUMNS)

    def close(self, on_date, seed_date=marts.SEED_DATE, span_first=marts.SPAN_FIRST) -> DataFrame:
        """Close the month before ``on_date``: all marts from the seed to its last day."""
        _, last = report_period(on_date)
        self.seed(seed_date)
        self.turnover(span_first, last)
        self.balance(span_first, last)
        self.report([on_date])
        return self.report_rows([on_date])


def open_close(spark: SparkSession, source_dir: str, job: str, fresh: bool = False) -> MonthClose:
    store = Store(spark, store_root(spark, source_dir, job, fresh))
    return MonthClose(spark, read_ledger(spark, source_dir), store)


# --- jobs of (spark, source_dir) -------------------------------------------

def seed_opening_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the balance mart with the 2017-12-31 snapshot in roubles."""
    mc = open_close(spark, source_dir, "seed")
    mc.seed()
    return mc.balance_mart().where(F.col("on_date") == F.lit(marts.SEED_DATE)).select(*marts.BALANCE_COLUMNS)


def account_turnover_day(spark: SparkSession, source_dir: str, on_date="2018-01-31") -> DataFrame:
    """Replace one day of the turnover mart and return it."""
    d = as_day(on_date)
    mc = open_close(spark, source_dir, "turnover_day")
    mc.turnover(d, d)
    return mc.turnover_mart().where(F.col("on_date") == F.lit(d)).select(*marts.TURNOVER_COLUMNS)


def account_turnover_range(spark: SparkSession, source_dir: str,
                           first=marts.SPAN_FIRST, last=marts.SPAN_LAST) -> DataFrame:
    """Replace every day of [first, last] in the turnover mart and return them."""
    mc = open_close(spark, source_dir, "turnover_range")
    mc.turnover(first, last)
    return (mc.turnover_mart().where(F.col("on_date").between(F.lit(as_day(first)), F.lit(as_day(last))))
            .select(*marts.TURNOVER_COLUMNS))


def account_balance_range(spark: SparkSession, source_dir: str,
                          seed_date=marts.SEED_DATE, last=marts.SPAN_LAST) -> DataFrame:
    """Seed, turnover and balance marts through ``last``; returns the balance days."""
    s = as_day(seed_date)
    first = s + dt.timedelta(days=1)
    mc = open_close(spark, source_dir, "balance_range")
    mc.seed(s)
    mc.turnover(first, last)
    mc.balance(first, last)
    return (mc.balance_mart().where(F.col("on_date").between(F.lit(first), F.lit(as_day(last))))
            .select(*marts.BALANCE_COLUMNS))


def account_balance_day(mc: MonthClose, on_date) -> DataFrame:
    """One day's balances from the stored day before and that day's turnover; all other stored days stay as they are."""
    d = as_day(on_date)
    mc.turnover(d, d)
    mc.balance(d, d)
    return mc.stored_balances(d).select(*marts.BALANCE_COLUMNS)


def trial_balance_month(spark: SparkSession, source_dir: str, on_date="2018-02-01") -> DataFrame:
    """Trial balance of the month before ``on_date``, written to the report table."""
    return open_close(spark, source_dir, "trial_balance_month").close(on_date)


def _close_months(spark: SparkSession, source_dir: str, job: str, first_month, last_month) -> tuple[MonthClose, list[dt.date]]:
    """All marts and reports of the given months, stored."""
    on_dates = tb.month_on_dates(first_month, last_month)
    _, last = report_period(on_dates[-1])
    mc = open_close(spark, source_dir, job)
    mc.seed()
    mc.turnover(marts.SPAN_FIRST, last)
    mc.balance(marts.SPAN_FIRST, last)
    mc.report(on_dates)
    return mc, on_dates


def trial_balance_range(spark: SparkSession, source_dir: str,
                        first_month="2018-01-01", last_month="2018-03-01") -> DataFrame:
    """Trial balances of every month from first_month to last_month in one job."""
    mc, on_dates = _close_months(spark, source_dir, "trial_balance_range", first_month, last_month)
    return mc.report_rows(on_dates)


def trial_balance_subtotals(spark: SparkSession, source_dir: str, first_month="2018-01-01", last_month="2018-03-01") -> DataFrame:
    """The same trial balances with subtotals per first-order account, section, chapter and side."""
    mc, on_dates = _close_months(spark, source_dir, "trial_balance_subtotals", first_month, last_month)
    return tb.subtotals(mc.report_rows(on_dates), mc.ledger.ledgers)


def trial_balance_omissions(spark: SparkSession, source_dir: str, first_month="2018-01-01", last_month="2018-03-01") -> DataFrame:
    """Accounts that the trial balances leave out; fails if these and the reports do not add up to the marts."""
    mc, on_dates = _close_months(spark, source_dir, "trial_balance_omissions", first_month, last_month)
    balance, turnover = mc.balance_mart(), mc.turnover_mart()
    left_out = written(tb.omissions(mc.ledger.accounts, mc.ledger.ledgers, balance, turnover, on_dates), "omissions")
    months = [str(r[0]) for r in tb.unreconciled(mc.report_rows(on_dates), left_out, balance, turnover, on_dates).select("from_date").collect()]
    if months:
        raise ValueError(f"reports and omissions do not add up to the marts in {', '.join(months)}")
    return left_out


def month_close_run(spark: SparkSession, source_dir: str, on_date="2018-02-01") -> DataFrame:
    """Close one month end to end; reruns rewrite the same slices."""
    return open_close(spark, source_dir, "month_close").close(on_date)


def audit_rows_written(spark: SparkSession, source_dir: str, on_date="2018-04-01") -> DataFrame:
    """Rows written per step and slice by a month close on an empty store."""
    mc = open_close(spark, source_dir, "month_close_counts", fresh=True)
    mc.close(on_date)
    return (mc.audit.slice_counts().groupBy("step", "slice_date")
            .agg(F.max("rows_written").alias("rows_written")))
