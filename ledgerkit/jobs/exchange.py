"""Report exchange: export to text, edit, re-import as the copy table, compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit import schemas as S
from ledgerkit.functions.calendar import report_period
from ledgerkit.plans import exchange, marts, trial_balance as tb
from ledgerkit.plans.audit import AuditLog
from ledgerkit.session import computed, store_root
from ledgerkit.sources import report_csv
from ledgerkit.sources.tables import Ledger, read_ledger, read_table
from ledgerkit.store import Store

QUARTER = ("2018-02-01", "2018-03-01", "2018-04-01")
COPY = S.REPORT_COPY.name


def trial_balance_in_memory(L: Ledger, on_dates) -> DataFrame:
    """Trial balances for ``on_dates`` computed straight from the detail tables, without stored marts."""
    last = max(report_period(d)[1] for d in on_dates)
    seed = marts.seed_opening_balances(L.balances, L.rates)
    tv = marts.account_turnover_range(L.postings, L.accounts, L.rates, marts.SPAN_FIRST, last)
    bal = marts.account_balance_range(seed, tv, L.accounts, marts.SPAN_FIRST, last).unionByName(seed)
    return computed(tb.trial_balance(L.accounts, L.ledgers, bal, tv, on_dates), "trial-balance")


def quarter_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarter's trial balances, computed once and stored for the steps that read them."""
    return trial_balance_in_memory(read_ledger(spark, source_dir), QUARTER)


def _adjustments(spark, source_dir):
    return read_table(spark, source_dir, "report_adjustments").select(
        F.col("from_date").cast("date"), F.col("ledger_account").cast("string"),
        F.col("column_name").cast("string"), F.col("factor").cast("decimal(10,4)"))


def _store(spark, source_dir, job, fresh=False):
    return Store(spark, store_root(spark, source_dir, job, fresh))


def import_report(store: Store, path: str) -> DataFrame:
    """Load a report file into the copy table, replacing it whole.

    The file is parsed before anything is replaced; a file that fails to read
    raises and leaves the current copy as it was.  The new copy becomes
    current in one commit, and the audit records the rows loaded.
    """
    audit = AuditLog(store)
    log_id = audit.start("report_import_csv")
    try:
        rows = report_csv.read_report_file(store.spark, path)
        loaded = store.publish(rows, COPY)
    except Exception as exc:
        audit.failure(log_id, "report_import_csv", f"{type(exc).__name__}: {exc}")
        raise
    audit.success(log_id, "report_import_csv", loaded, f"loaded {path}")
    return store.current(COPY)


def report_export_csv(spark: SparkSession, source_dir: str, on_date="2018-02-01") -> DataFrame:
    """Write the month's trial balance as a text file; returns its numbered lines."""
    report = trial_balance_in_memory(read_ledger(spark, source_dir), [on_date])
    store = _store(spark, source_dir, "report_export")
    folder = f"{store.root}/exports/f101_{report_period(on_date)[0].isoformat()}"
    report_csv.write_report_file(report, folder)
    return report_csv.read_file_lines(spark, folder)


def report_import_csv(spark: SparkSession, source_dir: str, on_date="2018-02-01") -> DataFrame:
    """Export the month's trial balance, then import that file as the copy table."""
    report = trial_balance_in_memory(read_ledger(spark, source_dir), [on_date])
    store = _store(spark, source_dir, "report_import")
    folder = f"{store.root}/exports/f101_{report_period(on_date)[0].isoformat()}"
    report_csv.write_report_file(report, folder)
    return import_report(store, folder)


def report_adjust(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarter's trial balances with the requested cell edits applied."""
    report = quarter_report(spark, source_dir)
    return exchange.adjust_report(report, _adjustments(spark, source_dir))


def report_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export each month, edit each file, import the edited files as the copy."""
    report = quarter_report(spark, source_dir)
    adjustments = _adjustments(spark, source_dir)
    store = _store(spark, source_dir, "report_round_trip", fresh=True)
    edited = []
    for d in QUARTER:
        month = report_period(d)[0]
        base = f"{store.root}/exports/f101_{month.isoformat()}"
        report_csv.write_report_file(report.where(F.col("from_date") == F.lit(month)), base)
        exported = report_csv.read_report_file(spark, base)
        report_csv.write_report_file(exchange.adjust_report(exported, adjustments), base + "_modified")
        edited.append(base + "_modified")
    audit = AuditLog(store)
    log_id = audit.start("report_import_csv")
    rows = report_csv.read_report_file(spark, edited)
    loaded = store.publish(rows, COPY)
    audit.success(log_id, "report_import_csv", loaded, "loaded edited files")
    return store.current(COPY)


def report_diff(spark: SparkSession, source_dir: str, keys=("from_date", "ledger_account"),
                measure: str = "balance_out_rub") -> DataFrame:
    """Cells of one measure that differ between the trial balance and its edited copy."""
    report = quarter_report(spark, source_dir)
    modified = exchange.adjust_report(report, _adjustments(spark, source_dir))
    return exchange.report_diff(report, modified, keys, measure)


def append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each month's trial balance once to a history table."""
    report = quarter_report(spark, source_dir)
    store = _store(spark, source_dir, "report_history", fresh=True)
    for d in QUARTER:
        store.append(report.where(F.col("from_date") == F.lit(report_period(d)[0])), "dm_f101_round_f_history")
    return store.read("dm_f101_round_f_history").select(*tb.REPORT_COLUMNS)
