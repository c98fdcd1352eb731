"""Loading extracts into stored tables: what is written, quarantined and audited, and what a stopped load leaves."""

import pytest
from ledgerkit.plans.audit import AuditLog
from ledgerkit.plans.loading import TABLES
from ledgerkit.store import Store

# Invented extract files; the second balance file has an unknown column.
BALANCES = b"on_date;account_rk;currency_rk;balance_out"
POSTINGS = b"oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount"
FILES = {
    "d1/ft_balance_f.csv": [BALANCES, b"31.12.2017;1;1;10,5", b"31.12.2017;2;1;7"],
    "d2/ft_balance_f.csv": [BALANCES + b";extra", b"31.12.2017;3;1;1;x"],
    "d1/ft_posting_f.csv": [POSTINGS, b"01.01.2018;1;2;5;5", b"01.01.2018;1;2;5;5", b"02.01.2018;2;1;3;3"],
}


def counts(store):
    return {t: store.current(t).count() for t in ("ft_balance_f", "ft_posting_f")}


def runs(store):
    return {r.process_name: r for r in AuditLog(store).runs().orderBy("log_id").collect()}


def test_commits_without_a_time_still_count(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    version, _ = store.write_version(spark.range(2), "t")
    spark.createDataFrame([("t", version)], "table_name string, version string").write.parquet(store.path("_commits"))
    assert store.current("t").count() == 2
    store.publish(spark.range(5), "t")
    assert store.current("t").count() == 5
