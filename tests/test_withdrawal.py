"""Taking back a drop of extracts, and the log of what each drop changed.  The extract files are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerkit.jobs.withdrawal import withdraw
from ledgerkit.plans import loading
from ledgerkit.session import written
from ledgerkit.sources import extracts as X
from ledgerkit.sources.tables import read_table
from ledgerkit.store import Store
from ledgerkit.streaming.extracts import apply_extract_batch
from tests.test_extracts import made_up_lines

BALANCES = b"on_date;account_rk;currency_rk;balance_out"
POSTINGS = b"oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount"
EXTRACTS = {
    "d1/ft_balance_f.csv": [BALANCES, b"31.12.2017;1;1;10", b"31.12.2017;2;1;20", b"31.12.2017;3;1;"],
    "d1/ft_posting_f.csv": [POSTINGS, b"01.01.2018;1;2;5;5", b"01.01.2018;1;2;5;5"],
    # Equal to the first row though written otherwise, two new values for account 2, and a new account.
    "d2/ft_balance_f.csv": [BALANCES, b"2017-12-31;01;1;10,0", b"2017-12-31;2;1;21", b"2017-12-31;2;7;22", b"2017-12-31;4;1;40"],
    "d2/ft_posting_f.csv": [POSTINGS, b"01.01.2018;1;2;5;5"],
    # Rejected: an unknown column.
    "d2/md_currency_d.csv": [b"currency_rk;data_actual_date;extra", b"1;01.01.2018;x"],
    "d10/ft_balance_f.csv": [BALANCES, b"31.12.2017;3;1;0"],
}


def stored(store):
    return {spec.name: sorted(map(tuple, store.current(spec.name).select("file_name", "line_no", *spec.names).collect()), key=repr)
            for spec in loading.TABLES}


def test_only_parts_with_rows_of_the_drop_are_written(spark, tmp_path):
    store, lines = Store(spark, str(tmp_path)), made_up_lines(spark, EXTRACTS)
    for i, drop in enumerate(("d1", "d2")):
        apply_extract_batch(store, lines.where(F.col("file_name").startswith(f"{drop}/ft")), i)
    before = store.parts("ft_posting_f")
    assert withdraw(store, lines, "d2").where("table_name = 'ft_posting_f'").count() == 1
    after = store.parts("ft_posting_f")
    assert before[0] == after[0] and before[1] not in after and store.current("ft_posting_f").count() == 2


def logs_of(lines):
    parsed = X.parse_extracts(lines)
    parsed = X.ParsedExtracts(written(parsed.headers, "headers"), written(parsed.data, "lines"))
    return loading.settle([loading.load_table(parsed, spec) for spec in loading.TABLES if spec.key])[0]


def test_replayed_log_gives_the_loaded_tables(spark, small_dir):
    for load in logs_of(read_table(spark, small_dir, "extract_lines").select("file_name", "line_no", "line")):
        spec = load.spec
        changed = load.kept_in_file.join(loading.change_log(load), ["file_name", "line_no"]).select("file_name", "line_no", *spec.names)
        replayed = loading.keep_last(changed, [F.col(k) for k in spec.key], F.struct("file_name", "line_no")).select(*spec.names)
        loaded = load.table.select(*spec.names)
        assert replayed.exceptAll(loaded).isEmpty() and loaded.exceptAll(replayed).isEmpty() and not loaded.isEmpty()
