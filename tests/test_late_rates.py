"""Marts after late exchange rates, on a small hand-made ledger, against marts computed with all rates."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest

from ledgerkit import schemas as S
from ledgerkit.jobs.close import MonthClose
from ledgerkit.plans import marts
from ledgerkit.sources.tables import Ledger
from ledgerkit.store import Store
from tests.conftest import rows_of

END = dt.date(2050, 12, 31)
SPAN = (dt.date(2018, 1, 1), dt.date(2018, 1, 12))


def day(n):
    return dt.date(2018, 1, n)


@pytest.fixture(scope="module")
def ledger(spark):
    def table(spec, rows):
        return spark.createDataFrame(rows, spec.schema)

    # Account 2 has no version on day 9, so its balance restarts there; account 3 is in roubles.
    accounts = [(1, day(1), END, "1", "А", 840, "840"), (2, day(1), day(8), "2", "П", 840, "840"), (2, day(10), END, "2", "П", 840, "840"),
                (3, day(1), END, "3", "А", 643, "643"), (4, day(1), END, "4", "А", 978, "978")]
    rates = [(day(1), END, 840, D(50), "840"), (day(5), day(6), 840, D(60), "840"), (day(5), day(6), 978, D(70), "978")]
    postings = [(day(n), 1, 2, D(n), D(2 * n)) for n in (2, 5, 6, 7, 11)] + [(day(5), 3, 1, D(100), D(2)), (day(6), 3, 3, D(1), None)]
    balances = [(dt.date(2017, 12, 31), k, 840, D(10)) for k in (1, 2, 3, 4)]
    return Ledger(table(S.ACCOUNTS, accounts), table(S.CURRENCIES, []), table(S.RATES, rates), table(S.LEDGERS, []),
                  table(S.BALANCES, balances), table(S.POSTINGS, postings))


def test_restated_marts_equal_new_ones(spark, ledger, tmp_path):
    early = ledger.rates.where("data_actual_date != '2018-01-05'")
    old = MonthClose(spark, replace(ledger, rates=early), Store(spark, str(tmp_path)))
    old.seed()
    old.turnover(*SPAN)
    old.balance(*SPAN)
    before = {(r.on_date, r.account_rk): r.balance_out_rub for r in old.balance_mart().collect()}

    mc = MonthClose(spark, ledger, old.store)
    restated = mc.restate_rates(early, *SPAN).collect()
    turnover = marts.account_turnover_range(ledger.postings, ledger.accounts, ledger.rates, *SPAN)
    assert rows_of(mc.turnover_mart().select(*marts.TURNOVER_COLUMNS)) == rows_of(turnover)
    want = marts.account_balance_range(mc.stored_balances(dt.date(2017, 12, 31)), turnover, ledger.accounts, *SPAN)
    assert rows_of(mc.balance_mart().where("on_date > '2017-12-31'").select(*marts.BALANCE_COLUMNS)) == rows_of(want)

    after = {(r.on_date, r.account_rk): r.balance_out_rub for r in want.collect()}
    assert {(r.on_date, r.account_rk): (r.rub_before, r.rub_after, r.difference) for r in restated} == {
        k: (before[k], v, v - before[k]) for k, v in after.items() if v != before[k]}
    # Account 4 had no postings; account 2's difference ends at its gap.
    assert {r.account_rk for r in restated} == {1, 2} and max(r.on_date for r in restated if r.account_rk == 2) == day(8)
    written = {(r.step, r.slice_date) for r in mc.audit.slice_counts().orderBy("log_id").collect()[-10:]}
    assert written == {("turnover", day(5)), ("turnover", day(6)), *(("balance", day(n)) for n in range(5, 13))}
    assert mc.restate_rates(early, *SPAN).isEmpty() and mc.restate_rates(ledger.rates, *SPAN).isEmpty()
