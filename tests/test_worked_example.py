"""A hand-worked ledger: three accounts, two ledgers, January 2018.

Account 3 has no version on day 2, so its balance restarts from 0 on day 3
and its seed of 7 is lost; ledger 30102 closes at 140, not 147.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerkit.plans import marts, trial_balance as tb

JAN = dt.date(2018, 1, 1)
END = dt.date(2050, 12, 31)


def day(n: int) -> dt.date:
    return dt.date(2018, 1, n)


@pytest.fixture(scope="module")
def ledger(spark):
    accounts = spark.createDataFrame([
        (day(1), day(31), 1, "30102810000000000001", "А", 643, "643"),
        (day(1), day(31), 2, "30111840000000000002", "П", 840, "840"),
        (day(1), day(1), 3, "30102810000000000003", "А", 810, "810"),
        (day(3), day(31), 3, "30102810000000000003", "А", 810, "810"),
    ], "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, "
       "char_type string, currency_rk long, currency_code string")
    rates = spark.createDataFrame([
        (day(1), day(1), 840, D("50"), "840"),
        (day(2), day(31), 840, D("60"), "840"),
    ], "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource decimal(14,8), code_iso_num string")
    balances = spark.createDataFrame([
        (dt.date(2017, 12, 31), 1, 643, D("100")), (dt.date(2017, 12, 31), 2, 840, D("10")),
        (dt.date(2017, 12, 31), 3, 810, D("7")),
    ], "on_date date, account_rk long, currency_rk long, balance_out decimal(23,8)")
    postings = spark.createDataFrame([
        (day(1), 2, 1, D("2"), D("100")), (day(2), 1, 2, D("60"), D("1")),
        (day(2), 3, 9, D("5"), D("5")), (day(3), 1, 3, D("4"), D("4")),
    ], "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    ledgers = spark.createDataFrame([
        (30102, dt.date(2008, 1, 1), END, "А", "А"), (30111, dt.date(2008, 1, 1), END, "А", "П"),
    ], "ledger_account long, start_date date, end_date date, chapter string, characteristic string")
    return accounts, rates, balances, postings, ledgers


def test_turnover(ledger):
    accounts, rates, _, postings, _ = ledger
    got = {(r.on_date.day, r.account_rk): (r.credit_amount, r.credit_amount_rub, r.debet_amount, r.debet_amount_rub)
           for r in marts.account_turnover_range(postings, accounts, rates, day(1), day(31)).collect()}
    assert got == {
        (1, 1): (0, 0, 100, 100), (1, 2): (2, 100, 0, 0), (2, 1): (60, 60, 0, 0),
        (2, 2): (0, 0, 1, 60), (3, 1): (4, 4, 0, 0), (3, 3): (0, 0, 4, 4),
    }


def test_balances(ledger):
    accounts, rates, balances, postings, _ = ledger
    seed = marts.seed_opening_balances(balances, rates)
    tv = marts.account_turnover_range(postings, accounts, rates, day(1), day(31))
    got = {(r.account_rk, r.on_date.day): (r.balance_out, r.balance_out_rub)
           for r in marts.account_balance_range(seed, tv, accounts, day(1), day(31)).collect()}
    assert got[(1, 1)] == (200, 200) and got[(1, 2)] == (140, 140) and got[(1, 31)] == (136, 136)
    assert got[(2, 1)] == (12, 110) and got[(2, 2)] == (11, 50) and got[(2, 31)] == (11, 50)
    assert got[(3, 1)] == (7, 7) and (3, 2) not in got and got[(3, 3)] == (4, 4) and got[(3, 31)] == (4, 4)
    assert len(got) == 31 + 31 + 30


def test_trial_balance(ledger):
    accounts, rates, balances, postings, ledgers = ledger
    seed = marts.seed_opening_balances(balances, rates)
    tv = marts.account_turnover_range(postings, accounts, rates, day(1), day(31))
    bal = marts.account_balance_range(seed, tv, accounts, day(1), day(31)).unionByName(seed)
    rows = {r.ledger_account: r for r in tb.trial_balance(accounts, ledgers, bal, tv, ["2018-02-01"]).collect()}
    a, b = rows["30102"], rows["30111"]
    assert (a.balance_in_rub, a.turn_deb_rub, a.turn_cre_rub, a.balance_out_rub) == (107, 104, 64, 140)
    assert (a.balance_in_val, a.turn_deb_val, a.turn_cre_val, a.balance_out_val) == (0, 0, 0, 0)
    assert (b.balance_in_val, b.turn_deb_val, b.turn_cre_val, b.balance_out_val) == (10, 60, 100, 50)
    assert (b.balance_in_rub, b.balance_out_rub) == (0, 0)
    assert a.characteristic == "А" and b.characteristic == "П"
    assert a.from_date == day(1) and a.to_date == day(31)
    assert a.balance_out_total == a.balance_out_rub + a.balance_out_val
