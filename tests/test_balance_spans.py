"""Balances are computed for what changes them, not for every day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerkit.jobs import exchange, monitoring, operators
from ledgerkit.plans import marts, trial_balance as tb
from ledgerkit.schemas import ACCOUNTS, BALANCE_MART, TURNOVER_MART
from ledgerkit.sources.tables import read_ledger
from ledgerkit.store import open_days
from tests.test_plans import plan

FIRST, LAST = dt.date(2018, 1, 1), dt.date(2018, 3, 31)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n - 1)


def test_spans_of_versions_gaps_and_moves(spark):
    # Invented accounts: 1 never moves; 2 has a passive version inside an active one, then a gap.
    versions = [(1, day(-400), dt.date(2050, 12, 31), "А"), (2, day(-9), day(30), "А"), (2, day(10), day(12), "П"), (2, day(41), day(90), "А")]
    accounts = spark.createDataFrame(
        [dict(account_rk=rk, data_actual_date=a, data_actual_end_date=b, char_type=side, account_number="40702" + "0" * 15,
              currency_rk=1, currency_code="643") for rk, a, b, side in versions], ACCOUNTS.schema)
    seed = spark.createDataFrame([dict(on_date=day(0), account_rk=rk, balance_out=Decimal(100), balance_out_rub=Decimal(100)) for rk in (1, 2)],
                                 BALANCE_MART.schema)
    moved = [(day(5), 7), (day(11), 3), (day(20), 1), (day(35), 50), (day(41), 4)]
    turnover = spark.createDataFrame(
        [dict(on_date=d, account_rk=2, credit_amount=Decimal(0), credit_amount_rub=Decimal(0), debet_amount=Decimal(n), debet_amount_rub=Decimal(n))
         for d, n in moved], TURNOVER_MART.schema)
    spans = marts.balance_spans(seed, turnover, accounts, FIRST, LAST)
    got = sorted((r.account_rk, r.first_day, r.last_day, int(r.balance_out)) for r in spans.collect())
    assert got == [(1, day(1), day(90), 100), (2, day(1), day(4), 100), (2, day(5), day(9), 107), (2, day(10), day(10), 107),
                   (2, day(11), day(12), 104), (2, day(13), day(19), 104), (2, day(20), day(30), 105), (2, day(41), day(90), 4)]
    weekly = marts.span_days(marts.weekly_spans(spans)).collect()
    assert sorted(map(tuple, weekly)) == sorted(map(tuple, marts.span_days(spans).collect())) and len(weekly) == 90 + 80


def test_previous_day_needs_one_scan_of_postings(spark, small_dir):
    assert plan(operators.join_previous_day(spark, small_dir)).count("ft_posting_f.parquet") == 1


def test_previous_day_shuffles_spans_and_not_their_days(spark, small_dir):
    after_days, _ = plan(operators.join_previous_day(spark, small_dir)).split("explode(sequence(first_day", 1)
    assert "Exchange" not in after_days and "Sort" not in after_days


def test_turnovers_find_their_versions_without_a_sort(spark, small_dir):
    assert "Window" not in plan(operators.join_valid_version(spark, small_dir))


def test_versions_are_not_sent_whole_to_every_task(spark, small_dir):
    text = plan(operators.join_valid_version(spark, small_dir))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_day_writes_start_with_many_small_partitions(spark):
    def partitions() -> bool:
        return "hashpartitioning(n#" in (text := plan(spark.range(9).selectExpr("id % 3 AS n").groupBy("n").count())) and ", 400)" in text

    with open_days(spark):
        assert partitions()
    assert not partitions()


def test_day_writes_read_and_shuffle_little_in_each_task(spark):
    names = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
    before = [spark.conf.get(name) for name in names]
    with open_days(spark):
        assert [spark.conf.get(name) for name in names] == ["16MB", "32MB"]
    assert [spark.conf.get(name) for name in names] == before


@pytest.mark.parametrize("job", [monitoring.account_statement, monitoring.overdrawn_periods, monitoring.revalue_foreign_balances])
def test_balances_leave_no_shuffle_to_the_caller(spark, small_dir, job):
    assert "Exchange" not in plan(job(spark, small_dir))


def test_trial_balances_leave_no_shuffle_to_the_caller(spark, small_dir):
    assert "Exchange" not in plan(exchange.trial_balance_in_memory(read_ledger(spark, small_dir), ["2018-02-01"]))


@pytest.mark.parametrize("job", [monitoring.ledger_balance_day, operators.sort_report])
def test_reports_leave_no_window_over_accounts_to_the_caller(spark, small_dir, job):
    assert "account_rk" not in "".join(line for line in plan(job(spark, small_dir)).splitlines() if "Window" in line or "Exchange" in line)


def test_month_facts_are_summed_after_the_shuffle(spark):
    balances = spark.createDataFrame([dict(on_date=day(0), account_rk=1, balance_out=Decimal(5), balance_out_rub=Decimal(5))], BALANCE_MART.schema)
    amounts = {c: Decimal(2) for c in ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")}
    turnover = spark.createDataFrame([dict(on_date=day(n), account_rk=1, **amounts) for n in (3, 4)], TURNOVER_MART.schema)
    facts = tb.month_facts(balances, turnover, tb._periods_frame(spark, [(day(1), day(31))]))
    before_shuffle = plan(facts).split("Exchange hashpartitioning")[1:]
    assert len(before_shuffle) == 1 and "Aggregate" not in before_shuffle[0]
    assert [(r.account_rk, r.bin, r.deb, r.cre, r.bout) for r in facts.collect()] == [(1, 5, 4, 4, None)]
