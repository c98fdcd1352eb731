"""Steps of the month close on a store: missing days, chosen days, pruned reads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.text import decimal_comma_text
from ledgerkit.jobs import operators
from ledgerkit.jobs.close import open_close
from ledgerkit.plans import trial_balance as tb
from ledgerkit.sources.extracts import decode


def day(n: int) -> dt.date:
    return dt.date(2018, 1, n)


def per_day(mart):
    return {r[0]: r[1] for r in mart.groupBy("on_date").count().collect()}


@pytest.fixture(scope="module")
def closed(spark, small_dir):
    mc = open_close(spark, small_dir, "steps", fresh=True)
    mc.turnover(day(1), day(31))
    return mc


def test_balances_need_the_day_before(closed):
    with pytest.raises(ValueError, match="2018-01-09"):
        closed.balance(day(10), day(10))
    closed.seed()
    closed.balance(day(1), day(31))
    assert not closed.stored_balances(day(31)).isEmpty()


def test_trial_balance_reads_only_its_days(closed):
    L = closed.ledger
    report = tb.trial_balance(L.accounts, L.ledgers, closed.balance_mart(), closed.turnover_mart(), ["2018-02-01"])
    plan = report._jdf.queryExecution().executedPlan().toString()
    filters = [line.split("PartitionFilters: ")[1].split("PushedFilters")[0] for line in plan.splitlines() if "PartitionFilters: [" in line]
    marts = [f for f in filters if "on_date" in f]
    assert len(marts) >= 3
    assert all(" IN (" in f or " INSET " in f or ">=" in f or " = " in f for f in marts)


def test_one_carriage_return_is_dropped(spark):
    line = spark.range(1).select(decode(F.lit(bytearray(b"a\r\r")), F.lit("utf-8")))
    assert line.first()[0] == "a\r"


def test_missing_rates_count_as_defaulted(spark, small_dir):
    rows = operators.join_rate_or_default(spark, small_dir).where("defaulted").select("rate").distinct().collect()
    assert [r[0] for r in rows] == [D(1)]


def test_zero_is_plain_text_in_any_session(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(D(0),), (D("-1234567.5"),)], "v decimal(23,8)")
        assert [r[0] for r in df.select(decimal_comma_text(F.col("v"))).collect()] == ["0,0", "-1234567,5"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
