"""Plan shape: built-in operators only, filters at the scan, one postings scan."""

from __future__ import annotations

from ledgerkit.plans import marts
from ledgerkit.sources.tables import read_ledger


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_turnover_plan(spark, small_dir):
    L = read_ledger(spark, small_dir)
    p = plan(marts.account_turnover_range(L.postings, L.accounts, L.rates))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert p.count("ft_posting_f.parquet") == 1
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date,2018-01-01)" in p
    assert "partial_sum" in p


def test_balance_plan(spark, small_dir):
    L = read_ledger(spark, small_dir)
    p = plan(marts.balance_range_from_tables(L.balances, L.postings, L.accounts, L.rates))
    assert "PythonUDF" not in p and "BroadcastNestedLoopJoin" not in p
    assert p.count("ft_posting_f.parquet") == 1
    assert "Window" in p
