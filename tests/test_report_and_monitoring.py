"""Report file format and the approximate distinct-account monitor."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerkit.jobs import exchange, monitoring
from ledgerkit.sources.tables import read_ledger


def test_export_file_format(spark, small_dir):
    lines = [r.line for r in exchange.report_export_csv(spark, small_dir).orderBy("line_no").collect()]
    header = lines[0].split(";")
    assert header[:5] == ["from_date", "to_date", "chapter", "ledger_account", "characteristic"] and len(header) == 17
    body = [l.split(";") for l in lines[1:]]
    assert [r[3] for r in body] == sorted(r[3] for r in body)
    assert all(r[0] == "2018-01-01" and r[1] == "2018-01-31" for r in body)
    for r in body:
        for v in r[5:]:
            assert "." not in v and "," in v and not v.endswith("0,") and (v.endswith(",0") or not v.endswith("0"))


def test_approx_distinct_within_five_percent(spark, small_dir):
    p = read_ledger(spark, small_dir).postings
    exact = (p.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("a"))
             .groupBy("oper_date").agg(F.countDistinct("a").alias("n"), (F.count(F.lit(1)) / 2).alias("rows")))
    got = monitoring.approx_distinct_accounts_daily(spark, small_dir).join(exact, "oper_date", "full").collect()
    assert got and all(abs(r.accounts_est - r.n) <= 0.05 * r.n and r.exact_rows == r.rows for r in got)
