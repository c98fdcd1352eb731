"""Streaming run status against the batch fold, and ranges against single days."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from ledgerkit.jobs.close import MonthClose
from ledgerkit.plans import marts
from ledgerkit.plans.audit import run_state
from ledgerkit.schemas import AUDIT_EVENTS
from ledgerkit.session import shared_root
from ledgerkit.sources.tables import read_ledger
from ledgerkit.store import Store
from ledgerkit.streaming import audit as stream_audit
from ledgerkit.streaming.marts import apply_turnover_batch
from tests.conftest import rows_of


def ts(m):
    return dt.datetime(2018, 3, 1, 9, m)


def test_run_status_stream_matches_batch_fold(spark):
    root = f"{shared_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    store = Store(spark, f"{root}/store")
    # Invented audit events in three arrivals: late, repeated and closing events.
    arrivals = [
        [(1, 7, "turnover", ts(0), "STARTED", None, None), (2, 8, "balance", ts(1), "STARTED", None, None)],
        [(4, 7, "turnover", ts(9), "SUCCESS", 90, "done"), (4, 7, "turnover", ts(9), "SUCCESS", 90, "done")],
        [(3, 7, "turnover", ts(5), "FAILED", None, "retry"), (5, 9, "report", ts(2), "SUCCESS", 3, None)],
    ]
    landing = f"{root}/landing"
    for batch in arrivals:
        spark.createDataFrame(batch, AUDIT_EVENTS.schema).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(AUDIT_EVENTS.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = stream_audit.start_run_status_stream(stream, store, f"{root}/checkpoint")
    q.processAllAvailable()
    q.stop()
    everything = spark.createDataFrame([e for b in arrivals for e in b], AUDIT_EVENTS.schema)
    assert rows_of(stream_audit.current_run_states(store)) == rows_of(run_state(everything))


def test_turnover_range_equals_single_days(spark, small_dir):
    L = read_ledger(spark, small_dir)
    days = [dt.date(2018, 1, 31), dt.date(2018, 2, 1), dt.date(2018, 2, 2)]
    whole = marts.account_turnover_range(L.postings, L.accounts, L.rates, days[0], days[-1])
    singles = None
    for d in days:
        one = marts.account_turnover_day(L.postings, L.accounts, L.rates, d)
        singles = one if singles is None else singles.unionByName(one)
    assert rows_of(whole) == rows_of(singles)


def test_split_balance_range_equals_whole(spark, small_dir):
    L = read_ledger(spark, small_dir)
    store = Store(spark, f"{shared_root(spark)}/split-{uuid.uuid4().hex[:8]}")
    mc = MonthClose(spark, L, store)
    mc.seed()
    mc.turnover(marts.SPAN_FIRST, marts.SPAN_LAST)
    mc.balance(marts.SPAN_FIRST, dt.date(2018, 2, 9))
    mc.balance(dt.date(2018, 2, 10), marts.SPAN_LAST)
    split = mc.balance_mart().where(F.col("on_date") >= F.lit(marts.SPAN_FIRST)).select(*marts.BALANCE_COLUMNS)
    whole = marts.balance_range_from_tables(L.balances, L.postings, L.accounts, L.rates)
    assert rows_of(split) == rows_of(whole)


def test_a_replayed_batch_of_postings_counts_once(spark, small_dir):
    L = read_ledger(spark, small_dir)
    root = f"{shared_root(spark)}/replay-{uuid.uuid4().hex[:8]}"
    mc = MonthClose(spark, L, Store(spark, f"{root}/store"))
    for batch in (0, 1, 1):
        part = L.postings.where(F.pmod("debet_account_rk", F.lit(2)) == batch)
        apply_turnover_batch(mc, part, batch, f"{root}/sums", marts.SPAN_FIRST, marts.SPAN_LAST)
    whole = marts.account_turnover_range(L.postings, L.accounts, L.rates)
    assert rows_of(mc.turnover_mart().select(*marts.TURNOVER_COLUMNS)) == rows_of(whole)
