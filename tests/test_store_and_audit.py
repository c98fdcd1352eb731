"""Store write patterns, table maintenance and the audit fold."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from ledgerkit.plans.audit import latest_runs, run_state
from ledgerkit.schemas import AUDIT_EVENTS
from ledgerkit.session import shared_root
from ledgerkit.store import Store


@pytest.fixture()
def store(spark):
    return Store(spark, f"{shared_root(spark)}/test-store-{uuid.uuid4().hex[:8]}")


def days(n):
    return [dt.date(2018, 1, i) for i in range(1, n + 1)]


def test_replace_days_empties_days_without_rows(spark, store):
    df = spark.createDataFrame([(d, i) for i, d in enumerate(days(3))], "on_date date, v long")
    assert store.replace_days(df, "t", "on_date", days(3)) == dict(zip(days(3), [1, 1, 1]))
    again = df.where(F.col("on_date") != F.lit(days(3)[1]))
    for _ in range(2):
        counts = store.replace_days(again, "t", "on_date", days(3)[1:])
    assert counts == {days(3)[1]: 0, days(3)[2]: 1}
    got = sorted((r.on_date, r.v) for r in store.read("t").collect())
    assert got == [(days(3)[0], 0), (days(3)[2], 2)]


def test_publish_switches_versions(spark, store):
    schema = "k long, v string"
    with pytest.raises(FileNotFoundError):
        store.current("t")
    store.publish(spark.createDataFrame([(1, "a")], schema), "t")
    store.publish(spark.createDataFrame([(1, "b"), (2, "c")], schema), "t")
    assert sorted(tuple(r) for r in store.current("t").collect()) == [(1, "b"), (2, "c")]


def ts(m):
    return dt.datetime(2018, 2, 1, 10, m)


def test_run_state_fold(spark):
    # Invented audit events: a repeated event, one stored late, one open run.
    events = spark.createDataFrame([
        (1, 10, "load", ts(0), "STARTED", None, None),
        (3, 10, "load", ts(5), "SUCCESS", 7, "ok"),
        (3, 10, "load", ts(5), "SUCCESS", 7, "ok"),
        (2, 10, "load", ts(1), "FAILED", None, "retry"),
        (4, 11, "load", ts(6), "STARTED", None, None),
        (5, 12, "report", ts(7), "SUCCESS", 1, "no start"),
    ], AUDIT_EVENTS.schema)
    got = {r.log_id: r for r in run_state(events).collect()}
    assert (got[10].status, got[10].rows_processed, got[10].end_time, got[10].start_time) == ("SUCCESS", 7, ts(5), ts(0))
    assert (got[11].status, got[11].end_time) == ("STARTED", None)
    assert (got[12].start_time, got[12].status) == (None, "SUCCESS")
    ranks = [(r.process_name, r.rank, r.log_id) for r in latest_runs(run_state(events)).orderBy("process_name", "rank").collect()]
    assert ranks == [("load", 1, 11), ("load", 2, 10), ("report", 1, 12)]
