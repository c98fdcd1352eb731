"""Run audit as append-only events, folded into one current row per run.

A run appends a ``STARTED`` event and, when it ends, one ``SUCCESS`` or
``FAILED`` event with the rows it wrote.  The current state of a run is a
fold over its events, so repeated or late events change nothing.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.schemas import AUDIT_EVENTS
from ledgerkit.store import Store

EVENTS_TABLE = "etl_log_events"
SLICES_TABLE = "etl_slice_counts"
SLICE_SCHEMA = "log_id long, step string, slice_date date, rows_written long"

RUN_COLUMNS = ["log_id", "process_name", "start_time", "end_time", "status", "rows_processed", "message"]


def run_state(events: DataFrame) -> DataFrame:
    """One row per ``log_id``: process, start, end, status, rows and message."""
    ev = events  # min/max folds ignore repeated identical events
    closing = F.when(F.col("status") != "STARTED", F.struct(
        F.col("event_time"), F.col("event_id"), F.col("status"),
        F.col("rows_processed"), F.col("message")))
    agg = ev.groupBy("log_id").agg(
        F.min_by("process_name", F.struct("event_time", "event_id")).alias("process_name"),
        F.min(F.when(F.col("status") == "STARTED", F.col("event_time"))).alias("start_time"),
        F.max(closing).alias("_close"),
    )
    return agg.select(
        "log_id", "process_name", "start_time",
        F.col("_close.event_time").alias("end_time"),
        F.coalesce(F.col("_close.status"), F.lit("STARTED")).alias("status"),
        F.col("_close.rows_processed").alias("rows_processed"),
        F.col("_close.message").alias("message"),
    )


def latest_open_runs(runs: DataFrame) -> DataFrame:
    open_runs = runs.where(F.col("status") == "STARTED")
    return open_runs.groupBy("process_name").agg(
        F.max_by(F.struct("log_id", "start_time"), "log_id").alias("r")
    ).select("process_name", "r.log_id", "r.start_time")


def latest_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("process_name").orderBy(F.col("start_time").desc_nulls_last(),
                                                   F.col("log_id").desc())
    return (runs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("process_name", "rank", "log_id", "start_time", "end_time", "status"))


class AuditLog:
    """Appends run events and per-slice row counts to a store."""

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark

    def _event(self, log_id: int, process: str, status: str, rows=None, message=None) -> None:
        self._events([(log_id, process, status, rows, message)])

    def _events(self, items) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        base = time.time_ns()
        rows = [(base + i, log_id, process, now, status, n, message)
                for i, (log_id, process, status, n, message) in enumerate(items)]
        self.store.append(self.spark.createDataFrame(rows, AUDIT_EVENTS.schema).coalesce(1), EVENTS_TABLE)

    def start_many(self, processes) -> dict[str, int]:
        """Open one run per process with a single append."""
        base = time.time_ns() // 1000
        ids = {p: base + i for i, p in enumerate(processes)}
        if ids:
            self._events([(ids[p], p, "STARTED", None, None) for p in processes])
        return ids

    def close_many(self, status: str, results: dict[str, tuple[int, int | None, str | None]]) -> None:
        """Close runs with a single append; ``results`` maps process to (log_id, rows, message)."""
        if results:
            self._events([(log_id, p, status, rows, message) for p, (log_id, rows, message) in results.items()])

    def start(self, process: str, log_id: int | None = None) -> int:
        log_id = log_id if log_id is not None else time.time_ns() // 1000
        self._event(log_id, process, "STARTED")
        return log_id

    def success(self, log_id: int, process: str, rows: int | None, message: str | None = None) -> None:
        self._event(log_id, process, "SUCCESS", rows, message)

    def failure(self, log_id: int, process: str, message: str) -> None:
        self._event(log_id, process, "FAILED", None, message)

    def slices(self, log_id: int, step: str, counts: dict) -> None:
        rows = [(log_id, step, d, int(n)) for d, n in sorted(counts.items())]
        if rows:
            self.store.append(self.spark.createDataFrame(rows, SLICE_SCHEMA), SLICES_TABLE)

    def events(self) -> DataFrame:
        return self.store.read(EVENTS_TABLE, AUDIT_EVENTS.schema)

    def runs(self) -> DataFrame:
        return run_state(self.events())

    def slice_counts(self) -> DataFrame:
        return self.store.read(SLICES_TABLE, SLICE_SCHEMA)
