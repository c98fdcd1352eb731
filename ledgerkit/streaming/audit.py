"""Streaming run status: fold audit events into the current state of each run.

The fold (earliest start, latest closing event) is a streaming aggregate by
``log_id``; min and max ignore repeated and late events, so no dedup state is
needed.  Each micro-batch appends the updated run states, tagged with the
batch id, to a change table; the current state is the last change per run.
Replaying a batch overwrites its own tag, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.plans.audit import RUN_COLUMNS
from ledgerkit.store import Store

CHANGES = "run_state_changes"


def fold_events(events_stream: DataFrame) -> DataFrame:
    closing = F.when(F.col("status") != "STARTED", F.struct(
        F.col("event_time"), F.col("event_id"), F.col("status"), F.col("rows_processed"), F.col("message")))
    return events_stream.groupBy("log_id").agg(
        F.min(F.struct("event_time", "event_id", "process_name")).alias("_first"),
        F.min(F.when(F.col("status") == "STARTED", F.col("event_time"))).alias("start_time"),
        F.max(closing).alias("_close"))


def _states(folded: DataFrame) -> DataFrame:
    return folded.select(
        "log_id", F.col("_first.process_name").alias("process_name"), "start_time",
        F.col("_close.event_time").alias("end_time"),
        F.coalesce(F.col("_close.status"), F.lit("STARTED")).alias("status"),
        F.col("_close.rows_processed").alias("rows_processed"), F.col("_close.message").alias("message"))


def start_run_status_stream(events_stream: DataFrame, store: Store, checkpoint: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        (_states(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{store.path(CHANGES)}/batch_id={batch_id}"))

    return (fold_events(events_stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(each).start())


def current_run_states(store: Store) -> DataFrame:
    changes = store.read(CHANGES)
    w = Window.partitionBy("log_id").orderBy(F.col("batch_id").desc())
    return (changes.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(*RUN_COLUMNS))
