"""Run-audit views over a table of audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit import schemas as S
from ledgerkit.plans import audit
from ledgerkit.sources.tables import conform, read_table


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(read_table(spark, source_dir, "etl_log_events"), S.AUDIT_EVENTS)


def audit_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every run, folded from its events."""
    return audit.run_state(_events(spark, source_dir))


def latest_open_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per process, the newest run still open."""
    return audit.latest_open_runs(audit.run_state(_events(spark, source_dir)))


def latest_runs(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k newest runs of each process, newest first."""
    return audit.latest_runs(audit.run_state(_events(spark, source_dir)), k)
