"""Take back a drop of extracts that should not have been delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.jobs.quarantine import release
from ledgerkit.plans import loading
from ledgerkit.plans.audit import AuditLog
from ledgerkit.session import written
from ledgerkit.sources import extracts as X
from ledgerkit.store import Store

CHANGES = "file_name string, line_no bigint, table_name string, change string"


def from_drop(drop: str) -> Column:
    """Whether a row comes from the drop; the prefix lets the scan skip files and row groups."""
    return F.col("file_name").startswith(f"{drop}/") & (X.drop_name(F.col("file_name")) == drop)


def touched_parts(store: Store, table: str, drop: str) -> tuple[list[str], list[str]]:
    """The table's stored parts that hold rows of the drop, and the others."""
    parts = store.parts(table)
    holds = [p for p in parts if not store.version(table, p).where(from_drop(drop)).isEmpty()]
    return holds, [p for p in parts if p not in holds]


def replaced_rows(removed: DataFrame, lines: DataFrame, drop: str, spec) -> DataFrame:
    """What the other drops give for the keys of the removed rows."""
    others = lines.where((X.table_of(F.col("file_name")) == spec.name) & ~from_drop(drop))
    load = loading.load_table(X.parse_extracts(others), spec)
    keys = removed.select(*spec.key).distinct()
    return loading.accepted_rows(load.kept_in_file.join(keys, list(spec.key), "left_semi"), load.rejected, spec)


def withdraw(store: Store, lines: DataFrame, drop: str) -> DataFrame:
    """Leave the detail tables as if the drop had never arrived; returns (file_name, line_no, table_name, change).

    ``lines`` are the raw lines of all drops.  The drop's rows are ``removed``.
    Where one had replaced a row of an accepted file, that row is ``restored``.
    Only stored parts that hold rows of the drop are written anew.  All tables
    change in one commit, after their row counts have been checked.  The drop's
    rejected files leave the quarantine.  Withdrawing it again changes nothing.
    """
    audit = AuditLog(store)
    log_id = audit.start("withdraw_drop")
    try:
        versions, changes = {}, []
        for spec in loading.TABLES:
            holds, rest = touched_parts(store, spec.name, drop)
            if not holds:
                continue
            stored = store.version(spec.name, "+".join(holds))
            removed = stored.where(from_drop(drop))
            changes.append(removed.select("file_name", "line_no", F.lit(spec.name).alias("table_name"), F.lit("removed").alias("change")))
            after, back = stored.where(~from_drop(drop)), 0
            if spec.key:
                restored = written(replaced_rows(removed, lines, drop, spec), "restored-rows")
                changes.append(restored.select("file_name", "line_no", F.lit(spec.name).alias("table_name"), F.lit("restored").alias("change")))
                after, back = after.unionByName(restored.select(*after.columns)), restored.count()
            version, rows = store.write_version(after, spec.name)
            if rows != stored.count() - removed.count() + back:
                raise ValueError(f"{spec.name} has {rows} rows after the withdrawal of {drop}, which does not add up")
            versions[spec.name] = "+".join([*rest, version])
        changed = written(reduce(DataFrame.unionByName, changes), "withdrawal") if changes else store.spark.createDataFrame([], CHANGES)
        if versions:
            store.commit(versions)
        release(store, from_drop(drop))
    except Exception as exc:
        audit.failure(log_id, "withdraw_drop", f"{type(exc).__name__}: {exc}")
        raise
    counts = dict(changed.groupBy("change").count().collect())
    removed, restored = counts.get("removed", 0), counts.get("restored", 0)
    audit.success(log_id, "withdraw_drop", removed + restored, f"{drop}: removed {removed} rows, restored {restored}")
    return changed
