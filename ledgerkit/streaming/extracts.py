"""Streaming extract ingest: load extract files as they land.

Each micro-batch holds whole files.  Only the batch's files are decoded and
split, once, then cleansed and checked.  All tables become current in one commit.  Accepted postings, which have no key, are added
as files of their own; stored ones are rewritten only if one of the files had
landed before.  Rows of the other tables are merged into the current ones
(rows of the same files replaced, then the last line per key in
(file_name, line_no) order kept).  Per-file facts (lines read, rejection) and
quarantined files are written under the batch id, so a replayed batch
overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.jobs.quarantine import quarantine
from ledgerkit.plans import loading
from ledgerkit.session import scratch, together, written
from ledgerkit.sources import extracts as X
from ledgerkit.store import Store

FILE_FACTS = "extract_file_facts"


def apply_extract_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    parsed = X.parse_extracts(batch)
    parsed = X.ParsedExtracts(written(parsed.headers, "headers"), written(parsed.data, "parsed-lines"))
    names = {r[0] for r in parsed.headers.select("table_name").distinct().collect()}
    touched = [spec for spec in loading.TABLES if spec.name in names]
    if not touched:
        return
    loads, facts = loading.settle(loading.load_tables_once(parsed, touched))
    files = facts.select("file_name")
    earlier = store.read(FILE_FACTS, "file_name string, batch_id bigint").where(F.col("batch_id") != batch_id)
    again = not earlier.join(files, "file_name", "left_semi").isEmpty()

    def write(l: loading.TableLoad) -> str:
        if not l.spec.key and not again:
            return store.write_part(l.table, l.spec.name, f"batch-{batch_id}")[0]
        current = store.current(l.spec.name, l.table.schema)
        return store.write_version(loading.merge_rows(current, files, l.table, l.spec), l.spec.name)[0]

    store.commit(dict(zip([l.spec.name for l in loads], together(write, loads))))
    quarantine(store, facts, f"batch-{batch_id}")
    facts.write.mode("overwrite").parquet(f"{store.path(FILE_FACTS)}/batch_id={batch_id}")


def load_report_from_store(store: Store, table_names) -> DataFrame:
    """(drop_name, table_name, status, lines_read, rows_kept) from the stored per-file facts."""
    facts = store.read(FILE_FACTS)
    w_last = facts.groupBy("file_name").agg(F.max_by(F.struct("table_name", "lines_read", "reason"), "batch_id").alias("f"))
    facts = w_last.select("file_name", "f.*")
    kept = None
    for t in table_names:
        try:
            k = store.current(t).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_kept"))
        except FileNotFoundError:
            continue
        kept = k if kept is None else kept.unionByName(k)
    if kept is None:
        kept = store.spark.createDataFrame([], "file_name string, rows_kept long")
    per_file = facts.join(kept, "file_name", "left").select(
        X.drop_name(F.col("file_name")).alias("drop_name"), "table_name",
        F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
        "lines_read", F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"))
    drops = facts.select(X.drop_name(F.col("file_name")).alias("drop_name")).distinct()
    grid = drops.select("drop_name", F.explode(F.array(*[F.lit(t) for t in table_names])).alias("table_name"))
    j = grid.join(per_file, ["drop_name", "table_name"], "left")
    return j.select("drop_name", "table_name", F.coalesce("status", F.lit("missing")).alias("status"),
                    F.coalesce("lines_read", F.lit(0)).cast("long").alias("lines_read"),
                    F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"))


def start_extract_stream(lines_stream: DataFrame, store: Store, checkpoint: str):
    """Start the ingest; each micro-batch must hold whole files (land a drop's files together)."""
    def each(batch: DataFrame, batch_id: int) -> None:
        with scratch(store.spark):
            apply_extract_batch(store, batch, batch_id)

    return (lines_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(each).start())
