"""Prepares training documents: quality, shared lines, near copies, test passages, tokens.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, in the columns of ``documents``; the last adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import byte_bpe, decontamination, fertility, jobs, line_dedup, near_copies
from ledgerkit.llm.tables import free_name, only, source, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    measures = free_name(docs, "_fertility")
    measured = fertility.measure(docs, jobs.tokenizer_file(jobs.PIECES), measures)
    return only(measured.where(fertility.accepted(measures)), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    return line_dedup.drop_shared_lines(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the least id, or the first such row.

    Ids may be missing or repeated, so rows are grouped by numbers of their own.
    """
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = near_copies.near_copies(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    groups = rows.select("row", "doc.doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    kept = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept")
    return rows.join(groups.groupBy("component_id").agg(kept).select("kept.row"), "row", "left_semi").select("doc.*")


def remove_test_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents."""
    return decontamination.remove_passages(docs, source(spark, source_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add token ids, decoded once more to prove that they hold the whole text."""
    ranks = jobs.tokenizer_file(jobs.RANKS)
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return tokens.withColumn("exact", tokens.decoded.eqNullSafe(tokens.text.cast("binary"))).drop("decoded", "text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_near_copy),
    ("benchmark decontamination", remove_test_passages),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
