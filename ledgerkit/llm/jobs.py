"""The operators applied to the tables of a source folder, one result row for each document, page or conversation.

Each job is a function of ``(spark, source_dir)``.  Texts and spans are
reported as counts and digests, which are small enough to compare and store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import (byte_bpe, decontamination, fertility, line_dedup, near_copies, secret_scan, sharding,
                           substring_dedup, url_rules)
from ledgerkit.llm.tables import source

RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items they come from."""
    docs = source(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, source(spark, source_dir, "benchmark")).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        digest(F.array_join("items", ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of near equal bytes."""
    placed = sharding.kd_shards(source(spark, source_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the bytes they decode to."""
    ranks = tokenizer_file(RANKS, tokenizer_dir)
    encoded = byte_bpe.encode(source(spark, source_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded.select("doc_id", "token_ids"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest(F.array_join("token_ids", ",")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"))


def shared_line_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from each document because at least five documents share them, and a digest of the rest."""
    docs = source(spark, source_dir, "documents").select("doc_id", "text")
    lines = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return lines.select("doc.doc_id", F.size("lines").cast("long").alias("n_lines"),
                        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                        digest(F.array_join("kept", "\n")).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for each page; labels of low quality or toxicity, joined by page number, train the mined rules."""
    pages = source(spark, source_dir, "pages").select("page_id", "url")
    labels = source(spark, source_dir, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_rules.judge(pages, pages.join(labels, "page_id").select("url", "bad"))


def document_quality(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Measures of each document's words and tokens, and whether it is kept."""
    docs = source(spark, source_dir, "documents").select("doc_id", "text", "lang")
    measured = fertility.measure(docs, tokenizer_file(PIECES, tokenizer_dir))
    return measured.select("doc_id", *(f"fertility.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                           fertility.base_failed().alias("base_failed"), fertility.accepted().alias("kept"),
                           *(f"fertility.{c}" for c in ("chars_per_token", "byte_share", "entropy_share")))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document removed because an earlier document has the same passage."""
    cut = substring_dedup.remove_repeats(source(spark, source_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("intervals", F.lit(0).cast("long"), lambda n, i: n + i["end"] - i["first"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(source(spark, source_dir, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials found in each document, as kind:start:end."""
    found = secret_scan.find_secrets(source(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    base = [r.kind for r in secret_scan.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base), digest(listed(F.filter("spans", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
