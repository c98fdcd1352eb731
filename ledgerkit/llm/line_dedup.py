"""Drops lines that many documents share, all but those of one document.

Line hashes are range-partitioned and, within a partition, sorted by document
and position.  In that order, the first document of a hash keeps its lines and
the later ones lose theirs, if enough documents hold it.  What comes back is a bitmap of the lines to keep for each affected document,
not text.  Hashes held by more than a thousandth of all lines, which are at
most a thousand, skip the sort: their facts are aggregated before the shuffle
and broadcast.

A line's key is the line without ASCII white space at both ends, ASCII letters
in lower case; keys of fewer than ``min_chars`` characters are left alone.
The document with the largest id keeps a shared line, wherever it stands.
Defined cases: an empty table gives an empty result; a null or empty text is one empty line; documents without an
id count as one document, which keeps a line only if no other holds it; rows
that share an id count as one document and each keep their own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.tables import written

#: Bits in one word of a keep bitmap.
WORD = 32
HOT_SHARE = 1000


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """Trimmed and case-folded in ASCII only."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), upper, lower)


def _row_key() -> Column:
    """Tells rows apart whose ids repeat."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row for each document that loses lines: ``row_key`` and ``keep``.

    ``keep`` is compressed: it maps the number of each ``WORD``-line word that
    has a line to drop to the bits of the lines to keep; other words are all ones.
    """
    lines = docs.select("doc_id", _row_key().alias("row_key"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    lines = written(lines.select(F.unhex(F.md5("line")).alias("hash"), F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"),
                                 "row_key", "position"), "line-hashes")

    hot = lines.groupBy("hash").count().where(F.col("count") * HOT_SHARE > lines.count()).select("hash")
    facts = (lines.join(F.broadcast(hot), "hash").groupBy("hash")
             .agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper")).where(F.col("docs") >= min_docs))
    hot_drops = lines.join(F.broadcast(facts), "hash").where("doc_id != keeper")

    by_document = Window.partitionBy("hash").orderBy(F.col("doc_id").desc())
    ordered = (lines.join(F.broadcast(hot), "hash", "left_anti").repartitionByRange("hash")
              .withColumn("rank", F.dense_rank().over(by_document)))
    documents = F.max("rank").over(Window.partitionBy("hash"))
    cold_drops = ordered.withColumn("docs", documents).where((F.col("rank") > 1) & (F.col("docs") >= min_docs))

    dropped = cold_drops.select("row_key", "position").unionByName(hot_drops.select("row_key", "position"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("position") % WORD).cast("int"))
    words = dropped.groupBy("row_key", F.floor(F.col("position") / WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("dropped"))
    kept = F.bitwise_not(F.col("dropped")).bitwiseAND(F.lit(2**WORD - 1))
    return words.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("word", kept.alias("bits")))).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` as a struct ``doc`` beside ``lines`` and ``kept``, the lines before and after dropping."""
    rows = docs.select(F.struct("*").alias("doc"), _row_key().alias("row_key"))
    joined = rows.join(bitmaps, rows.row_key.eqNullSafe(bitmaps.row_key), "left")
    lines = lines_of(F.col("doc.text"))
    every = F.lit(2**WORD - 1)

    def held(line: Column, position: Column) -> Column:
        bits = F.coalesce(F.try_element_at("keep", F.floor(position / WORD).cast("int")), every)
        return F.call_function("getbit", bits, (position % WORD).cast("int")) == 1

    return joined.select("doc", lines.alias("lines"), F.when(F.col("keep").isNull(), lines).otherwise(F.filter(lines, held)).alias("kept"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the kept lines as text, in the same columns; ``n_chars``, if present, follows the new text."""
    out = apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs))
    text = F.when(F.col("doc.text").isNotNull(), F.array_join("kept", "\n"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return out.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
