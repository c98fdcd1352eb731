"""Removes passages that repeat an earlier document.

Every window of ``size`` words has a rolling hash.  A word is removed if it
lies in a window that also occurs in a document with a smaller id, so each
passage stays in the first document that has it; windows that overlap merge
into one removal interval.

Most windows occur once, and they are settled without a row of their own.
The least hash among the short word groups inside a window is its anchor;
equal windows have equal anchors, so a window whose anchor occurs in a single
document cannot repeat.  Spark first finds the anchors that documents share
and then counts the hashes of all windows at those anchors.  Windows of
different documents count as equal if two 64-bit hashes agree.

Words are separated by ASCII white space and compared unchanged.  Defined
cases: an empty table gives an empty result; null, empty and short texts have no windows and stay whole; documents
that share an id count as one and keep what they share with each other; a
document without an id comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.word_windows import SECOND_BASE, Rolling, WordHashes, sliding_min

#: Words in the groups that anchors are taken from.
GROUP = 5
NO_ID = 2**63 - 1


class Windows:
    """Window hashes of one text and the anchor of each window."""

    def __init__(self, size: int):
        self.size, self.hashes, self.rolling = size, WordHashes(), Rolling()

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(words) < self.size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        each, group = self.hashes.of(words), min(GROUP, self.size)
        anchors = sliding_min(self.rolling.windows(each, group), self.size - group + 1)
        return self.rolling.windows(each, self.size).view(np.int64), anchors.view(np.int64)


def _anchor_rows(size: int):
    """A mapInArrow function that gives a row for each distinct anchor of a document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size)
        for batch in batches:
            found = [np.unique(windows((text.as_py() or b"").split())[1]) for text in batch.column("text")]
            yield _rows_of(batch, {"hash": found})

    return rows


def _window_rows(size: int):
    """A mapInArrow function that gives a row for each distinct window of a document at one of its ``shared`` anchors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, second = Windows(size), Rolling(SECOND_BASE)
        for batch in batches:
            found, checks = [], []
            for text, shared in zip(batch.column("text"), batch.column("shared")):
                words = (text.as_py() or b"").split()
                hashes, anchors = windows(words)
                at = np.flatnonzero(np.isin(anchors, shared.values.to_numpy()))
                distinct, first = np.unique(hashes[at], return_index=True)
                found.append(distinct)
                checks.append(second.windows(windows.hashes.of(words), size).view(np.int64)[at[first]])
            yield _rows_of(batch, {"hash": found, "check": checks})

    return rows


def _rows_of(batch: pa.RecordBatch, columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """The arrays that were found for each document of a batch, as rows with its ``id``."""
    flat = {name: pa.array(np.concatenate([np.zeros(0, np.int64), *found])) for name, found in columns.items()}
    ids = np.repeat(batch.column("id").to_numpy(), [*map(len, columns["hash"])])
    return pa.RecordBatch.from_pydict({**flat, "id": pa.array(ids)})


def repeated_windows(docs: DataFrame, size: int = 13) -> DataFrame:
    """``id`` and ``hashes``: the windows of each document that a document with a smaller id also has."""
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.col("text").cast("binary").alias("text"))
    same_anchor, same_window = Window.partitionBy("hash"), Window.partitionBy("hash", "check")

    anchors = texts.mapInArrow(_anchor_rows(size), "hash bigint, id bigint")
    shared = (anchors.withColumn("shared", F.min("id").over(same_anchor) != F.max("id").over(same_anchor)).where("shared")
              .groupBy("id").agg(F.collect_list("hash").alias("shared")))
    windows = texts.join(shared, "id").mapInArrow(_window_rows(size), "hash bigint, check bigint, id bigint")
    later = windows.withColumn("later", F.min("id").over(same_window) != F.col("id")).where("later")
    return later.groupBy("id").agg(F.collect_list("hash").alias("hashes"))


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``intervals`` of removed words and ``kept``, the other words joined by a space."""
    result = "struct<n_words: bigint, intervals: array<struct<first: int, end: int>>, kept: binary>"
    interval = pa.struct([("first", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(result)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = Windows(size)
        for texts, repeated in batches:
            out = []
            for text, hashes in zip(texts, repeated):
                words, intervals = (text.as_py() or b"").split(), []
                kept = words
                if hashes.is_valid:
                    covered = np.zeros(len(words) + 2, np.int64)
                    starts = np.flatnonzero(np.isin(windows(words)[0], hashes.values.to_numpy()))
                    np.add.at(covered, starts + 1, 1)
                    np.add.at(covered, starts + 1 + size, -1)
                    edges = np.flatnonzero(np.diff((np.cumsum(covered) > 0).astype(np.int8)))
                    intervals = [*zip(edges[::2].tolist(), edges[1::2].tolist())]
                    bounds = [0, *edges.tolist(), len(words)]
                    kept = [word for a, b in zip(bounds[::2], bounds[1::2]) for word in words[a:b]]
                out.append({"n_words": len(words), "intervals": [{"first": a, "end": b} for a, b in intervals], "kept": b" ".join(kept)})
            yield pa.array(out, pa.struct([("n_words", pa.int64()), ("intervals", pa.list_(interval)), ("kept", pa.binary())]))

    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.col("text").cast("binary").alias("text"))
    joined = texts.join(repeated_windows(docs, size), "id", "left")
    found = joined.select("id", cut.asNondeterministic()("text", "hashes").alias("cut"))
    return found.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "cut.*")
