"""Fingerprints of documents that add up like the paragraphs they are made of.

Each paragraph (a line of the text, blank ones too) is hashed to a wide vector,
and a document's fingerprint is the sum of its paragraphs' vectors.  So the
order of paragraphs does not matter, and paragraphs can be added or taken away
without reading the document again: ``plus`` and ``minus`` on the fingerprints
of two texts give that of their paragraphs put together or taken apart.

The vector has two parts.  Four lanes, summed modulo 2**64, are filled from a
128-bit hash of the whole paragraph: fingerprints are equal if the paragraphs
are, and else differ but for chance.  The other lanes, summed modulo 2**16,
count the paragraph's pairs of neighbouring words, each in one lane with a sign of
its own.  The angle between two such sums tells what share of their word pairs two
documents have in common.

Defined cases: a null text counts as empty, which is one blank line; two texts
without any word are alike only if they are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ledgerkit.llm.token_pool import slices
from ledgerkit.llm.word_windows import WordHashes, mix

#: Lanes that count word pairs, and the bits that choose one.
LANE_BITS = 7
LANES = 1 << LANE_BITS
PRINT = np.dtype([("paragraphs", np.uint64, 4), ("pairs", np.int16, LANES)])


class Fingerprinter:
    def __init__(self):
        self.hashes = WordHashes()
        self.hashes.LIMIT = 250_000  # several of these run in one executor

    def of(self, texts: list[bytes]) -> np.ndarray:
        """A fingerprint for each text."""
        lines = [text.split(b"\n") for text in texts]
        counts = np.fromiter(map(len, lines), np.int64, len(texts))
        lines = [*chain.from_iterable(lines)]
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, lines)), np.uint64).reshape(-1, 2)
        wide = np.hstack([digests, mix(digests + np.uint64(1))])
        out = np.zeros(len(texts), PRINT)
        out["paragraphs"] = np.add.reduceat(wide, np.cumsum(counts) - counts, dtype=np.uint64)

        words = [line.split() for line in lines]
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        hashes = self.hashes.of([*chain.from_iterable(words)])
        after = np.append(hashes[1:], np.uint64(0))[:len(hashes)]
        after[np.cumsum(n_words)[n_words > 0] - 1] = 0  # a paragraph's last word has none after it
        pairs = mix(hashes ^ mix(after))
        lane = np.repeat(np.repeat(np.arange(len(texts)), counts), n_words) * LANES + (pairs >> np.uint64(64 - LANE_BITS)).astype(np.int64)
        signed = np.bincount(lane, 1.0 - 2.0 * (pairs & np.uint64(1)), len(texts) * LANES)
        out["pairs"] = signed.astype(np.int64).astype(np.int16).reshape(-1, LANES)
        return out


def _stored(prints: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(PRINT.itemsize), len(prints), [None, pa.py_buffer(prints.tobytes())]).cast(pa.binary())


def _loaded(column: pa.Array) -> np.ndarray:
    """Fingerprints as lanes; a missing one holds no paragraph."""
    return np.frombuffer(b"".join(column.fill_null(bytes(PRINT.itemsize)).to_pylist()), PRINT)


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of their column ``text``, as binary."""

    @F.arrow_udf("binary")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        printer = Fingerprinter()
        for texts in batches:
            for part in slices(texts):
                yield _stored(printer.of(part)) if part else pa.array([], pa.binary())

    return docs.withColumn(out, fingerprint.asNondeterministic()(F.col(text).cast("binary")))


@F.arrow_udf(BinaryType())
def plus(a: pa.Array, b: pa.Array) -> pa.Array:
    """The fingerprint of both texts' paragraphs together."""
    x, y = _loaded(a), _loaded(b)
    out = np.zeros(len(x), PRINT)
    for lanes in PRINT.names:
        out[lanes] = x[lanes] + y[lanes]
    return _stored(out)


@F.arrow_udf(BinaryType())
def minus(a: pa.Array, b: pa.Array) -> pa.Array:
    """The fingerprint of the first text without the second one's paragraphs."""
    x, y = _loaded(a), _loaded(b)
    out = np.zeros(len(x), PRINT)
    for lanes in PRINT.names:
        out[lanes] = x[lanes] - y[lanes]
    return _stored(out)


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """From 0 for documents with no word pairs in common to 1 for equal ones."""
    x, y = _loaded(a), _loaded(b)
    p, q = x["pairs"].astype(float), y["pairs"].astype(float)
    lengths = np.sqrt((p * p).sum(axis=1) * (q * q).sum(axis=1))
    alike = np.clip((p * q).sum(axis=1) / np.where(lengths, lengths, 1), 0, 1)
    return pa.array(np.where(x == y, 1.0, alike))


def text_form(fingerprint: Column) -> Column:
    return F.base64(fingerprint)
