"""Byte-level BPE encoding and decoding with numpy matrices.

A text is cut into pieces by the vocabulary's split pattern.  The distinct
pieces of a batch that are not yet known are grouped by length and laid out
as matrices, one piece a row and one token a column.  In every round each row
merges its leftmost pair of minimum rank; pairs are looked up in a hash
table, and rows are compacted after the merge.  A row is done when none of
its pairs is in the vocabulary.

Results equal those of encoding without special tokens: their strings are
ordinary text.  Defined cases: an empty table gives an empty result; a null or empty text has no tokens and decodes
to no bytes.  Every row is encoded alone, so repeated rows are harmless.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.token_pool import TokenPool, ends_of, resident, slices

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A longer piece would need a matrix row of quadratic work; it is merged with a queue instead, in the same order.
LONGEST_ROW = 256
#: Rows decoded at once.
DECODED_ROWS = 1000
#: White space as the split pattern means it, which leaves out four control characters, then other characters.
_STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+").findall
NO_MERGE = np.int32(np.iinfo(np.int32).max)


class PairTable:
    """Hash table from a pair of token ids to the id of their merge, probed for whole arrays at once."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, int(np.ceil(np.log2(2 * len(pairs) + 1))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_MERGE, np.int32)
        self.probes = 1
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        values = np.array(list(pairs.values()), np.int32)
        slots, probe = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] == -1
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(keys), bool)
            placed[first] = True
            placed &= free
            self.keys[slots[placed]], self.merged[slots[placed]] = keys[placed], values[placed]
            keys, values, probe = keys[~placed], values[~placed], probe + 1
            slots = slots[~placed] + 1 & (1 << self.bits) - 1
        self.probes = max(1, probe)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.merged[slots], NO_MERGE)
        open_ = np.flatnonzero((self.keys[slots] != keys).ravel() & (self.keys[slots] != -1).ravel())
        flat, keys, slots = found.reshape(-1), keys.reshape(-1), slots.reshape(-1)
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = slots[open_] + 1 & (1 << self.bits) - 1
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            flat[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return found


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens and ranks."""

    def __init__(self, lines: bytes, pattern: str = PATTERN):
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.split = regex.compile(pattern).findall
        self.pool = TokenPool(self.encode_stretches)

    @cached_property
    def pairs(self) -> PairTable:
        """Every way to make a token of two others."""
        rank = self.rank
        return PairTable({(rank[token[:i]], rank[token[i:]]): merged for token, merged in rank.items()
                          for i in range(1, len(token)) if token[:i] in rank and token[i:] in rank})

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.rank[bytes([b])] for b in range(256)], np.int32)

    def merge_rows(self, rows: np.ndarray) -> list[np.ndarray]:
        """Token ids of each row of a matrix of byte tokens, all rows equally long."""
        out: list[np.ndarray] = [rows[:0]] * len(rows)
        at = np.arange(len(rows))
        length = np.full(len(rows), rows.shape[1])
        while len(rows):
            merged = self.pairs(rows[:, :-1], rows[:, 1:]) if rows.shape[1] > 1 else np.full((len(rows), 1), NO_MERGE)
            merged[np.arange(merged.shape[1]) >= length[:, None] - 1] = NO_MERGE
            best = merged.argmin(axis=1)  # the leftmost of equal ranks
            new = merged[np.arange(len(rows)), best]
            done = new == NO_MERGE
            for i in np.flatnonzero(done):
                out[at[i]] = rows[i, :length[i]].copy()
            rows, at, best, new, length = rows[~done], at[~done], best[~done], new[~done], length[~done] - 1
            if len(rows):
                # Columns right of the merged pair move one to the left.
                columns = np.arange(rows.shape[1] - 1)
                rows[np.arange(len(rows)), best] = new
                rows = np.where(columns <= best[:, None], rows[:, :-1], rows[:, 1:])[:, :length.max()]
        return out

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, taken from a queue ordered by rank and position."""
        parts: list[bytes] = [piece[i:i + 1] for i in range(len(piece))]
        left, right = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] >= 0 and (rank := self.rank.get(parts[i] + parts[right[i]])) is not None:
                heapq.heappush(queue, (rank, i, parts[i], parts[right[i]]))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = right[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j], right[i] = a + b, b"", right[j]
            right[j] = -1
            if right[i] >= 0:
                left[right[i]] = i
            offer(i)
            offer(left[i])
        return np.array([self.rank[part] for part in parts if part], np.int32)

    def encode_pieces(self, pieces: list[str]) -> dict[str, np.ndarray]:
        """Token ids of distinct pieces, one matrix for each length."""
        ids: dict[str, np.ndarray] = {}
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.rank:
                ids[piece] = np.array([self.rank[raw]], np.int32)
            elif len(raw) > LONGEST_ROW:
                ids[piece] = self.merge_long(raw)
            else:
                by_length.setdefault(len(raw), []).append((piece, raw))
        for length, group in by_length.items():
            rows = self.byte_ids[np.frombuffer(b"".join(raw for _, raw in group), np.uint8).reshape(-1, length)]
            ids.update(zip((piece for piece, _ in group), self.merge_rows(rows)))
        return ids

    def encode_stretches(self, stretches: list[str]) -> list[np.ndarray]:
        split = [self.split(stretch) for stretch in stretches]
        ids = self.encode_pieces(set().union(*split))
        return [np.concatenate([*map(ids.__getitem__, pieces)]) if len(pieces) > 1 else ids[pieces[0]] for pieces in split]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's tokens end.

        No piece holds white space after another character, so a text is first
        cut there; each distinct stretch is split and merged once.
        """
        numbers, counts = self.pool.numbers([_STRETCH(text) for text in texts])
        return self.pool.tokens(numbers), ends_of(self.pool.length[numbers], counts)

    @cached_property
    def tokens(self) -> pa.BinaryArray:
        """The bytes of every token, at the place of its rank."""
        tokens: list[bytes | None] = [None] * (max(self.rank.values(), default=-1) + 1)
        for token, rank in self.rank.items():
            tokens[rank] = token
        return pa.array(tokens, pa.binary())

    def decode(self, rows: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each row of token ids stands for; a null row has none.

        The tokens of all rows are gathered at once: their bytes then lie one
        after another, and only the places where a row ends are left to find.
        """
        tokens = self.tokens.take(rows.flatten())
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0), dtype=np.int64))
        offsets = np.frombuffer(tokens.buffers()[1], np.int32)[ends] if len(tokens) else ends.astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), tokens.buffers()[2]])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with a column ``token_ids``; ``ranks_path`` names the vocabulary's rank file."""
    with open(ranks_path, "rb") as file:  # a published vocabulary, under a megabyte
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = resident(ByteBpe, ranks.value)
        for texts in batches:
            for part in slices(texts):
                ids, ends = bpe.encode(part)
                yield pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))

    return docs.withColumn("token_ids", token_ids.asNondeterministic()(F.col("text")))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its ``token_ids`` stand for."""
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = resident(ByteBpe, ranks.value)
        for rows in batches:
            yield from (bpe.decode(rows.slice(i, DECODED_ROWS)) for i in range(0, len(rows), DECODED_ROWS))

    return encoded.withColumn("decoded", decoded(F.col("token_ids")))
