"""Remembers the tokens of strings that occur again and again."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


_resident: dict[tuple, object] = {}


def resident(build: Callable, data: bytes):
    """``build(data)``, kept for later tasks of this Python worker until something else is built.

    Workers outlive a job, so only one vocabulary with its remembered strings stays in memory.
    """
    key = (build.__qualname__, hash(data))
    if key not in _resident:
        _resident.clear()
        _resident[key] = build(data)
    return _resident[key]


class TokenPool:
    """Tokens of distinct strings in one array, so that those of many texts are gathered at once.

    ``tokenize`` gets the strings not met before.  Past ``limit`` strings the
    pool starts afresh, which bounds its memory and changes no result.
    """

    def __init__(self, tokenize: Callable[[list], Sequence[np.ndarray]], limit: int = 300_000):
        self.tokenize, self.limit = tokenize, limit
        self.forget()

    def forget(self) -> None:
        self.number: dict[Hashable, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def numbers(self, sequences: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every string of every sequence, in one array, and the sequences' lengths."""
        if len(self.number) > self.limit:
            self.forget()
        if new := [*set().union(*sequences).difference(self.number)]:
            tokens = self.tokenize(new)
            self.number.update(zip(new, range(len(self.length), len(self.length) + len(new))))
            length = np.fromiter(map(len, tokens), np.int64, len(new))
            self.start = np.append(self.start, len(self.ids) + np.cumsum(length) - length)
            self.length = np.append(self.length, length)
            self.ids = np.concatenate([self.ids, *tokens])
        counts = np.fromiter(map(len, sequences), np.int64, len(sequences))
        return np.fromiter(map(self.number.__getitem__, chain.from_iterable(sequences)), np.int64, counts.sum()), counts

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        """The tokens of numbered strings, one string after another."""
        length = self.length[numbers]
        return self.ids[np.repeat(self.start[numbers] - np.cumsum(length) + length, length) + np.arange(length.sum())]


def ends_of(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where each group ends, when groups of ``counts`` elements have elements of these lengths."""
    return np.append(0, np.cumsum(lengths))[np.cumsum(counts)]


def slices(texts: pa.Array, size: int = 1_000_000) -> Iterator[list]:
    """A column of texts in lists of about so many bytes, null texts as empty ones.

    So a batch's texts and their words do not all exist at once as Python objects.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    nothing = "" if pa.types.is_string(texts.type) else b""
    for first, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield [text or nothing for text in texts.slice(first, end - first).to_pylist()]
