"""Finds and removes test-set passages in training documents.

The test items' words form a generalised suffix automaton.  Each document's
words stream through it, and the automaton's state tells at every word how
long a stretch of some item ends there.  Stretches of at least ``window``
words (or a whole item, if it is shorter) are passages.

Words are runs of ASCII digits, ASCII letters (case folded) and non-ASCII
characters.  Defined cases: an empty table gives an empty result; a null or empty text has no words and no
passages; an item without words matches nothing; items that share an id count
once; an item without an id still matches but is not listed; with no items,
documents come back unchanged.  Every row is judged alone, so repeated rows
and repeated ids are harmless.
"""

from __future__ import annotations

import pickle
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.tables import free_name, only, written
from ledgerkit.llm.token_pool import resident

#: Words of test items that one automaton holds; more items are matched in several passes.
AUTOMATON_WORDS = 1_000_000

_FOLD = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256)).lower()
_WORD = re.compile(rb"[^ ]+")
FOUND = "struct<n_words: bigint, spans: array<struct<first: int, end: int>>, items: array<string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class PassageAutomaton:
    """Suffix automaton over the words of many items; state 0 is the empty match.

    Words are numbered, and states are places in flat arrays.  Most states have
    one way on, kept in ``word`` and ``to``; only the others need a dictionary.
    """

    def __init__(self, window: int):
        self.window = self.shortest = window
        self.vocabulary: dict[bytes, int] = {}
        self.word, self.to, self.link, self.length = array("i", [-1]), array("i", [0]), array("i", [-1]), array("i", [0])
        self.more: dict[int, dict[int, int]] = {}
        self.items: list[str | None] = []

    def build(self, items: Iterable[tuple[str | None, list[bytes]]]) -> PassageAutomaton:
        texts = []
        for key, words in items:
            if words:
                self.items.append(key)
                texts.append(array("i", [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words]))
        for words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # Where a window of an item ends: its state, its length and the item's number.
        endings = array("i")
        for number, words in enumerate(texts):
            need = min(self.window, len(words))
            self.shortest = min(self.shortest, need)
            for _, state, length in self.stream(words):
                if length >= need:
                    while self.length[self.link[state]] >= need:
                        state = self.link[state]
                    endings.extend((state, need, number))
        found = np.unique(np.array(endings, np.int32).reshape(-1, 3), axis=0)
        self.ending, self.need, self.item = (np.ascontiguousarray(column) for column in found.T)
        # The nearest state at or above each state, along suffix links, where a window ends.
        self.report = array("i", [-1]) * len(self.link)
        for state in self.ending.tolist():
            self.report[state] = state
        for state in np.argsort(np.array(self.length, np.int32), kind="stable")[1:].tolist():
            if self.report[state] < 0:
                self.report[state] = self.report[self.link[state]]
        return self

    def _next(self, state: int, word: int) -> int | None:
        if self.word[state] == word:
            return self.to[state]
        more = self.more.get(state)
        return more.get(word) if more else None

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _state(self, length: int, link: int, like: int | None = None) -> int:
        """A new state, with the ways on of the state ``like``."""
        state = len(self.link)
        self.length.append(length)
        self.link.append(link)
        self.word.append(-1 if like is None else self.word[like])
        self.to.append(0 if like is None else self.to[like])
        if like in self.more:
            self.more[state] = dict(self.more[like])
        return state

    def _extend(self, last: int, word: int) -> int:
        known = self._next(last, word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, at = self._state(self.length[last] + 1, 0), last
        while at != -1 and (known := self._next(at, word)) is None:
            self._lead(at, word, new)
            at = self.link[at]
        if at != -1:
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter strings of ``known`` a state of their own."""
        short = self._state(self.length[at] + 1, self.link[known], known)
        while at != -1 and self._next(at, word) == known:
            self._lead(at, word, short)
            at = self.link[at]
        self.link[known] = short
        return short

    def stream(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, longest match ending there) for each word."""
        state = length = 0
        for i, word in enumerate(words):
            while (after := self._next(state, word)) is None and state:
                state = self.link[state]
                length = self.length[state]
            if after is not None:
                state, length = after, length + 1
            yield i, state, length

    def passages(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Merged word spans covered by windows, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        if not self.items:
            return spans, set()
        # Only stretches of known words can hold a window; the automaton is empty between them.
        known = bytes(map(self.vocabulary.__contains__, words))
        for stretch in re.finditer(b"\x01{%d,}" % self.shortest, known):
            base = stretch.start()
            for i, state, length in self.stream([*map(self.vocabulary.__getitem__, words[base:stretch.end()])]):
                covered, at = 0, self.report[state]
                while at > 0:
                    here = slice(*np.searchsorted(self.ending, (at, at + 1)))
                    fits = self.need[here] <= length
                    if fits.any():
                        covered = max(covered, int(self.need[here][fits].max()))
                        items.update(self.item[here][fits].tolist())
                    at = self.report[self.link[at]]
                if covered:
                    first, end = base + i + 1 - covered, base + i + 1
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, end))
        return spans, {self.items[item] for item in items}


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without these word spans, which are in order and apart."""
    at = [m.span() for m in _WORD.finditer(text.translate(_FOLD))]
    for first, end in reversed(spans):
        text = text[:at[first][0]] + text[at[end - 1][1]:]
    return text


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and merged[-1][1] >= first:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _found(rows: Iterable[tuple[int, list[tuple[int, int]], Iterable[str | None]]]) -> pa.Array:
    """(words, spans, items) of each document as a column."""
    rows = [{"n_words": n, "spans": [{"first": a, "end": b} for a, b in spans], "items": sorted({*items} - {None})} for n, spans, items in rows]
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                                     ("items", pa.list_(pa.string()))]))


def _automata(items: DataFrame, window: int) -> DataFrame:
    """Pickled automata of bounded size that together hold every item, each built in a task."""
    limit = AUTOMATON_WORDS

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(words_of(text.as_py() or b"")) for text in texts], pa.int64())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(PassageAutomaton(window).build(block))], pa.binary())], ["automaton"])

        block, size = [], 0
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                block.append((key, words_of(text or b"")))
                size += len(block[-1][1])
                if size >= limit:
                    yield packed()
                    block, size = [], 0
        if size:
            yield packed()

    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    words = items.select(F.sum(count("text"))).first()[0] or 0
    # A quarter more parts than needed, since they differ in size.
    return written(items.repartition(words * 5 // (limit * 4) + 1).mapInArrow(build, "automaton binary"), "automata")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, column: str = "found") -> DataFrame:
    """``docs`` with a struct column: number of words, word spans of passages, ids of their items."""
    return _matched(docs, _automata(items, window), window, column)


def _match(docs: DataFrame, packed: bytes, text: Column) -> Column:
    """What one automaton finds in ``text``."""
    held = docs.sparkSession.sparkContext.broadcast(packed)

    @F.arrow_udf(FOUND)
    def match(texts: pa.Array) -> pa.Array:
        automaton = resident(pickle.loads, held.value)
        words = [words_of(text.as_py() or b"") for text in texts]
        return _found((len(w), *automaton.passages(w)) for w in words)

    return match(text.cast("binary"))


def _matched(docs: DataFrame, automata: DataFrame, window: int, column: str) -> DataFrame:
    """``docs`` with what all automata find.

    The driver passes on one automaton at a time, still pickled.  If there are
    several, rows are numbered, and each pass stores only what it has found.
    """
    if automata.count() < 2:
        packed = [bytes(row.automaton) for row in automata.collect()] or [pickle.dumps(PassageAutomaton(window).build([]))]
        return docs.withColumn(column, _match(docs, packed[0], F.col("text")))

    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    found = None
    for automaton in automata.toLocalIterator():
        each = rows.select("row", _match(docs, bytes(automaton.automaton), F.col("doc.text")).alias("found"))
        # The first pass keeps a row for every document, to count its words.
        found = written(each, "found") if found is None else found.unionByName(written(each.where(F.size("found.spans") > 0), "found"))

    @F.arrow_udf(FOUND)
    def merged(parts: pa.Array) -> pa.Array:
        return _found((of[0]["n_words"], _merge([(s["first"], s["end"]) for part in of for s in part["spans"]]), {key for part in of for key in part["items"]})
                      for of in parts.to_pylist())

    found = found.groupBy("row").agg(F.collect_list("found").alias("parts")).select("row", merged("parts").alias("found"))
    return rows.join(found, "row").select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns], F.col("found").alias(column))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without test passages, in the same columns.

    A document loses every passage.  One whose passages cover more than
    ``max_coverage`` of its words is dropped whole.  ``n_chars``, if there is
    such a column, follows the new text.
    """
    columns, automata, found = docs.columns, _automata(items, window), free_name(docs, "_passages")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without(text, [(s["first"], s["end"]) for s in of]).decode()
                         for text, of in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    matched = written(_matched(docs, automata, window, found), "passages")
    hit = F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    matched = matched.where(hit <= max_coverage * F.col(f"{found}.n_words"))
    holds = F.size(f"{found}.spans") > 0
    docs = only(matched.where(~holds), columns)
    # Removal can join words to a new passage, so texts that were cut are searched again.
    while not (rest := matched.where(holds)).isEmpty():
        rest = only(rest.withColumn("text", cut(F.col("text").cast("binary"), f"{found}.spans")), columns)
        matched = written(_matched(rest, automata, window, found), "passages")
        docs = docs.unionByName(only(matched.where(~holds), columns))
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs
