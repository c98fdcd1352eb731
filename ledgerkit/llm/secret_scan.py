"""Finds credentials in documents with one automaton for all rules.

The rules' regular expressions become one non-deterministic automaton over
bytes, then a deterministic one by subset construction, then a minimal one,
stored as a transition array.  One pass over a text's bytes reports where a
match of any rule ends.  Two more automata, made the same way and run only
from such places, give the match's leftmost start and its furthest end.

A rule's matches do not overlap and are taken from the left, as
``re.finditer`` takes them; those shorter than the rule's minimum are dropped
afterwards.  Matches of different rules may overlap.  Defined cases: an empty table gives an empty result; a null or
empty text has no spans; each row is scanned alone and whole, however long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as ops
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    kind: str
    #: ASCII literals, classes, groups, alternatives and greedy repeats.
    pattern: str
    #: Fewest characters of the match, or of one of its groups.
    at_least: int = 1
    group: int = 0


#: Credentials by assignment, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # The automaton counts to 8, which keeps it small and passes over ordinary words.
    Rule("hex", r"[0-9a-f]{8,}", 32),
)
#: Published formats of well-known services' keys.
SERVICE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + SERVICE_RULES
SPANS = "array<struct<kind: string, start: int, end: int>>"


class Automaton:
    """Deterministic automaton for several patterns; ``accepts`` gives each accepting state's rule numbers."""

    def __init__(self, patterns: list[str], anchored: bool, backwards: bool = False):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        start, ends = self._node(), {}
        if not anchored:
            self.edges[start].append((frozenset(range(256)), start))
        for k, pattern in enumerate(patterns):
            first = self._node()
            self.free[start].append(first)
            tree = [*parser.parse(pattern)]
            ends[self._add(tree if anchored else self._earliest(tree), first, False, backwards)] = k
        self._determine(start, ends)

    def _node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def _earliest(self, tree: list) -> list:
        """The pattern with a last repeat cut to its least length: it ends where a match can first end."""
        *rest, (op, arg) = tree
        if op is ops.SUBPATTERN:
            arg = (*arg[:3], self._earliest([*arg[3]]))
        elif op is ops.MAX_REPEAT and arg[0]:
            arg = (arg[0], arg[0], arg[2])
        return [*rest, (op, arg)]

    def _add(self, tree, at: int, fold: bool, backwards: bool) -> int:
        """Append the pattern's steps after node ``at``; returns the node where it ends."""
        for op, arg in reversed(list(tree)) if backwards else tree:
            if op in (ops.LITERAL, ops.IN):
                new = self._node()
                self.edges[at].append((self._bytes([(op, arg)] if op is ops.LITERAL else arg, fold), new))
                at = new
            elif op is ops.SUBPATTERN:
                _, flags, _, inner = arg
                at = self._add(inner, at, fold or bool(flags & re.IGNORECASE), backwards)
            elif op is ops.BRANCH:
                new = self._node()
                for choice in arg[1]:
                    self.free[self._add(choice, at, fold, backwards)].append(new)
                at = new
            elif op is ops.MAX_REPEAT:
                least, most, inner = arg
                for _ in range(least):
                    at = self._add(inner, at, fold, backwards)
                if most is ops.MAXREPEAT:
                    loop = self._node()
                    self.free[at].append(loop)
                    self.free[self._add(inner, loop, fold, backwards)].append(loop)
                    at = loop
                else:
                    last = self._node()
                    for _ in range(most - least):
                        self.free[at].append(last)
                        at = self._add(inner, at, fold, backwards)
                    self.free[at].append(last)
                    at = last
            else:
                raise ValueError(f"a secret rule cannot use {op}")
        return at

    @staticmethod
    def _bytes(choices, fold: bool) -> frozenset[int]:
        found: set[int] = set()
        for op, arg in choices:
            if op is ops.NEGATE:
                continue
            if op not in (ops.LITERAL, ops.RANGE):
                raise ValueError(f"a secret rule cannot use {op}")
            found.update([arg] if op is ops.LITERAL else range(arg[0], arg[1] + 1))
        if fold:
            found |= {ord(case) for c in found for case in (chr(c).lower(), chr(c).upper())}
        return frozenset(range(256)) - found if choices[0][0] is ops.NEGATE else frozenset(found)

    def _closure(self, nodes) -> frozenset[int]:
        found, todo = set(nodes), list(nodes)
        while todo:
            new = set(self.free[todo.pop()]) - found
            found |= new
            todo += new
        return frozenset(found)

    def _determine(self, start: int, ends: dict[int, int]) -> None:
        # Bytes that no edge tells apart share a column of the transition array.
        labels = {label for edges in self.edges for label, _ in edges}
        columns: dict[tuple, int] = {}
        self.column = bytes(columns.setdefault(tuple(b in label for label in labels), len(columns)) for b in range(256))
        sample = [self.column.index(c) for c in range(len(columns))]
        first = self._closure([start])
        states, table = {first: 0}, []
        for state in (todo := [first]):
            row = []
            for b in sample:
                to = self._closure({n for s in state for label, n in self.edges[s] if b in label})
                if to not in states:
                    states[to] = len(states)
                    todo.append(to)
                row.append(states[to])
            table.append(row)
        rules = [frozenset(ends[n] for n in state if n in ends) for state in states]
        self._minimise(table, rules)
        del self.edges, self.free

    def _minimise(self, table: list[list[int]], rules: list[frozenset[int]]) -> None:
        """Merge states that accept alike and lead to alike states, then lay the rest out with accepting ones last."""
        kind, count = [*map({r: i for i, r in enumerate(dict.fromkeys(rules))}.__getitem__, rules)], 0
        while len(set(kind)) != count:
            count = len(set(kind))
            seen: dict[tuple, int] = {}
            kind = [seen.setdefault((k, *(kind[to] for to in row)), len(seen)) for k, row in zip(kind, table)]
        sample = {k: i for i, k in reversed([*enumerate(kind)])}
        order = {k: i for i, k in enumerate(sorted(sample, key=lambda k: bool(rules[sample[k]])))}
        width = len(table[0])
        self.step = [order[kind[to]] * width for k in order for to in table[sample[k]]]
        self.start = order[kind[0]] * width
        self.accepts = {order[k] * width: rules[i] for k, i in sample.items() if rules[i]}
        self.accepting = min(self.accepts, default=len(self.step))
        # From these states nothing more can be accepted.
        self.dead = {s for s in range(0, len(self.step), width) if s not in self.accepts and set(self.step[s:s + width]) == {s}}

    def furthest(self, data: bytes, rule: int) -> tuple[int, bool]:
        """Length of the longest match of ``rule`` at the start of ``data``, 0 if there is none, and whether more data could change it."""
        state, longest, step = self.start, 0, self.step
        for i, c in enumerate(data.translate(self.column), 1):
            state = step[state + c]
            if state in self.dead:
                return longest, False
            if rule in self.accepts.get(state, ()):
                longest = i
        return longest, True


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        patterns = [r.pattern for r in rules]
        self.rules = rules
        self.exact = [re.compile(p) for p in patterns]
        self.scan = Automaton(patterns, anchored=False)
        self.forwards = [Automaton([p], anchored=True) for p in patterns]
        self.backwards = [Automaton([p], anchored=True, backwards=True) for p in patterns]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, rule number) in characters, by start and then by rule."""
        data = text.encode()
        state, step, accepting = self.scan.start, self.scan.step, self.scan.accepting
        done, found = [0] * len(self.rules), []
        for i, c in enumerate(data.translate(self.scan.column), 1):
            state = step[state + c]
            if state >= accepting:
                for k in self.scan.accepts[state]:
                    if i > done[k] and (back := self._back(k, data, done[k], i)):
                        start = i - back
                        done[k] = start + self._ahead(k, data, start)
                        found.append((start, done[k], k))
        # Rules start and end on ASCII characters, so the cuts fall between characters.
        found = [(s, e, k) for s, e, k in sorted(found, key=lambda x: (x[0], x[2])) if self._long_enough(data[s:e], k)]
        if len(data) == len(text):
            return found
        return [((at := len(data[:s].decode())), at + len(data[s:e].decode()), k) for s, e, k in found]

    def _back(self, k: int, data: bytes, least: int, end: int) -> int:
        return self._run(self.backwards[k], lambda n: data[max(least, end - n):end][::-1], end - least)

    def _ahead(self, k: int, data: bytes, start: int) -> int:
        return self._run(self.forwards[k], lambda n: data[start:start + n], len(data) - start)

    @staticmethod
    def _run(automaton: Automaton, part, limit: int) -> int:
        """The longest match in growing parts, so that a short match does not copy a long text."""
        size = 256
        length, open_ended = automaton.furthest(part(size), 0)
        while open_ended and size < limit:
            size *= 4
            length, open_ended = automaton.furthest(part(size), 0)
        return length

    def _long_enough(self, match: bytes, k: int) -> bool:
        rule = self.rules[k]
        if not rule.group:
            return len(match.decode()) >= rule.at_least
        return len(self.exact[k].fullmatch(match.decode())[rule.group]) >= rule.at_least


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """Compiled once in each Python worker."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``spans``: kind, start and end (in characters, end exclusive) of each secret.

    A column of that name is replaced.
    """

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = scanner(rules).spans
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for texts in batches:
            yield pa.array([[{"kind": rules[k].kind, "start": s, "end": e} for s, e, k in scan(text.as_py() or "")]
                            for text in texts], pa.list_(kind))

    return docs.withColumn("spans", spans.asNondeterministic()(F.col("text")))
