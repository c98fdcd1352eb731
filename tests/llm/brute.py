"""Plain Python versions of the operators, for small tables held in memory."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANK = re.compile(r"[\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def blank_words(text: str | None) -> list[str]:
    return [w for w in BLANK.split(text or "") if w]


def contamination(docs, items, window=10):
    """{doc_id: (n_words, n_hit, item ids)}"""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    owners = defaultdict(set)
    for key, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            owners[tuple(w[i:i + n])].add(str(key))
    out = {}
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in owners}:
            for i in range(len(w) - n + 1):
                if (got := owners.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= got
        out[key] = (len(w), len(hit), sorted(found))
    return out


def shared_lines(docs, min_chars=40, min_docs=5):
    """{doc_id: (lines, lines kept)}"""
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    lost = {k: max(v) for k, v in holders.items() if len(v) >= min_docs}
    return {doc: (lines := (text or "").split("\n"), [x for x in lines if lost.get(key(x), doc) == doc]) for doc, text in docs}


def repeated_passages(docs, size=13):
    """{doc_id: (words, words kept)}"""
    first, texts = {}, {doc: blank_words(text) for doc, text in docs}
    for doc, w in texts.items():
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, w in texts.items():
        gone = {j for i in range(len(w) - size + 1) if first[tuple(w[i:i + size])] < doc for j in range(i, i + size)}
        out[doc] = (len(w), [x for j, x in enumerate(w) if j not in gone])
    return out


def near_copies(docs, size=5):
    """{doc_id: (shingles, least linked doc_id)}, from every pair."""
    sets = {}
    for doc, text in docs:
        w = blank_words((text or "").translate(LOWER))
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    order = sorted(sets)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 5 >= 4 * max(len(sets[a]), len(sets[b])):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    x, y = sorted((root(a), root(b)))
                    group[y] = x
    return {doc: (len(s), root(doc)) for doc, s in sets.items()}


def quality(text):
    """Word and line counts of one text."""
    w, lines, seen = blank_words(text), (text or "").split("\n"), set()
    repeated = 0
    for line in lines:
        if blank_words(line):
            repeated += line in seen
            seen.add(line)
    windows = defaultdict(list)
    for i in range(len(w) - 4):
        windows[tuple(w[i:i + 5])].append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered), failed)


ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def secrets(text):
    """(assign, access, hex) spans as text, by start and then kind."""
    text = text or ""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for k, name, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        found += [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [x[2] for x in sorted(found)]
