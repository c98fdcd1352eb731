"""Judges documents by how a public tokenizer cuts their words.

Prose in a language that a vocabulary knows takes few tokens a word, hardly
any raw bytes, and a varied mix of tokens.  Noise, mangled encodings and
repetition do not.  Each document gets its characters per token, the share of
tokens that fell back to bytes, and the entropy of its tokens as a share of
the most that so many tokens can have.  It is rejected if a figure is outside
its language's band, or if it fails two plain rules: too few words, or too
many words in repeated five-word windows.

The entropy share of good prose falls with its length by about the same amount
for every doubling, so a band's floor is a line.  ``fit_band`` finds it from
documents known to be good; the bands of German, English, French and Spanish
come from 1,628 labelled ones.  Languages without labels have wide bands.

Words are separated by ASCII white space.  Defined cases: an empty table gives an empty result; a null or empty
text has no words and is rejected; an unknown or null language takes the
default band; each row is judged alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.token_pool import TokenPool, ends_of, resident, slices
from ledgerkit.llm.word_windows import Rolling, mix


@dataclass(frozen=True)
class Band:
    chars_per_token: tuple[float, float] = (1.2, 12.0)
    byte_share: float = 0.2
    #: Never asked for more than this, because short texts vary most.
    entropy_share: float = 0.4
    #: Least entropy share of a single token, and how much less is asked for with every doubling.
    entropy_line: tuple[float, float] = (1.0, 0.0)


def fit_band(n_tokens: np.ndarray, chars_per_token: np.ndarray, entropy_share: np.ndarray) -> Band:
    """The band that rejects about 1 in 200 of these good documents by entropy and 1 in 1000 by characters per token."""
    doublings = np.log2(n_tokens)
    slope, start = np.polyfit(doublings, entropy_share, 1)
    start += np.quantile(entropy_share - start - slope * doublings, 0.005)
    return Band((round(float(np.quantile(chars_per_token, 0.001)), 3), 12.0), entropy_share=0.8,
                entropy_line=(round(float(start), 4), round(float(-slope), 4)))


#: Alphabets take more characters a token than scripts whose characters are words or syllables.
BANDS = {
    "default": Band(),
    "de": Band((1.483, 12.0), entropy_share=0.8, entropy_line=(1.1484, 0.0538)),
    "en": Band((1.842, 12.0), entropy_share=0.8, entropy_line=(1.1627, 0.0519)),
    "es": Band((1.393, 12.0), entropy_share=0.8, entropy_line=(1.1485, 0.0515)),
    "fr": Band((1.724, 12.0), entropy_share=0.8, entropy_line=(1.1642, 0.0538)),
    **dict.fromkeys(("zh", "ja", "ko", "th"), Band((0.3, 4.0), 0.6)),
}
MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 10, 5, 20
BLANKS, SYMBOLS = b" \t\n\x0b\f\r", b"#*$%&|<>"
MEASURES = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint",
            "n_tokens": "bigint", "chars_per_token": "double", "byte_share": "double", "entropy_share": "double"}


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


_rolling = Rolling()


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words covered by windows that occur twice or more; ``words`` holds a number for each word."""
    if len(words) <= window:
        return 0
    hashes = _rolling.windows(mix(words + 1), window)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(hashes, twice))
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int((np.cumsum(covered) > 0).sum())


class Meter:
    """Measures texts with a sentencepiece vocabulary that has byte tokens."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.pool = TokenPool(self._encode)

    def _encode(self, words: list[bytes]) -> list[np.ndarray]:
        texts = [word.decode(errors="replace") for word in words]
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]

    def measure(self, texts: list[str]) -> dict[str, np.ndarray]:
        raw = [text.encode() for text in texts]
        words, counts = self.pool.numbers([data.split() for data in raw])
        tokens, ends = self.pool.tokens(words), ends_of(self.pool.length[words], counts)
        n_tokens = np.diff(ends, prepend=0)
        document = np.repeat(np.arange(len(texts)), n_tokens)
        keys, seen = np.unique(document * len(self.is_byte) + tokens, return_counts=True)
        total = np.maximum(n_tokens, 1)
        owner = keys // len(self.is_byte)
        share = seen / total[owner]
        entropy = np.bincount(owner, -share * np.log2(share), len(texts))
        chars = np.array([len(text) - _count(data, BLANKS) for text, data in zip(texts, raw)], np.int64)
        return {"n_words": counts, "word_chars": chars,
                "n_symbols": np.array([_count(data, SYMBOLS) for data in raw], np.int64),
                "n_dup_lines": np.array([repeated_lines(data) for data in raw], np.int64),
                "n_repeat_words": np.array([repeated_words(w) for w in np.split(words, np.cumsum(counts)[:-1])], np.int64),
                "n_tokens": n_tokens, "chars_per_token": chars / total,
                "byte_share": np.bincount(document, self.is_byte[tokens], len(texts)) / total,
                "entropy_share": entropy / np.log2(np.clip(n_tokens, 2, len(self.is_byte)))}


def measure(docs: DataFrame, model_path: str, column: str = "fertility") -> DataFrame:
    """``docs`` with a struct column of measures; ``model_path`` names a sentencepiece model."""
    with open(model_path, "rb") as file:  # a published vocabulary, under a megabyte
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<" + ", ".join(f"{k}: {v}" for k, v in MEASURES.items()) + ">")
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(texts):
                found = resident(Meter, model.value).measure(part)
                yield pa.StructArray.from_arrays([pa.array(found[k]) for k in MEASURES], names=[*MEASURES])

    return docs.withColumn(column, measures.asNondeterministic()(F.col("text")))


def base_failed(m: str = "fertility"):
    return (F.col(f"{m}.n_words") < MIN_WORDS) | (100 * F.col(f"{m}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{m}.n_words"))


def accepted(m: str = "fertility", language: str = "lang", bands: dict[str, Band] = BANDS):
    """Whether a measured document passes the plain rules and its language's band."""
    def inside(band: Band):
        start, fall = band.entropy_line
        floor = F.least(F.lit(band.entropy_share), start - fall * F.log2(F.greatest(F.col(f"{m}.n_tokens"), F.lit(1))))
        return (F.col(f"{m}.chars_per_token").between(*band.chars_per_token) & (F.col(f"{m}.byte_share") <= band.byte_share)
                & (F.col(f"{m}.entropy_share") >= floor))

    verdict = F
    for name, band in bands.items():
        if name != "default":
            verdict = verdict.when(F.col(language) == name, inside(band))
    return ~base_failed(m) & verdict.when(F.lit(True), inside(bands["default"]))
