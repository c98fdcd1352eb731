"""Rolling hashes of word windows."""

from __future__ import annotations

import numpy as np
import xxhash

#: Base of the rolling hash; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Base of a second hash, for windows that are compared across a whole corpus.
SECOND_BASE = 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = x.astype(np.uint64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words met so far."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Rolling:
    """Rabin-Karp hashes: each window's hash comes from two prefix sums, whatever its length."""

    def __init__(self, base: int = BASE):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n >= len(self.powers):
            n = 2 * n + 1
            self.powers = np.append(np.uint64(1), np.full(n, self.base, np.uint64)).cumprod(dtype=np.uint64)
            self.inverses = np.append(np.uint64(1), np.full(n, self.inverse, np.uint64)).cumprod(dtype=np.uint64)

    def windows(self, words: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` words, in order."""
        count = len(words) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        self._grow(len(words))
        sums = np.append(np.uint64(0), np.cumsum(words * self.powers[:len(words)], dtype=np.uint64))
        return mix((sums[size:] - sums[:count]) * self.inverses[:count])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
