"""Words of a text and 64-bit keys of word sequences.

A word is a run of bytes other than space and the control characters tab to
carriage return, which is exactly how ``bytes.split()`` cuts.
"""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 250_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class WordKeys(dict):
    """The 64-bit key of each word; forgets all words once it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        key = self[word] = xxhash.xxh3_64_intdigest(word)
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: One memory for all operators of a Python process.
WORD_KEYS = WordKeys()


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIER + right
    mixed = (mixed ^ (mixed >> _HALF)) * _FINAL
    return mixed ^ (mixed >> _HALF)


def sequence_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Keys of all runs of ``length`` consecutive words, by start; empty if there are fewer words."""
    if len(keys) < length:
        return keys[:0]
    runs, covered = keys, 1
    for bit in f"{length:b}"[1:]:
        runs = _join(runs[:-covered], runs[covered:])
        covered *= 2
        if bit == "1":
            runs = _join(runs[:-1], keys[covered:])
            covered += 1
    return runs
