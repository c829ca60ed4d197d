"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np
import xxhash

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def words_of(text: str) -> list[bytes]:
    """The words of ``text`` in UTF-8, separated by ASCII white space."""
    return text.encode().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of pairs, sensitive to their order."""
    x = left * _A + right
    x ^= x >> _HALF
    x *= _B
    return x ^ (x >> _HALF)


def run_values(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over every run of ``length`` neighbours, from runs of doubling length."""
    n, at, size, out, runs, rest = len(values) - length + 1, 0, 1, None, values, length
    if n <= 0:
        return values[:0]
    while True:
        if rest & 1:
            part = runs[at:at + n]
            out, at = part if out is None else join(out, part), at + size
        rest >>= 1
        if not rest:
            return out
        runs, size = join(runs[:-size], runs[size:]), 2 * size


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words."""
    return run_values(hashes, length, mixed)
