"""64-bit hashes of the words of a text and of runs of words, computed for the whole text at once.

Words are what lies between ASCII white space.  Equal runs of words have equal hashes on every machine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LETTERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    up, down = np.full(size, _BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    up, down = _powers(1 << max(16, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, length):
        total *= _STEP
        total += words[k:k + n]
    return mix(total + np.uint64(length))


def shingle_set(text: str, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words, A to Z in lower case; a shorter text is one run."""
    words = word_hashes(text.encode("utf-8", "replace").lower())
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else np.empty(0, np.uint64)
