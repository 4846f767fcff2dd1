"""Words of a text as 64-bit numbers, for signals and signatures that compare word sequences.

A word is a run of characters other than ASCII white space.  ``bytes.split`` and
``bytes.lower`` know exactly those spaces and the letters A-Z, so texts are handled
as UTF-8.  Numbers are the same on every executor.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word; equal words have equal numbers."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(numbers: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` consecutive words.

    A text with fewer words gives one number for its whole sequence, and none without words.
    """
    n = len(numbers)
    if n == 0:
        return numbers
    size = min(size, n)
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total = total * _MULTIPLIER + numbers[k : n - size + 1 + k]
    return mixed(total)
