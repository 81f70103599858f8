"""Fuzzy keys of 23-bit values from the binary Golay code.

The code's 4,096 words lie so that every 23-bit value is within three bits of
exactly one of them.  A value's keys are the words within four bits of it: one
word, or six.  Two values that differ in at most one bit always share a key, and
the nearest word of either one is among the keys of both.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
BITS, CHECK_BITS = 23, 11


def syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values divided by the generator; 0 for code words."""
    rest = values.astype(np.uint32)
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> np.uint32(bit) & np.uint32(1), rest ^ np.uint32(_GENERATOR << bit - CHECK_BITS), rest)
    return rest


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder the bits to flip to reach its nearest word and the
    other words within four bits, and how many such words there are."""
    flips = np.zeros((1 << CHECK_BITS, 6), np.uint32)
    count = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), weight)], np.uint32)
        for rest, pattern in zip(syndromes(patterns), patterns):
            flips[rest, count[rest]] = pattern
            count[rest] += 1
    return flips, count


def word_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (0 to 4,095) of the words within four bits of each value, six
    columns with the nearest first, and how many of the columns are in use."""
    flips, count = _errors()
    rest = syndromes(values)
    return (values.astype(np.uint32)[:, None] ^ flips[rest]) >> np.uint32(CHECK_BITS), count[rest]
