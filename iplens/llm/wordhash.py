"""Hashes of words and of runs of consecutive words, as numpy arrays.

A word is a longest run of bytes other than space and the control characters
9 to 13, so words are the same however they are separated.  A run of words is
hashed from its words' hashes; equal runs get equal hashes on every machine.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SECOND_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order; none for null."""
    words = text.split() if text else []
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that a minimum of them is a fair draw."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def run_hashes(words: np.ndarray, length: int, multiplier: np.uint64 = MULTIPLIER) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words; none if there are fewer words.

    Built by doubling: the hash of 2k words follows from two hashes of k words.
    """
    if len(words) < length:
        return np.zeros(0, np.uint64)
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    block, width, offset, power = words, 1, 0, np.array([multiplier])
    while True:
        if length & width:
            total = total * power + block[offset : offset + count]
            offset += width
        if width * 2 > length:
            return mixed(total)
        block = block[:-width] * power + block[width:]
        power, width = power * power, width * 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values
