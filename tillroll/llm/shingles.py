"""Hashes of words and of windows of words, for many texts at once.

Words are runs of bytes other than the ASCII white space.  A word's hash is
taken from prefix sums over the bytes of all texts, so no word is cut out.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WINDOW = 5

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, size: int) -> np.ndarray:
    """1, base, base**2 and so on modulo 2**64; kept for the next call."""
    if len(_powers[base]) < size:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in order, and where each text's words end."""
    blocks = [x.encode("utf-8", "surrogatepass") for x in texts]
    data = np.frombuffer(b" " + b" ".join(blocks) + b" ", np.uint8)
    blank = (data == 32) | (data - np.uint8(9) < 5)
    change = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(data)))
    hashes = mixed((sums[ends - 1] - sums[starts - 1]) * _powers_of(INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(x) + 1 for x in blocks])
    return hashes, np.searchsorted(starts, text_ends, "left")


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of five words, and where each text's windows end.

    A text of one to four words has one window, all its words.
    """
    words, ends = word_hashes(texts)
    counts = np.diff(ends, prepend=0)
    padded = np.concatenate([words, np.zeros(WINDOW, np.uint64)])
    place = np.arange(len(words)) - np.repeat(ends - counts, counts)
    left = np.repeat(counts, counts) - place
    total = np.zeros(len(words), np.uint64)
    for k in range(WINDOW):
        total += np.where(left > k, padded[k : k + len(words)], np.uint64(0)) * np.uint64(pow(BASE, k + 3, 1 << 64))
    kept = (left >= WINDOW) | (place == 0)
    return mixed(total[kept]), np.cumsum(np.where(counts, np.maximum(counts - WINDOW + 1, 1), 0))
