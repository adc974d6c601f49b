"""Static range asymmetric numeral system over interleaved lanes, for many blocks at once.

A block holds the same number of tokens in each of ``LANES`` lanes, and a
lane keeps a 64-bit state.  All blocks of a call advance together, one token
per lane and step.  The states at the start of decoding are the block's
checkpoint; with it, a block is decoded without any other.
"""

from __future__ import annotations

import numpy as np

LANES = 32
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE_BITS, at least 1 for every id of the vocabulary."""
    total, size = max(1, int(counts.sum())), 1 << SCALE_BITS
    if len(counts) > size // 2:
        raise ValueError(f"a vocabulary of {len(counts)} ids needs more than {SCALE_BITS} bits")
    scaled = 1 + (counts.astype(np.float64) * (size - len(counts)) / total).astype(np.int64)
    scaled[np.argmax(scaled)] += size - scaled.sum()
    return scaled


class RangeCoder:
    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, tokens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """``tokens``: (blocks, steps, LANES). Returns the checkpoints (blocks, LANES) and each block's 32-bit words."""
        blocks, steps, lanes = tokens.shape
        state = np.full((blocks, lanes), LOW)
        words = np.zeros((steps, blocks, lanes), np.uint32)
        full = np.zeros((steps, blocks, lanes), bool)
        bits = np.uint64(SCALE_BITS)
        for step in range(steps - 1, -1, -1):
            frequency, start = self.frequency[tokens[:, step]], self.start[tokens[:, step]]
            full[step] = over = state >= frequency << np.uint64(63 - SCALE_BITS)
            words[step] = state.astype(np.uint32)
            state = np.where(over, state >> WORD, state)
            times = state // frequency
            state = (times << bits) + (state - times * frequency) + start
        return state, [words[:, k][full[:, k]] for k in range(blocks)]

    def decode(self, checkpoints: np.ndarray, words: list[np.ndarray], steps: int) -> np.ndarray:
        """The tokens (blocks, steps, LANES)."""
        blocks, lanes = checkpoints.shape
        state = checkpoints.copy()
        flat = np.concatenate([*words, np.zeros(lanes, np.uint32)]).astype(np.uint64)
        at = np.cumsum([0, *map(len, words)])[:-1]
        tokens = np.zeros((blocks, steps, lanes), np.uint32)
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(steps):
            slot = state & mask
            tokens[:, step] = token = self.symbol[slot]
            state = self.frequency[token] * (state >> np.uint64(SCALE_BITS)) + slot - self.start[token]
            low = state < LOW
            places = at[:, None] + np.cumsum(low, 1) - low
            state = np.where(low, state << WORD | flat[np.minimum(places, len(flat) - 1)], state)
            at += low.sum(1)
        return tokens
