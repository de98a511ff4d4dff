"""Hashes of any part of a text from one running sum, and minima over sliding windows.

A text's bytes become random 64-bit numbers, which are weighted by powers of an odd base and summed up. The hash of
a part is a difference of two sums, brought to the same power. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_NUMBERS = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 2**64): np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        factors = np.full(2 * count, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:count]


def running_sums(text: np.ndarray) -> np.ndarray:
    """Sums before each byte of ``text`` (uint8) and after the last."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_NUMBERS[text] * powers(BASE, len(text)), out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``starts`` to ``ends`` of the text behind ``sums``."""
    return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(sums))[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every window of ``width``; of equal ones, the first.

    The low bits of the values give way to their positions, so values alike in all other bits count as equal.
    """
    count = len(values) - width + 1
    if count < 1:
        return np.empty(0, np.int64)
    low = np.uint64((1 << len(values).bit_length()) - 1)
    marked = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    marked[: len(values)] = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    blocks = marked.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(backward[:count], forward[width - 1 : width - 1 + count]) & low).astype(np.int64)
