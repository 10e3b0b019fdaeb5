"""64-bit hashes of many pieces of one text at once.

A text's bytes are summed up with rising powers of an odd number. The hash of any
piece is the difference of two sums, brought back to the same power.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that scatters all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Powers:
    """Powers of the hash base and of its inverse, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)])) for base in (BASE, _INVERSE))
        return self.up[:n], self.down[:n]


powers = Powers()


def mix_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each two 64-bit numbers, the same as Spark's ``xxhash64`` of two longs."""
    one, two, three, four, five = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    rotate = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))
    state = np.full(1, 42, np.uint64)
    for value in (first, second):
        state = (state + five + np.uint64(8)) ^ (rotate(value * two, 31) * one)
        state = rotate(state, 27) * one + four
        state = (state ^ (state >> np.uint64(33))) * two
        state = (state ^ (state >> np.uint64(29))) * three
        state = state ^ (state >> np.uint64(32))
    return state
