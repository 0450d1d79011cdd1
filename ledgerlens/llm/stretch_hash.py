"""Position-independent hashes of many stretches of a byte array at once.

A stretch is a polynomial over the prime 2 ** 31 - 1, taken at two points. A power of two as modulus
would let some periodic texts always collide.
"""

from __future__ import annotations

import numpy as np

PRIME = 2**31 - 1
BITS = np.uint64(31)
POINTS = (1_123_581_321, 1_618_033_988)
HASHED_AT_ONCE = 1 << 18  # bytes of text; hashing takes more than a hundred times as much memory
MOST_KEPT = 1 << 20
KNOWN_POWERS: dict[int, np.ndarray] = {}
BYTE_VALUES = np.random.default_rng(20).integers(1, PRIME, 256, np.uint64)


def folded(x: np.ndarray) -> np.ndarray:
    """Numbers below 2 ** 62 to equal ones modulo PRIME that are little larger than it."""
    return (x & np.uint64(PRIME)) + (x >> BITS)


def reduced(x: np.ndarray) -> np.ndarray:
    """Remainders modulo PRIME."""
    return x % np.uint64(PRIME)


def powers(point: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a point, by doubling.

    One list of each point is kept for the next call, however many lengths were asked for.
    """
    found = KNOWN_POWERS.get(point, np.ones(1, np.uint32))
    while len(found) < n:
        further = reduced(found * np.uint64(pow(point, len(found), PRIME)))
        found = np.concatenate((found, further.astype(np.uint32)))
    if len(found) <= MOST_KEPT:
        KNOWN_POWERS[point] = found
    return found[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class StretchHash:
    """Hashes ``data[start:end]`` for arrays of starts and ends."""

    def __init__(self, data: np.ndarray):
        self.size = 1 << int(len(data) + 1).bit_length()
        self.sums = []
        values = BYTE_VALUES[data]
        for point in POINTS:
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(folded(values * powers(point, self.size)[: len(data)]), out=sums[1:])
            self.sums.append(sums)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        halves = []
        for point, sums in zip(POINTS, self.sums):
            down = powers(pow(point, -1, PRIME), self.size)
            halves.append(reduced(reduced(sums[end] - sums[start]) * down[start]))
        return mixed((halves[0] << np.uint64(32)) | halves[1])
