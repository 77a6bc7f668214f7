"""A keyed permutation of 0 .. n-1 that any task can evaluate without a lookup table.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib

import numpy as np

_ROUNDS = 6
# Shifts and multipliers of the SplitMix64 finalizer.
_MIX_CONSTANTS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def permute(indexes: np.ndarray, n: int, key: str) -> np.ndarray:
    """Map `indexes` to their positions in the permutation of `range(n)` determined by `key`.

    A Feistel network permutes a domain rounded up to the next power of four. Values of `n` or more
    are re-encrypted until in range (cycle walking), which takes fewer than four steps on average.
    """
    if len(indexes) and not 0 <= indexes.min() <= indexes.max() < n:
        raise ValueError(f"indexes must lie between 0 and {n - 1}")
    half_bits = max(((n - 1).bit_length() + 1) // 2, 1)
    subkeys = np.frombuffer(
        hashlib.blake2b(key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
    )
    positions = indexes.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        positions[pending] = _encrypt(positions[pending], half_bits, subkeys)
        pending = pending[positions[pending] >= n]
    return positions.astype(np.int64)


def _encrypt(values: np.ndarray, half_bits: int, subkeys: np.ndarray) -> np.ndarray:
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for subkey in subkeys:
        mixed = right ^ subkey
        for shift, multiplier in _MIX_CONSTANTS:
            mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
        left, right = right, left ^ mixed & mask
    return left << half_bits | right
