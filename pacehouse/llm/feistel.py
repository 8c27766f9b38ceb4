"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate for any index, without a lookup table or a sort.

A Feistel network permutes integers of an even bit width. Out-of-range results are fed through it again until they
fall below ``size``, a technique called cycle-walking (Black and Rogaway, 2002). This takes at most four iterations on
average. The permutation is well mixed, but not intended to be cryptographically secure.
"""

import hashlib

import numpy as np

from pacehouse.llm.arrays import splitmix64

_ROUNDS = 8


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(
            f"Only the numbers from 0 to {size - 1} have a place in this permutation."
        )
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    half_mask = (1 << half_bits) - 1
    subkeys = np.frombuffer(hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8")
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & half_mask
        for subkey in subkeys:
            left, right = right, left ^ (splitmix64(right + subkey) & half_mask)
        permuted[pending] = (left << half_bits) | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
