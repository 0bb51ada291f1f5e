"""Hash keys that survive one flipped bit, from the perfect binary Golay code.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords.
The indices of the codewords nearest to a word and to its one-bit neighbours are
its keys: two words that differ in one bit at most share the first one's nearest
codeword.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH = 23
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for shift in range(LENGTH - 12, -1, -1):
        if word >> shift + 11 & 1:
            word ^= GENERATOR << shift
    return word


@lru_cache(maxsize=1)
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the single bits; the lightest error pattern of each remainder."""
    single = np.array([_remainder(1 << bit) for bit in range(LENGTH)], np.int32)
    pattern = np.zeros(1 << 11, np.int32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            pattern[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << bit for bit in bits)
    return single, pattern


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each 23-bit word."""
    single, pattern = _errors()
    words = np.asarray(words, np.int32)
    rest = np.zeros_like(words)
    for bit in range(LENGTH):
        rest ^= (words >> bit & 1) * single[bit]
    return (words ^ pattern[rest]) >> 11


@lru_cache(maxsize=1)
def segment_keys(bits: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words of ``bits`` bits: nearest index, all keys in rows, number of keys.

    The keys of a word are the distinct nearest indices of the word and its
    one-bit neighbours; a row is filled up with -1.
    """
    words = np.arange(1 << bits, dtype=np.int32)
    near = np.stack([nearest_codeword(words)] + [nearest_codeword(words ^ 1 << bit) for bit in range(bits)], 1)
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = -np.sort(-near, axis=1)
    count = (near >= 0).sum(1)
    return nearest_codeword(words), near[:, : count.max()], count
