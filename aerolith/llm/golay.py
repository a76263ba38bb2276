"""Fuzzy hashing of 23-bit words by the binary Golay code.

The code's 4,096 codewords lie so that every 23-bit word is within three bits of
exactly one.  A word's keys are the codewords nearest to itself and to each of its
23 one-bit changes: one key for a word close to its codeword, six for a word on the
rim.  Two words that differ in at most two bits share a word between them that is
one change away from both, so they share a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
#: Generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


#: Remainder of each single bit; a word's remainder is the XOR of those of its bits.
_BIT_REMAINDERS = np.array([_remainder(1 << i) for i in range(BITS)], dtype=np.int64)


def _nearest_errors() -> np.ndarray:
    """For each remainder, the one pattern of up to three wrong bits that causes it."""
    errors = np.zeros(2048, dtype=np.int64)
    for n in (1, 2, 3):
        for bits in combinations(range(BITS), n):
            errors[np.bitwise_xor.reduce(_BIT_REMAINDERS[list(bits)])] = sum(1 << b for b in bits)
    return errors


_ERRORS = _nearest_errors()


def keys(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords near each word: 24 columns, with repeats."""
    words = words.astype(np.int64)
    remainder = np.zeros_like(words)
    for i in range(BITS):
        remainder ^= (words >> i & 1) * _BIT_REMAINDERS[i]
    flips = np.concatenate([[0], 1 << np.arange(BITS)])
    changed = remainder[:, None] ^ np.concatenate([[0], _BIT_REMAINDERS])
    return ((words[:, None] ^ flips) ^ _ERRORS[changed]) >> 11
