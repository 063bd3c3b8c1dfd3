"""Keys from the binary Golay code: words that differ in few bits share one.

The code has 4,096 codewords of 23 bits, and every 23-bit word lies within three bits of
exactly one of them.  Take the index of the nearest codeword of a word, and of each word
one bit away from it: that gives one index or six.  Two words at most two bits apart have
such a word in common, halfway between them, and so share an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, read as a polynomial, by the code's generator."""
    left = words.astype(np.int64)
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        left = np.where(left >> bit & 1, left ^ GENERATOR << (bit - CHECK_BITS), left)
    return left


def _error_patterns() -> np.ndarray:
    """For each remainder, the only pattern of up to three wrong bits that leaves it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(WORD_BITS), n)])
    table = np.zeros(1 << CHECK_BITS, np.int64)
    table[remainders(patterns)] = patterns
    return table


ERRORS = _error_patterns()
BIT_REMAINDERS = remainders(1 << np.arange(WORD_BITS))


def nearest_indices(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each word, then to the word with each bit flipped.

    One row for each word, with 24 columns; many of them repeat the first.
    """
    words = words.astype(np.int64)[:, None]
    flips = np.concatenate([[0], 1 << np.arange(WORD_BITS)])
    checks = remainders(words[:, 0])[:, None] ^ np.concatenate([[0], BIT_REMAINDERS])
    return (words ^ flips ^ ERRORS[checks]) >> CHECK_BITS
