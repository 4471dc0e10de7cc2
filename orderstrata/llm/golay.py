"""Fuzzy hashing of 23-bit words with the binary Golay code.

This is a perfect code: every word is within Hamming distance 3 of exactly one of the 4,096
codewords. Flipping one bit leaves the word within distance 4 of that codeword, and no word has more
than six codewords within that radius. Indexing words by their nearest codeword and probing those
six buckets therefore finds every neighbour at Hamming distance 1.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, whose multiples are the codewords.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_NEARBY_CODEWORDS = 6


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per word: all codewords within Hamming distance 4, nearest first.

    A word within distance 2 of a codeword has no other in range, so that index is repeated.
    """
    return (words[:, None] ^ _ERROR_PATTERNS[_syndromes(words)]) >> _CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _error_patterns() -> np.ndarray:
    """Build the syndrome table of error patterns with Hamming weight up to 4, lowest first."""
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    syndrome_table = [[] for _ in range(2**_CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _syndromes(patterns), strict=True):
        syndrome_table[syndrome].append(pattern)
    return np.array(
        [row * (_MAX_NEARBY_CODEWORDS // len(row)) for row in syndrome_table]
    )


_ERROR_PATTERNS = _error_patterns()
