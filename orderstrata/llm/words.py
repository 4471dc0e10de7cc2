"""Characters and words of a batch of texts as flat arrays, avoiding a Python object per word."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np

SPACE, SYMBOL, DIGIT, MARK, LETTER, IDEOGRAPH = range(6)

_KIND_OF_CATEGORY = {"L": LETTER, "M": MARK, "N": DIGIT, "P": SYMBOL, "S": SYMBOL}

# Odd multipliers from the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class Characters:
    """Concatenated texts, each terminated by a newline.

    Attributes:
        codes: The lowercase code point of each character.
        kinds: The class of each character, from ``SPACE`` to ``IDEOGRAPH``.
        offsets: The start offset of each text, followed by the end offset of the last.
    """

    codes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Self:
        """Encode one or more texts, looking up each distinct character only once."""
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        code_points = np.frombuffer(encoded, np.uint32).astype(np.intp)
        counts = np.bincount(code_points)
        lowercase_lookup = np.zeros(len(counts), np.uint32)
        class_lookup = np.zeros(len(counts), np.uint8)
        for code in np.flatnonzero(counts).tolist():
            lowercase_lookup[code], class_lookup[code] = ord(
                chr(code).lower()[0]
            ), _kind(chr(code))
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(
            lowercase_lookup.take(code_points), class_lookup.take(code_points), offsets
        )


@dataclass(frozen=True)
class Words:
    """Runs of letters, marks and digits. In scripts without spaces, each character is a word.

    Attributes:
        starts: The start offset of each word in ``characters``.
        ends: The exclusive end offset of each word.
        bounds: The index of each text's first word, followed by the total word count.
    """

    characters: Characters
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    _powers: np.ndarray
    _sums: np.ndarray

    @classmethod
    def of(cls, texts: list[str], with_symbols: bool = False) -> Self:
        """Split texts into words. ``with_symbols`` also treats each punctuation run as a word."""
        characters = Characters.of(texts)
        char_classes = characters.kinds
        run_types = (char_classes >= DIGIT).view(np.uint8)
        if with_symbols:
            run_types = run_types + (char_classes >= SYMBOL)
        is_ideograph = char_classes == IDEOGRAPH
        is_boundary = (
            (run_types[1:] != run_types[:-1]) | is_ideograph[1:] | is_ideograph[:-1]
        )
        in_word = run_types > 0
        starts = np.flatnonzero(np.append(True, is_boundary) & in_word)
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1

        powers = np.cumprod(np.full(len(char_classes), _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(char_classes) + 1, np.uint64)
        np.cumsum(powers * characters.codes, out=prefix_sums[1:])
        return cls(
            characters,
            starts,
            ends,
            starts.searchsorted(characters.offsets),
            powers,
            prefix_sums,
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, first: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word, or of its prefix of length ``first``."""
        ends = (
            self.ends if first is None else np.minimum(self.ends, self.starts + first)
        )
        # A difference of prefix sums is the word's polynomial hash times a position-dependent power.
        # Scaling all words to the same power and dividing it out makes the hash position-independent.
        scaled_hashes = (self._sums[ends] - self._sums[self.starts]) * self._powers[
            ::-1
        ][self.starts]
        return _mix_bits(
            scaled_hashes * np.uint64(pow(_HASH_BASE, -len(self._powers), 2**64))
        )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``size`` consecutive word hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(size):
        combined = combined * np.uint64(_HASH_BASE) + hashes[
            offset : offset + count
        ].view(np.uint64)
    return _mix_bits(combined)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing and return signed 64-bit values to match Spark's long type."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_MIX_MULTIPLIER)
    return (values ^ (values >> 29)).view(np.int64)


def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return _KIND_OF_CATEGORY.get(category[0], SPACE)
