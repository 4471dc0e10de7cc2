"""A Bloom filter for 64-bit hashes, built with Spark and probed with NumPy."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

# Caps the filter at 32 MiB. At the cap, more hashes only increase the false positive rate.
_MAX_BLOCKS = 2**22

# Each hash sets four bits in one block, indexed by the six hash bits at each of these offsets.
_PROBE_SHIFTS = (0, 6, 12, 18)
_BLOCK_INDEX_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives and a bounded size for any input."""

    blocks: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> Self:
        """Build a filter from a single-column DataFrame of hashes."""
        num_blocks = min(2 ** (4 * hashes.count()).bit_length(), _MAX_BLOCKS)
        mask = " | ".join(
            f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in _PROBE_SHIFTS
        )
        block_masks = (
            hashes.toDF("hash")
            .groupBy(
                expr(f"(hash >> {_BLOCK_INDEX_SHIFT}) & {num_blocks - 1}").alias(
                    "block"
                )
            )
            .agg(bit_or(expr(mask)).alias("bits"))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all ``hashes`` in the set, possibly with false positives."""
        blocks = self.blocks.take(
            (hashes >> _BLOCK_INDEX_SHIFT) & (len(self.blocks) - 1)
        )
        indices = np.flatnonzero(blocks != 0)
        for shift in _PROBE_SHIFTS:
            indices = indices[
                (blocks[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices
