"""Bloom filter pre-filtering to rule out non-matching rows without shuffling them.

When a join or comparison involves a small fraction of a large table, only that fraction needs to
be shuffled. The lookup keys are encoded in a broadcast Bloom filter of bounded size: adding keys
only increases the number of false positives passed to the exact match downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    least,
    lit,
    shiftright,
    xxhash64,
)

# Caps the bit array at 16 MB. The false positive rate is about 5% with 20 million keys.
_BLOCKS = 2**19
_WORDS = [f"_word_{index}" for index in range(4)]


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``lookup_df``.

    Every row appears in exactly one of the two results. Null is treated as a regular key value.
    """
    # Cast so that equal keys produce the same hash even when their types differ.
    cast_keys = (col(key).try_cast(rows.schema[key].dataType) for key in keys)
    return split_by_digest_bloom_filter(
        rows, lookup_df.select(xxhash64(*cast_keys).alias("digest")), keys
    )


def split_by_digest_bloom_filter(
    rows: DataFrame, digests_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_by_bloom_filter``, but takes ``xxhash64`` key hashes in a ``digest`` column."""
    lookup_digest = col("digest")
    row_digest = xxhash64(*keys)
    blocks = digests_df.groupBy(_block(lookup_digest).alias("_block")).agg(
        *(
            bit_or(mask).alias(word)
            for word, mask in _bloom_bit_masks(lookup_digest).items()
        )
    )
    bit_checks = (
        col(word).bitwiseAND(mask) != 0
        for word, mask in _bloom_bit_masks(row_digest).items()
    )
    might_match = coalesce(least(*bit_checks), lit(False))
    joined = rows.join(broadcast(blocks), _block(row_digest) == col("_block"), "left")
    temp_columns = ["_block", *_WORDS]
    return joined.filter(might_match).drop(*temp_columns), joined.filter(
        ~might_match
    ).drop(*temp_columns)


def _block(digest: Column) -> Column:
    return digest.bitwiseAND(_BLOCKS - 1)


def _bloom_bit_masks(digest: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word in a key's block, using the digest's upper 32 bits."""
    masks = {}
    for index, word in enumerate(_WORDS):
        bit_position = shiftright(digest, 32 + 6 * index).bitwiseAND(63).cast("int")
        masks[word] = call_function("shiftleft", lit(1).cast("long"), bit_position)
    return masks
