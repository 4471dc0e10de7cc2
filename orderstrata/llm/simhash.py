"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance 2,
then by the pigeonhole principle one segment is equal and the next (cyclically) differs in at most
one bit. A bucket key therefore combines one exact segment with a Golay codeword index of the next.
Each fingerprint is indexed under three keys and probes up to eighteen; candidate pairs are verified
by their exact Hamming distance.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. A large cluster of
near-duplicates can still skew some buckets. Those use an exact fallback that is linear in their size.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    isnull,
    min_by,
    size,
    struct,
    transform,
    when,
)
from xxhash import xxh64_intdigest

from orderstrata.llm.batches import Batches, Columns, apply_text_udf
from orderstrata.llm.corpus import DOCUMENT_KEY, document_key, filter_by_document_keys
from orderstrata.llm.golay import INDEX_BITS, WORD_BITS, nearby_indices
from orderstrata.operators.components import component_roots
from orderstrata.operators.lookup import join_lookup
from orderstrata.sources.workspace import materialise

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**15

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and the minimum id in its component.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if
    it is set in over half the XXH64 hashes of the text's shingles, so a tie gives 0. A text shorter
    than a shingle is one shingle. Null, empty and blank texts have fingerprint zero and are grouped
    like any others. Duplicate rows are preserved, and empty input returns an empty result.
    Null ids take part in linking, but ``component_id`` is null only if all ids in the group are.

    Args:
        max_distance: Maximum Hamming distance, up to 2, between directly linked fingerprints.
        max_bucket_size: Maximum bucket size for pairwise comparison. Does not affect the result.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, max_bucket_size
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Deduplicate to one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the minimum id is kept. Ties are broken by text hash, then by the other columns.
    """
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, max_bucket_size)
        .filter("is_shared")
        .groupBy(*DOCUMENT_KEY, (col("first") == _dedup_sort_key()).alias("stays"))
        .count()
    )
    is_duplicate_key = col("count") > 1
    unique_docs = filter_by_document_keys(
        docs, key_counts.filter(~col("stays") | is_duplicate_key), "anti"
    )
    deduplicated_docs = (
        filter_by_document_keys(
            docs, key_counts.filter(col("stays") & is_duplicate_key), "semi"
        )
        .select(struct("*").alias("row"), *document_key())
        .groupBy(*DOCUMENT_KEY)
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return unique_docs.union(deduplicated_docs.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges connecting all distinct ``fingerprint`` values within ``max_distance`` bits.

    Raises:
        ValueError: If three segments cannot guarantee full recall at that distance.
    """
    if not 0 <= max_distance < len(_SEGMENTS):
        raise ValueError(f"max_distance must be 0, 1 or 2, not {max_distance}.")
    bucketed = materialise(
        fingerprints.mapInArrow(
            _bucket_entries, "key long, fingerprint long, is_home boolean"
        ),
        "buckets",
    )
    oversized_buckets = (
        bucketed.groupBy("key").count().filter(col("count") > max_bucket_size)
    )
    entries = join_lookup(bucketed, oversized_buckets, ["key"], "left")
    is_oversized = col("count").isNotNull()

    probes = entries.filter(~is_oversized)
    indexed = probes.filter("is_home").select("key", col("fingerprint").alias("other"))
    fingerprint = col("fingerprint")
    other = col("other")
    verified_pairs = probes.join(indexed, "key").filter(
        (fingerprint < other)
        & (bit_count(fingerprint.bitwiseXOR(other)) <= max_distance)
    )
    skewed_fingerprints = entries.filter(is_oversized).select("fingerprint").distinct()
    return verified_pairs.select(fingerprint, other).union(
        _link_oversized_buckets(skewed_fingerprints, max_distance)
    )


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a variant obtained by flipping at most one bit.

    At most 65 fingerprints share a variant, and all are within two bits of each other. If one of
    them equals the variant, it is within one bit of all the others.
    """
    fingerprint = col("fingerprint")
    bit_masks = expr(
        f"transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place))"
    )
    variants = array_append(
        transform(bit_masks, lambda mask: fingerprint.bitwiseXOR(mask)), fingerprint
    )
    distance = when(array_contains("members", col("meeting")), 1).otherwise(2)
    return (
        fingerprints.select(fingerprint, explode(variants).alias("meeting"))
        .groupBy("meeting")
        .agg(collect_list(fingerprint).alias("members"))
        .filter((size("members") > 1) & (distance <= max_distance))
        .select(
            array_min("members").alias("fingerprint"), explode("members").alias("other")
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's ``first`` key and ``is_shared`` flag."""
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "value long"
    )
    doc_fingerprints = materialise(
        docs.select(*document_key(), fingerprint["value"].alias("fingerprint")),
        "fingerprints",
    )
    distinct_fingerprints = materialise(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("first"), count("*").alias("rows")
        ),
        "distinct-fingerprints",
    )
    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, max_bucket_size
    )
    roots = component_roots(edges)
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )

    # Most documents have no duplicates, so exclude singleton groups from the lookup tables.
    duplicates = materialise(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter((col("rows") > 1) | col("root").isNotNull())
        .withColumn("root", coalesce("root", "fingerprint")),
        "shared-fingerprints",
    )
    canonical_keys = duplicates.groupBy("root").agg(F.min("first").alias("first"))
    groups = join_lookup(
        duplicates.select("fingerprint", "root"), canonical_keys, ["root"]
    ).drop("root")
    return join_lookup(doc_fingerprints, groups, ["fingerprint"], "left").withColumns(
        {
            "is_shared": col("first").isNotNull(),
            "first": coalesce("first", _dedup_sort_key()),
        }
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)


def _compute_fingerprints(texts: list[str], shingle_words: int) -> Columns:
    fingerprint_bits = np.zeros((len(texts), _BITS), bool)
    for text_idx, text in enumerate(texts):
        # On bytes, lower() and split() only recognise A to Z and ASCII whitespace.
        words = text.encode().lower().split()
        offsets = range(min(shingle_words, len(words)))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in offsets))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[text_idx] = 2 * bit_counts > len(hashes)
    return {"value": np.packbits(fingerprint_bits).view(np.int64)}


def _bucket_entries(batches: Batches) -> Batches:
    """Yield bucket keys that pack a segment's index and bits with a Golay index of the next."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            (fingerprints >> offset) & (2**width - 1) for offset, width in _SEGMENTS
        ]
        for segment_idx, segment in enumerate(segments):
            indices = nearby_indices(segments[(segment_idx + 1) % len(segments)])
            probe_mask = indices != indices[:, :1]
            probe_mask[:, 0] = True
            rows, columns = probe_mask.nonzero()
            keys = ((segment_idx << WORD_BITS | segment[rows]) << INDEX_BITS) | indices[
                probe_mask
            ]
            yield pa.record_batch(
                {
                    "key": keys,
                    "fingerprint": fingerprints[rows],
                    "is_home": columns == 0,
                }
            )
