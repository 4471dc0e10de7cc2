import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.types import LongType

from orderstrata.llm.golay import WORD_BITS, nearby_indices
from orderstrata.llm.queries import near_duplicate_components
from orderstrata.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from orderstrata.schemas import record
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    min_doc_ids = {
        members: ids(row for row in doc_fingerprints if row[1] in members)[0]
        for members in components.values()
    }
    return [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in doc_fingerprints
    ]


def test_probes_cover_primary_bucket_of_every_word_at_hamming_distance_one():
    words = np.append(
        np.arange(2**11), np.random.default_rng(0).integers(2**WORD_BITS, size=5000)
    )
    probes = nearby_indices(words)
    assert {len(set(row)) for row in probes.tolist()} == {1, 6}
    for bit in range(WORD_BITS):
        assert (probes == nearby_indices(words ^ (1 << bit))[:, :1]).any(axis=1).all()


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 10**6), (2, 4), (2, 0), (1, 4), (0, 4)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, max_bucket):
    rng = random.Random(0)
    fingerprints = set()
    for bits in [
        *combinations(range(0, 64, 3), 2),
        *combinations(range(64), 1),
        (0, 30, 63),
    ]:
        base = rng.getrandbits(64)
        fingerprints |= {base, base ^ sum(1 << bit for bit in bits)}
    cluster_base = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    fingerprints |= {
        cluster_base ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 6))
        for n in range(500)
    }
    signed = [value - 2**63 for value in fingerprints]

    fingerprints_df = create_dataframe(
        spark, [{"fingerprint": n} for n in signed], record(fingerprint=LongType())
    )
    edges = link_fingerprints(fingerprints_df, distance, max_bucket).collect()
    assert connected_components(signed, edges) == connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(spark.range(1), 3, 10)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "One\x0btwo"),
        (9, "one  TWO"),
        (10, "É\xa0a"),
        (0, LONG_TEXT + " more"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(near_duplicate_groups(docs_df), brute_force_clusters(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (deduplicated_df.dtypes, ids(deduplicated_df)) == (
        docs_df.dtypes,
        [0, 1, 4, 6, 7, 7, 8, 10, None],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_corpus_clusters_match_brute_force(spark, corpus, corpus_data):
    expected = brute_force_clusters(zip(corpus.doc_id, corpus.text, strict=True))
    assert_same_rows(near_duplicate_components(spark, corpus_data), expected)
