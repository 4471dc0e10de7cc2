import math
from collections import Counter
from fractions import Fraction

import pytest

from orderstrata.llm.mixing import (
    fixed_shares,
    mix_sources,
    build_pfair_schedule,
    temperature_shares,
)
from orderstrata.llm.queries import source_mixture
from tests.llm.support import EDGE_CASE_ROWS, documents, ids, with_conflicting_columns
from tests.support import assert_same_rows, column, get_final_plan

SKEWED_ROWS = [
    (n, "", None, "web" if n < 300 else "books" if n < 380 else None)
    for n in range(400)
]
SOURCE_WEIGHTS = {"web": 6, "books": 3, None: 1}


def earliest_deadline_first(shares: dict) -> list:
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    slot_counts, schedule = Counter(), []
    for slot in range(sum(shares.values())):
        released = [
            s
            for s, weight in weights.items()
            if math.floor(slot_counts[s] / weight) <= slot
        ]
        deadlines = {s: math.ceil((slot_counts[s] + 1) / weights[s]) for s in released}
        schedule.append(min(released, key=lambda s: (deadlines[s], -shares[s], s)))
        slot_counts[schedule[-1]] += 1
    return schedule


def assert_matches_target_mixture(mixture: list, block_size: int = 1) -> None:
    assert [row.position for row in mixture] == list(range(len(mixture)))
    weights = {row.source: row.target_weight for row in mixture}
    source_counts = Counter()
    for prefix_length, row in enumerate(mixture, start=1):
        source_counts[row.source] += 1
        assert row.release <= row.slot == row.position // block_size < row.deadline
        assert all(
            abs(source_counts[s] - weight * prefix_length) < block_size
            for s, weight in weights.items()
        )


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 1},
        {"a": 7, "b": 5, "c": 1},
        {"big": 20} | dict.fromkeys("abcdefghijkl", 1),
        {f"source {n}": n * n % 17 + 1 for n in range(60)},
        {f"source {n}": n for n in range(1, 45)},
    ],
)
def test_pfair_schedule_matches_earliest_deadline_first_reference(spark, shares):
    schedule = build_pfair_schedule(fixed_shares(spark, shares)).collect()
    assignments = sorted((slot, row.source) for row in schedule for slot in row.slots)
    assert assignments == list(enumerate(earliest_deadline_first(shares)))


def test_schedule_fills_each_slot_once_and_meets_deadlines_with_100k_sources(spark):
    shares = spark.range(100_000).selectExpr(
        "string(id) source", "1 + 300 div (id + 1) AS share"
    )
    blocks = (
        build_pfair_schedule(shares)
        .selectExpr("*", "posexplode(slots) AS (block, slot)")
        .toPandas()
    )
    assert blocks.source.nunique() == 100_000
    assert sorted(blocks.slot) == list(range(blocks.period[0]))
    assert (blocks.slot >= blocks.block * blocks.period // blocks.share).all()
    assert (blocks.slot * blocks.share < (blocks.block + 1) * blocks.period).all()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_size", [1, 7])
def test_mixture_stays_within_one_block_of_target_and_includes_all_documents(
    spark, block_size
):
    mixture = mix_sources(
        documents(spark, SKEWED_ROWS), fixed_shares(spark, SOURCE_WEIGHTS), block_size
    )
    rows = mixture.orderBy("position").collect()
    assert_matches_target_mixture(rows, block_size)
    assert ids(row for row in rows if row.epoch == 0) == list(range(400))
    assert rows[-1].epoch == 0
    assert {row.source: row.target_weight for row in rows} == {
        "web": 0.6,
        "books": 0.3,
        None: 0.1,
    }


def test_fixed_length_mixture_is_independent_of_partitioning(spark, configure):
    docs = documents(spark, SKEWED_ROWS)
    shares = fixed_shares(spark, {"web": 1, "books": 1, None: 0})
    baseline = mix_sources(docs, shares, length=200).collect()
    assert Counter(row.source for row in baseline) == {"web": 100, "books": 100}
    configure({"spark.sql.shuffle.partitions": 37})
    assert_same_rows(mix_sources(docs.repartition(5), shares, length=200), baseline)


def test_max_epochs_caps_oversampling_of_small_source(spark):
    mixture = mix_sources(
        documents(spark, SKEWED_ROWS), fixed_shares(spark, SOURCE_WEIGHTS), max_epochs=2
    )
    assert mixture.where("source IS NULL").count() == 40


def test_oversamples_small_source_to_fill_its_slots(spark):
    shares = fixed_shares(spark, {"web": 1, "books": 1, None: 2, "absent": 1})
    rows = sorted(
        mix_sources(documents(spark, SKEWED_ROWS), shares).collect(),
        key=lambda r: r.position,
    )
    assert max(row.epoch for row in rows) == 29
    assert_matches_target_mixture(rows)


@pytest.mark.parametrize(
    ("length", "expected"),
    [(None, [300, 150, 40]), (700, [500, 160, 40]), (430, [260, 130, 40])],
)
def test_max_epochs_reduces_source_weight_without_position_gaps(
    spark, length, expected
):
    docs = documents(spark, SKEWED_ROWS)
    shares = fixed_shares(spark, SOURCE_WEIGHTS)
    rows = (
        mix_sources(docs, shares, length=length, max_epochs=2)
        .orderBy("position")
        .collect()
    )
    assert_matches_target_mixture(rows)
    assert Counter(row.source for row in rows) == dict(
        zip(SOURCE_WEIGHTS, expected, strict=True)
    )


def test_rejects_length_unreachable_within_max_epochs(spark):
    with pytest.raises(ValueError, match="within 2 epochs"):
        mix_sources(
            documents(spark, SKEWED_ROWS),
            fixed_shares(spark, SOURCE_WEIGHTS),
            length=801,
            max_epochs=2,
        )


def test_temperature_shares_do_not_overweight_tiny_source(spark):
    docs = spark.range(1_000_030).selectExpr("if(id < 30, 'tiny', 'web') AS source")
    shares = column(temperature_shares(docs), "share", by="source")
    assert shares["tiny"] / shares["web"] == pytest.approx(
        (30 / 1_000_000) ** 0.7, rel=0.01
    )


def test_temperature_shares_flatten_source_distribution(spark):
    shares = temperature_shares(
        documents(spark, SKEWED_ROWS[300:]), exponent=0.5, resolution=30
    )
    assert column(shares, "share", by="source") == {"books": 20, None: 10}


def test_assigns_positions_to_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    mixture = mix_sources(
        docs.selectExpr("*", "'old' AS Position"), temperature_shares(docs)
    )
    rows = mixture.orderBy("position").collect()
    assert_matches_target_mixture(rows)
    assert_same_rows([row[: len(docs.columns)] for row in rows], docs)


def test_empty_input_returns_empty_mixture(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, temperature_shares(docs)).isEmpty()


def test_mixes_corpus_without_python_udfs(spark, corpus, corpus_data):
    mixture = source_mixture(spark, corpus_data)
    rows = mixture.orderBy("position").collect()
    assert_matches_target_mixture(rows)
    assert {row.doc_id for row in rows} == set(corpus.doc_id)
    assert not any(
        keyword in get_final_plan(mixture)
        for keyword in ("Python", "Arrow", "RDD", "NestedLoop")
    )
