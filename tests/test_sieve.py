"""The Bloom filter only reduces shuffling. Results must not depend on its false positive rate."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from orderstrata.operators import sieve
from orderstrata.operators.survivors import latest_row_per_key, split_first_per_key
from orderstrata.quality.duplicates import find_conflicting_orders
from orderstrata.schemas import RAW_ORDER_SCHEMA
from orderstrata.sources.versioned import UpsertTable
from tests.support import assert_same_rows, column, create_dataframe, order


@pytest.fixture(autouse=True)
def crowded(monkeypatch) -> None:
    monkeypatch.setattr(sieve, "_BLOCKS", 2)


def test_bloom_filter_split_has_no_false_negatives_and_preserves_all_rows(spark):
    keys = [None, *range(0, 600, 3)]
    orders_df = create_dataframe(spark, [order(n) for n in [None, *range(600)]])
    keys_df = create_dataframe(spark, map(order, keys)).select(
        col("order_id").cast("int")
    )
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        orders_df, keys_df, ["order_id"]
    )
    assert (
        set(keys)
        < set(column(candidates_df, "status"))
        < set(column(orders_df, "status"))
    )
    assert_same_rows(candidates_df.union(unmatched_df), orders_df)


def test_upsert_table_preserves_false_positive_rows(spark, tmp_path):
    table = UpsertTable(spark, f"{tmp_path}/table", RAW_ORDER_SCHEMA)
    for step in (1, 3):
        batch_df = create_dataframe(
            spark, [order(n, quantity=step) for n in range(0, 600, step)]
        )
        table.merge(batch_df, partial(latest_row_per_key, recency=["quantity"]))
    assert table.stored_rows().count() == 800
    table.compact()
    assert column(table.stored_rows(), "quantity") == {
        n: 1 if n % 3 else 3 for n in range(600)
    }


def test_false_positives_are_not_treated_as_duplicates(spark):
    originals_df = create_dataframe(spark, [order(n) for n in range(600)])
    duplicates_df = create_dataframe(
        spark, [order(n, quantity=2) for n in range(0, 600, 3)]
    )
    orders_df = originals_df.union(duplicates_df)
    deduplicated_df, dropped_df = split_first_per_key(
        orders_df, ["order_id"], ["quantity"]
    )
    assert_same_rows(deduplicated_df, originals_df)
    assert_same_rows(dropped_df, duplicates_df)
    assert_same_rows(
        find_conflicting_orders(orders_df).select("order_id"),
        duplicates_df.select("order_id"),
    )
