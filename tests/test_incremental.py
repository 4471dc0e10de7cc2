from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderstrata import BusinessRules, gold_summary, read_gold, to_silver
from orderstrata.plans import incremental
from orderstrata.plans.incremental import IncrementalGold, MergedSilver
from orderstrata.plans.queries import silver_compaction
from orderstrata.plans.sql import (
    GOLD_INCREMENTAL_REFRESH,
    SILVER_COMPACTION_TOTALS,
    SILVER_UPSERT,
)
from orderstrata.schemas import ORDER_UPDATE_SCHEMA
from orderstrata.sources.tables import read_table
from orderstrata.sources.versioned import Buckets
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    list_parquet_files,
    create_dataframe,
    order,
    update,
)

INITIAL_ORDERS = [
    order(1, country="Stays"),
    order(2, country="Leaves"),
    order(3, country=""),
    order(4, country=None),
    order(5, country="Changes"),
    order(6, country="Changes", quantity=None),
]


class IncrementalPipelineHarness:
    def __init__(self, spark, folder, rules=BusinessRules()):
        self.spark = spark
        self.gold_path = f"{folder}/gold"
        self.silver = MergedSilver(
            spark, f"{folder}/silver", rules, Buckets(span=40, count=6)
        )
        self.gold = IncrementalGold(self.silver.table, f"{folder}/totals")

    def merge(self, *updates):
        self.silver.merge(create_dataframe(self.spark, updates, ORDER_UPDATE_SCHEMA))

    def refresh(self, *updates):
        self.merge(*updates)
        self.gold.publish(self.gold_path)

    def revenues(self):
        rows = (
            read_gold(self.spark, self.gold_path)
            .select("country", "total_revenue")
            .collect()
        )
        return sorted(map(tuple, rows), key=str)


@pytest.fixture
def shop(spark, tmp_path) -> IncrementalPipelineHarness:
    shop = IncrementalPipelineHarness(spark, tmp_path)
    shop.silver.load_history(create_dataframe(spark, INITIAL_ORDERS))
    shop.gold.publish(shop.gold_path)
    return shop


def test_merging_overlapping_batches_matches_full_rebuild(
    spark, awkward_data, tmp_path
):
    shop = IncrementalPipelineHarness(spark, tmp_path)
    updates = generate_edge_case_tables()["order_updates"]
    shop.silver.load_history(read_table(spark, awkward_data, "raw_orders"))
    shop.refresh(*updates[700:])
    shop.merge(*updates[:300])
    shop.refresh(*updates[200:800])
    assert_matches_sql(
        shop.silver.read().drop("updated_at"), SILVER_UPSERT, awkward_data
    )
    assert_matches_sql(
        read_gold(spark, shop.gold_path), GOLD_INCREMENTAL_REFRESH, awkward_data
    )


def test_sparse_updates_write_only_changed_rows_and_replay_is_noop(spark, tmp_path):
    def count_stored_rows(table: str) -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / table).rglob("*.parquet")
        )

    shop = IncrementalPipelineHarness(spark, tmp_path)
    changed_ids = range(0, 2400, 40)
    shop.silver.load_history(
        create_dataframe(spark, [order(n, product=str(n % 80)) for n in range(2400)])
    )
    shop.gold.publish(shop.gold_path)
    for _ in range(2):
        shop.refresh(
            *(
                update(n, n, hour=1, product=str(n % 80), quantity=2)
                for n in changed_ids
            )
        )
        assert (count_stored_rows("silver"), count_stored_rows("totals")) == (
            2400 + 60,
            80 + 2,
        )

    final_orders = [
        order(n, product=str(n % 80), quantity=1 + (n in changed_ids))
        for n in range(2400)
    ]
    rebuilt = to_silver(create_dataframe(spark, final_orders))
    assert_same_rows(shop.silver.read().select(rebuilt.columns), rebuilt)
    assert_same_rows(read_gold(spark, shop.gold_path), gold_summary(rebuilt))


def test_compaction_keeps_one_row_per_order_and_preserves_totals(spark, data_dir):
    phases = silver_compaction(spark, data_dir).cache()
    assert_matches_sql(phases.drop("stored_rows"), SILVER_COMPACTION_TOTALS, data_dir)
    excess_rows = {
        row.phase: row.stored_rows - row.order_count for row in phases.collect()
    }
    phases.unpersist()
    assert min(excess_rows.values()) == excess_rows["compacted"] == 0


def test_stale_and_replayed_updates_are_ignored_after_compaction(shop):
    shop.merge(update(2, 1, hour=2, quantity=2))
    shop.silver.compact()
    compacted = shop.silver.table.stored_rows().collect()
    shop.refresh(update(2, 1, hour=2, quantity=2), update(1, 1, hour=1, quantity=9))
    assert_same_rows(shop.silver.table.stored_rows(), compacted)
    assert ("VELDORIA", 20) in shop.revenues()


def test_refresh_rewrites_only_changed_partitions_and_deletes_empty_ones(shop):
    unchanged_files = list_parquet_files(f"{shop.gold_path}/country=STAYS")
    changes = [
        update(1, 2, hour=1, country="Arrives"),
        update(2, 3, hour=1, status="Cancelled"),
        update(3, 5, hour=None, status="Pending"),
        update(4, 1, hour=1, status="Refunded"),
    ]
    shop.refresh(*changes)
    assert shop.revenues() == [
        ("ARRIVES", 10),
        ("CHANGES", None),
        ("STAYS", 10),
        (None, 10),
    ]
    assert list_parquet_files(f"{shop.gold_path}/country=STAYS") == unchanged_files
    assert not Path(shop.gold_path, "country=LEAVES").exists()

    files = list_parquet_files(shop.gold_path)
    shop.refresh(*changes)
    assert list_parquet_files(shop.gold_path) == files


def test_gold_can_be_emptied_and_repopulated(shop):
    shop.refresh(*(update(n, n, hour=1, status="Cancelled") for n in range(1, 7)))
    assert shop.revenues() == []
    shop.refresh(update(7, 1, hour=2, country="Back"))
    assert shop.revenues() == [("BACK", 10)]


def test_refresh_recovers_from_failed_publish(shop, monkeypatch):
    def raise_storage_error(*args):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(incremental, "clear_gold_country", raise_storage_error)
        shop.refresh(update(1, 2, hour=1, country="Briefly"))
    shop.refresh(update(2, 2, hour=2, country="Stays"))
    assert shop.revenues() == [("CHANGES", 10), ("STAYS", 20), (None, 10), (None, 10)]


def test_high_precision_discount_is_stored_unrounded(spark, tmp_path):
    shop = IncrementalPipelineHarness(
        spark,
        tmp_path,
        BusinessRules(discount_rate=0.3333, discount_category="Kitchen"),
    )
    shop.silver.load_history(create_dataframe(spark, [order(1)]))
    shop.merge(update(1, 1, hour=1, unit_price="0.01"))
    assert str(column(shop.silver.read(), "discount")[1]) == "0.003333"
