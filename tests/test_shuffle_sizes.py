"""Test that jobs writing Silver avoid shuffling orders unnecessarily."""

import pytest

from orderstrata import read_gold, read_layer, to_silver
from orderstrata.plans import channels, quarantine
from orderstrata.plans.incremental import IncrementalLayers
from orderstrata.schemas import ORDER_UPDATE_SCHEMA
from orderstrata.sources import versioned
from orderstrata.sources.layers import Layers
from tests.support import (
    LARGE_PAYLOAD_BYTES,
    assert_same_rows,
    create_large_payload_orders,
    column,
    create_dataframe,
    order,
    track_shuffle_bytes_per_write,
    update,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def bronze(spark):
    return create_large_payload_orders(spark).union(
        create_dataframe(spark, [order(7, product="Apron")] * 2)
    )


def test_quarantine_shuffles_only_duplicate_orders(
    spark, bronze, tmp_path, monkeypatch
):
    shuffle_bytes = track_shuffle_bytes_per_write(monkeypatch, quarantine)
    counts = quarantine.transform_with_quarantine(
        bronze, f"{tmp_path}/silver", f"{tmp_path}/out"
    )
    assert max(shuffle_bytes) < LARGE_PAYLOAD_BYTES / 10
    assert counts == {"silver_rows": 1000, "rejected_rows": 2}
    assert_same_rows(read_layer(spark, f"{tmp_path}/silver"), to_silver(bronze))


def test_initial_load_and_refresh_shuffle_history_once(
    spark, bronze, tmp_path, monkeypatch
):
    shuffle_bytes = track_shuffle_bytes_per_write(monkeypatch, versioned)
    layers = IncrementalLayers(spark, str(tmp_path))
    layers.load_history(bronze)
    layers.apply(
        create_dataframe(
            spark, [update(1, 7, hour=1, country="Marnesk")], ORDER_UPDATE_SCHEMA
        )
    )
    assert sum(shuffle_bytes) < 1.5 * LARGE_PAYLOAD_BYTES
    gold_df = read_gold(spark, layers.gold_path)
    assert column(gold_df, "order_count", by="country") == {
        "VELDORIA": 999,
        "MARNESK": 1,
    }


def test_channel_consolidation_shuffles_only_duplicate_orders(
    spark, bronze, tmp_path, monkeypatch
):
    shuffle_bytes = track_shuffle_bytes_per_write(monkeypatch, channels)
    layers = Layers.under(str(tmp_path))
    counts = channels.consolidate_channels(
        {"web": bronze, "store": create_dataframe(spark, [order(7)])}, layers
    )
    assert max(shuffle_bytes) < LARGE_PAYLOAD_BYTES / 10
    assert counts["silver_rows"] == 1001
    expected_df = to_silver(read_layer(spark, layers.bronze), within=["channel"])
    assert_same_rows(read_layer(spark, layers.silver), expected_df)
