"""Tests that query results stay correct when simulated executor loss removes shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from orderstrata.analytics.queries import customer_order_sequence
from orderstrata.analytics.sql import CUSTOMER_ORDER_SEQUENCE
from orderstrata.plans import sql
from orderstrata.plans.queries import gold_incremental_refresh, rejected_rows_quarantine
from orderstrata.streaming.queries import stream_quality_monitor
from orderstrata.streaming.sql import STREAM_QUALITY_MONITOR
from tests.support import assert_matches_sql


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    """Unregister all map output every 0.5 seconds, stopping below Spark's stage attempt limit."""
    max_attempts = int(spark.conf.get("spark.stage.maxConsecutiveAttempts"))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()
    host = spark_env.blockManager().blockManagerId().host()

    def remove_map_outputs() -> None:
        for _ in range(max_attempts // 2):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnHost(host)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "expected"),
    [
        pytest.param(customer_order_sequence, CUSTOMER_ORDER_SEQUENCE, id="slices"),
        pytest.param(
            rejected_rows_quarantine, sql.REJECTED_ROWS_QUARANTINE, id="salts"
        ),
        pytest.param(
            gold_incremental_refresh, sql.GOLD_INCREMENTAL_REFRESH, id="merge"
        ),
        pytest.param(stream_quality_monitor, STREAM_QUALITY_MONITOR, id="stream"),
    ],
)
def test_lost_shuffle_output_is_recomputed(spark, shop_data, query, expected):
    with losing_shuffle_output(spark):
        assert_matches_sql(query(spark, shop_data), expected, shop_data)
