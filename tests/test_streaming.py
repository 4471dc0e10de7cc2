from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderstrata import Layers, gold_summary, read_gold, read_order_csv, to_silver
from orderstrata.operators.cleaning import clean_rows
from orderstrata.operators.silver import with_revenue
from orderstrata.sources import versioned
from orderstrata.sources.layers import country_partition_value
from orderstrata.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from orderstrata.sources.versioned import MAX_SEGMENTS, Buckets, UpsertTable
from orderstrata.streaming import sql
from orderstrata.streaming.layers import (
    StreamingGold,
    SilverAppender,
    SilverUpserter,
    read_streamed_bronze,
    start_extract,
    stream_layers,
)
from orderstrata.streaming.monitors import (
    HourlyActivity,
    OverdueOrderMonitor,
    QualityMonitor,
)
from orderstrata.streaming.queries import stream_silver_dedupe
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    column,
    create_dataframe,
    order,
    update,
    write_csv,
)

BUCKETS = Buckets(span=50, count=4)


class StreamingJobHarness:
    """Append Parquet files to a source table and restart a streaming job to process them."""

    def __init__(self, spark, folder: Path, job_type, table="order_updates"):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.table = table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def job(self):
        return self.job_type(self.spark, f"{self.folder}/job", buckets=BUCKETS)

    def land(self, rows):
        name = f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[self.table]), self.files / name
        )

    def catch_up(self, **options):
        stream_df = stream_table(self.spark, str(self.folder), self.table, **options)
        return self.job().catch_up(stream_df)

    def deliver(self, *rows):
        self.land(rows)
        return self.catch_up()


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        pytest.param(SilverUpserter, sql.STREAM_SILVER_UPSERT, id="silver"),
        pytest.param(StreamingGold, sql.STREAM_GOLD_SUMMARY, id="gold"),
        pytest.param(HourlyActivity, sql.STREAM_HOURLY_ACTIVITY, id="activity"),
        pytest.param(QualityMonitor, sql.STREAM_QUALITY_MONITOR, id="quality"),
        pytest.param(OverdueOrderMonitor, sql.STREAM_PENDING_OVERDUE, id="overdue"),
    ],
)
def test_micro_batching_and_batch_replay_do_not_change_result(
    spark, awkward_data, tmp_path, monkeypatch, job_type, expected
):
    updates = generate_edge_case_tables()["order_updates"]
    original_process = job_type.process
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    for file_index in range(3):
        harness.land(updates[file_index::3])

    def fail_before_second_commit(job, batch_df, batch_id):
        original_process(job, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped for this test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job_type, "process", fail_before_second_commit)
        harness.catch_up(batch_bytes=1)
    assert_matches_sql(harness.catch_up(batch_bytes=1), expected, awkward_data)


def test_segment_count_per_batch_is_bounded(spark, awkward_data, tmp_path, monkeypatch):
    def count_segments_and_process(
        job, batch_df, batch_id, original_process=SilverUpserter.process
    ):
        files = job.silver.stored_rows().inputFiles()
        segment_counts.append(len({Path(file).parents[1] for file in files}))
        original_process(job, batch_df, batch_id)

    updates = generate_edge_case_tables()["order_updates"]
    segment_counts = []
    monkeypatch.setattr(SilverUpserter, "process", count_segments_and_process)
    monkeypatch.setattr(versioned, "_VERSIONS_PER_SERIES", 7)
    harness = StreamingJobHarness(spark, tmp_path, SilverUpserter)
    for file_indices in (range(20), range(20, 30)):
        for file_index in file_indices:
            harness.land(updates[file_index::30])
        silver_df = harness.catch_up(batch_bytes=1)
    assert (len(segment_counts), max(segment_counts)) == (30, MAX_SEGMENTS)
    assert_matches_sql(silver_df, sql.STREAM_SILVER_UPSERT, awkward_data)


def test_batch_recovers_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def fail_merge(*args):
        raise OSError("stopped for this test")

    valid_update = update(1, 1, hour=0)
    invalid_update = update(2, 2, hour=0, unit_price="-1")
    harness = StreamingJobHarness(spark, tmp_path, QualityMonitor)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "merge", fail_merge)
        harness.deliver(valid_update, valid_update, invalid_update)
    counts_df = harness.deliver(invalid_update)

    assert column(counts_df, "row_count", by="verdict") == {
        "accepted": 1,
        "negative_revenue": 1,
        "repeated": 2,
    }
    assert [row.asDict() for row in harness.job().accepted.read().collect()] == [
        valid_update
    ]
    assert_same_rows(
        harness.job().quarantine.read().select("update_id", "verdict"),
        [(1, "repeated"), (2, "negative_revenue"), (2, "repeated")],
    )


def test_order_is_appended_once_and_not_blocked_by_earlier_invalid_row(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SilverAppender, "raw_orders")
    harness.deliver(order(1, quantity=5), order(2, status="Refunded"))
    silver_df = harness.deliver(
        order(1, quantity=1), order(2, quantity=2), order(2, quantity=2)
    )
    assert column(silver_df, "quantity") == {1: 5, 2: 2}


def test_streaming_deduplication_keeps_one_intact_cleaned_row_per_valid_order(
    spark, data_dir
):
    silver_rows = stream_silver_dedupe(spark, data_dir).collect()
    candidates = with_revenue(
        clean_rows(read_table(spark, data_dir, "raw_orders"))
    ).collect()
    assert sorted(row.order_id for row in silver_rows) == sorted(
        {row.order_id for row in candidates}
    )
    assert set(silver_rows) <= set(candidates)


def test_streaming_gold_retracts_cancelled_order_and_ignores_stale_update(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, StreamingGold)
    gold_df = harness.deliver(
        update(1, 1, hour=1, country=""), update(2, 2, hour=1, country=None)
    )
    assert column(gold_df, "total_revenue", by="country") == {"": 10, None: 10}
    gold_df = harness.deliver(
        update(3, 1, hour=2, status="Cancelled"), update(4, 2, hour=0, quantity=9)
    )
    assert column(gold_df, "total_revenue", by="country") == {None: 10}


def test_order_becomes_overdue_by_event_time_and_late_update_clears_it(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, OverdueOrderMonitor)
    assert harness.deliver(
        update(1, 1, hour=0, status="Pending"), update(2, 77, hour=72)
    ).isEmpty()
    assert column(harness.deliver(update(3, 78, hour=72.01)), "settled_at") == {1: None}
    assert harness.deliver(update(4, 1, hour=72)).isEmpty()
    assert harness.job().read(allowed=timedelta(hours=71)).count() == 1


def test_extract_ingests_only_new_files(spark, tmp_path):
    for order_id, name in enumerate(["monday.csv", "tuesday +1.csv"]):
        write_csv(tmp_path / "source" / name, [order(order_id)])
        start_extract(spark, f"{tmp_path}/source", f"{tmp_path}/job").awaitTermination()
    bronze_df = read_streamed_bronze(spark, f"{tmp_path}/job")
    assert column(bronze_df, "file_name") == {0: "monday.csv", 1: "tuesday +1.csv"}


def test_streaming_gold_matches_batch_gold(spark, tmp_path):
    rows = [
        row
        for row in generate_edge_case_tables()["raw_orders"]
        if "\\n" not in repr(row)
    ]
    source_dir = f"{tmp_path}/source"
    job_dir = f"{tmp_path}/job"
    for file_index in range(2):
        write_csv(tmp_path / "source" / f"{file_index}.csv", rows[file_index::2])
        stream_layers(spark, source_dir, job_dir, buckets=BUCKETS)
    expected_df = gold_summary(to_silver(read_order_csv(spark, source_dir)))
    actual_df = read_gold(spark, Layers.under(job_dir).gold)
    assert_same_rows(
        actual_df, expected_df.withColumn("country", country_partition_value())
    )
    assert read_streamed_bronze(spark, job_dir).count() == len(rows)


def test_running_streams_keep_gold_current(spark, tmp_path):
    (tmp_path / "source").mkdir()
    gold_path = Layers.under(f"{tmp_path}/job").gold
    queries = stream_layers(
        spark, f"{tmp_path}/source", f"{tmp_path}/job", every="1 second"
    )
    try:
        assert read_gold(spark, gold_path).isEmpty()
        for total, row in [
            (30, order(1, quantity=3)),
            (10, order(1, country="Marnesk")),
        ]:
            Path(write_csv(tmp_path / "upload", [row])).rename(
                tmp_path / "source" / f"{total}.csv"
            )
            for query in queries:
                query.processAllAvailable()
            assert (
                read_gold(spark, gold_path).agg(F.sum("total_revenue")).first()[0]
                == total
            )
    finally:
        for query in queries:
            query.stop()


def collect_streamed_orders(spark, folder: Path) -> list:
    rows = []
    writer = stream_table(spark, str(folder), "raw_orders").writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    ).start().awaitTermination()
    return rows


def test_glob_characters_in_file_names_do_not_duplicate_rows(spark, tmp_path):
    (table_dir := tmp_path / "raw_orders.parquet").mkdir()
    for order_id, name in enumerate(["orders", "orders[1]", "orders{2,3}"]):
        arrow_table = create_arrow_table([order(order_id)], TABLE_SCHEMAS["raw_orders"])
        pq.write_table(arrow_table, table_dir / f"{name}.parquet")
    assert sorted(row.order_id for row in collect_streamed_orders(spark, tmp_path)) == [
        0,
        1,
        2,
    ]


def test_streaming_partitioned_table_preserves_partition_column(spark, tmp_path):
    rows = [order(1, country="02"), order(2, country="a/b"), order(3, country=None)]
    orders_df = create_dataframe(spark, rows, TABLE_SCHEMAS["raw_orders"])
    orders_df.write.parquet(f"{tmp_path}/raw_orders.parquet", partitionBy="country")
    assert_same_rows(collect_streamed_orders(spark, tmp_path), orders_df)
