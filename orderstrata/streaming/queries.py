"""Queries that run the streaming jobs over all available input in a data folder.

Each runs in a new folder under ``spark.checkpoint.dir`` and returns its stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.sources.tables import stream_table
from orderstrata.sources.workspace import new_work_path
from orderstrata.streaming.layers import StreamingGold, SilverAppender, SilverUpserter
from orderstrata.streaming.monitors import (
    HourlyActivity,
    OverdueOrderMonitor,
    QualityMonitor,
)


def stream_silver_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw orders into an append-only Silver table, deduplicated by order ID.

    Duplicates are detected regardless of how late they arrive, and an invalid row doesn't block a
    later valid one.
    """
    job = SilverAppender(spark, new_work_path(spark, "silver-append"))
    return job.catch_up(stream_table(spark, data_dir, "raw_orders"))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest valid update into Silver.

    Late, duplicate and invalid updates never overwrite a newer one.
    """
    job = SilverUpserter(spark, new_work_path(spark, "silver-upsert"))
    return job.catch_up(stream_table(spark, data_dir, "order_updates"))


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold summary from the change feed.

    A cancelled or corrected order is retracted from the group it previously contributed to.
    """
    job = StreamingGold(spark, new_work_path(spark, "live-gold"))
    return job.catch_up(stream_table(spark, data_dir, "order_updates"))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and value of order updates by hour, country and status."""
    job = HourlyActivity(spark, new_work_path(spark, "hourly-activity"))
    return job.catch_up(stream_table(spark, data_dir, "order_updates"))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined change feed rows by day and verdict.

    A row is quarantined as repeated, null_key, invalid_status or negative_revenue, whichever
    applies first. Bad rows never fail the stream.
    """
    job = QualityMonitor(spark, new_work_path(spark, "quality-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "order_updates"))


def stream_pending_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders not completed or cancelled within 72 hours of first becoming pending.

    Includes both orders that settled late and orders still pending past their deadline.
    """
    job = OverdueOrderMonitor(spark, new_work_path(spark, "overdue"))
    return job.catch_up(stream_table(spark, data_dir, "order_updates"))
