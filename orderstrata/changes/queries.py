"""Reports on the daily exports and the change feed in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderstrata.changes import exports, feed
from orderstrata.history import read_raw_history
from orderstrata.schemas import TEXT_COLUMNS
from orderstrata.sources.layers import read_layer
from orderstrata.sources.tables import read_table
from orderstrata.sources.workspace import new_work_path

# Exclusive end of the change feed's first month.
MONTH_END = datetime(2025, 2, 1)


def export_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed and changed between consecutive exports.

    This derives a change feed from full exports. Orders are compared after cleaning, so
    differences that cleaning normalises do not count as changes.
    """
    return exports.detect_order_changes(read_table(spark, data_dir, "daily_exports"))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which Gold measures each daily overwrite would change, and by how much.

    Use this to explain why a dashboard's values differ from the previous day's.
    """
    return exports.compute_restatements(read_table(spark, data_dir, "daily_exports"))


def export_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in row count and string value distributions between consecutive exports.

    This reveals a renamed category, a missing country or a duplicate file delivery, even if all
    quality checks pass.
    """
    return exports.compute_value_drift(
        read_table(spark, data_dir, "daily_exports"), TEXT_COLUMNS
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's statuses and validity periods to a Parquet table and return it."""
    path = new_work_path(spark, "status-history")
    feed.write_status_history(read_table(spark, data_dir, "order_updates"), path)
    return read_layer(spark, path)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how quickly orders are completed, cancelled and reopened."""
    return feed.status_transitions(read_table(spark, data_dir, "order_updates"))


def silver_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = MONTH_END
) -> DataFrame:
    """Return a point-in-time snapshot of Silver for reproducing past reports."""
    updates = read_table(spark, data_dir, "order_updates")
    return feed.build_silver_as_of(moment, read_raw_history(spark, data_dir), updates)


def pending_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day backlog of pending orders and revenue, which Gold excludes.

    Each order uses its latest update as of that day, so it can leave and re-enter the backlog.
    """
    return feed.pending_backlog(read_table(spark, data_dir, "order_updates"))


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, duplicate and out-of-order change feed updates per day.

    An update is late if delayed by more than an hour, and out of order if a newer update for the
    same order was sent before it. These metrics indicate how long an incremental run should wait.
    """
    return feed.lateness_by_day(read_table(spark, data_dir, "order_updates"))
