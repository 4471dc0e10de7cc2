"""CLI command handlers. Each takes parsed options and returns a result summary."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from orderstrata.catalog import discover_queries
from orderstrata.errors import QualityError
from orderstrata.plans.daily import DailyRunReport, run_daily
from orderstrata.plans.incremental import IncrementalLayers
from orderstrata.plans.layered import run_layers
from orderstrata.plans.quarantine import transform_with_quarantine
from orderstrata.plans.reprocess import store_gold_by_rule_set
from orderstrata.plans.stages import StageOptions, run_stage, run_stages
from orderstrata.rules import BusinessRules
from orderstrata.schemas import RAW_ORDER_SCHEMA
from orderstrata.sources.landing import read_landed_orders
from orderstrata.sources.layers import Layers, read_layer, write_layer
from orderstrata.sources.order_csv import read_order_csv, read_order_csv_by_header
from orderstrata.sources.tables import read_table, stream_table
from orderstrata.sources.versioned import Buckets
from orderstrata.streaming.layers import (
    StreamingGold,
    SilverAppender,
    SilverUpserter,
    stream_layers,
)
from orderstrata.streaming.monitors import (
    HourlyActivity,
    OverdueOrderMonitor,
    QualityMonitor,
)

READERS = {
    "position": read_order_csv,
    "header": read_order_csv_by_header,
    "landing": read_landed_orders,
}

# Maps each streaming job name to its class and source table.
STREAM_JOBS = {
    "silver-append": (SilverAppender, "raw_orders"),
    "silver-upsert": (SilverUpserter, "order_updates"),
    "gold": (StreamingGold, "order_updates"),
    "hourly-activity": (HourlyActivity, "order_updates"),
    "quality": (QualityMonitor, "order_updates"),
    "overdue": (OverdueOrderMonitor, "order_updates"),
}


def run(spark: SparkSession, options: Namespace) -> dict:
    """Run the pipeline from CSV to Gold, validating Silver before it is published."""
    layers = _build_layers(options)
    reader = READERS[options.layout]
    return run_layers(
        spark, options.source, layers, _build_rules(options), reader, options.report
    )


def staged(spark: SparkSession, options: Namespace) -> dict:
    """Run the four stages in order, with retries."""
    return run_stages(
        spark,
        options.source,
        _build_layers(options),
        _build_rules(options),
        READERS[options.layout],
        _build_stage_options(options),
        resume=options.resume,
        retries=options.retries,
        retry_delay_seconds=options.retry_delay,
    )


def stage(spark: SparkSession, options: Namespace) -> dict:
    """Run a single stage against the stored layers."""
    return run_stage(
        options.name,
        spark,
        options.source,
        _build_layers(options),
        _build_rules(options),
        READERS[options.layout],
        _build_stage_options(options),
    )


def quarantine(spark: SparkSession, options: Namespace) -> dict:
    """Run the transform stage and quarantine each rejected row with its rejection reason."""
    layers = _build_layers(options)
    bronze_df = read_layer(spark, layers.bronze, RAW_ORDER_SCHEMA)
    return transform_with_quarantine(
        bronze_df, layers.silver, options.out, _build_rules(options)
    )


def reprocess(spark: SparkSession, options: Namespace) -> dict:
    """Rebuild Gold from stored Bronze for each rule set in the business_rules table."""
    bronze_df = read_layer(spark, _build_layers(options).bronze, RAW_ORDER_SCHEMA)
    rule_sets_df = read_table(spark, options.data, "business_rules")
    return {"gold_rows": store_gold_by_rule_set(bronze_df, rule_sets_df, options.out)}


def daily(spark: SparkSession, options: Namespace) -> dict:
    """Archive the daily exports and publish those that pass validation, oldest first.

    The command fails only if the latest export fails, since that leaves dashboards stale.
    """
    exports_df = _filter_since(
        options, read_table(spark, options.data, "daily_exports"), "export_date"
    )
    reports = run_daily(
        exports_df, _build_layers(options), _build_rules(options), options.report
    )
    if reports and reports[-1].failure:
        raise reports[-1].failure
    return {str(report.export_date): _format_day_result(report) for report in reports}


def merge(spark: SparkSession, options: Namespace) -> dict:
    """Merge the change feed into Silver and refresh Gold. The first run loads the history."""
    layers = IncrementalLayers(
        spark, options.layers, _build_rules(options), _build_buckets(options)
    )
    if not layers.has_history():
        layers.load_history(read_table(spark, options.data, "raw_orders"))
    layers.apply(
        _filter_since(
            options, read_table(spark, options.data, "order_updates"), "sent_at"
        )
    )
    return {"silver_version": layers.silver.table.latest_version()}


def compact(spark: SparkSession, options: Namespace) -> dict:
    """Compact the incremental Silver table, removing superseded rows and merging small files."""
    silver = IncrementalLayers(
        spark, options.layers, _build_rules(options), _build_buckets(options)
    ).silver
    rows_before = silver.table.stored_rows().count()
    silver.compact()
    return {
        "rows_before": rows_before,
        "rows_after": silver.table.stored_rows().count(),
    }


def stream(spark: SparkSession, options: Namespace) -> dict:
    """Stream incoming CSV files through Bronze, Silver and Gold."""
    streaming_queries = stream_layers(
        spark,
        options.source,
        options.layers,
        _build_rules(options),
        _build_buckets(options),
        options.every,
    )
    if any(streaming_query.isActive for streaming_query in streaming_queries):
        spark.streams.awaitAnyTermination()
    return {}


def follow(spark: SparkSession, options: Namespace) -> dict:
    """Update a table or live report from a streaming source, resuming from its checkpoint."""
    job_class, source_table = STREAM_JOBS[options.name]
    job = job_class(
        spark, options.folder, _build_rules(options), _build_buckets(options)
    )
    job.start(
        stream_table(spark, options.data, source_table), options.every
    ).awaitTermination()
    return {} if options.out is None else {"rows": write_layer(job.read(), options.out)}


def query(spark: SparkSession, options: Namespace) -> dict:
    """Run a named query and write its result."""
    return {
        "rows": write_layer(
            discover_queries()[options.name](spark, options.data), options.out
        )
    }


def _format_day_result(report: DailyRunReport) -> dict:
    if isinstance(report.failure, QualityError):
        return {"failed": report.failure.facts()}
    return report.counts or {"failed": {"error": str(report.failure)}}


def _build_stage_options(options: Namespace) -> StageOptions:
    return StageOptions(options.require_completed, options.report, options.origin)


def _filter_since(options: Namespace, df: DataFrame, date_column: str) -> DataFrame:
    return df if options.since is None else df.filter(df[date_column] >= options.since)


def _build_layers(options: Namespace) -> Layers:
    return Layers.under(options.layers)


def _build_rules(options: Namespace) -> BusinessRules:
    return BusinessRules(
        options.statuses,
        options.discount_rate,
        options.discount_category,
        options.min_rows,
    )


def _build_buckets(options: Namespace) -> Buckets:
    return Buckets(span=options.bucket_span, count=options.bucket_count)
