"""Batch jobs that run on the tables in a data directory.

Each job writes its layers to a new directory under ``spark.checkpoint.dir`` and returns the output.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderstrata.changes.exports import summarise_order_occurrences
from orderstrata.errors import QualityError
from orderstrata.history import read_raw_history, build_silver_history
from orderstrata.operators.gold import gold_summary
from orderstrata.plans import channels, daily, layered, quarantine, reprocess, stages
from orderstrata.plans.incremental import IncrementalLayers, MergedSilver
from orderstrata.quality.audit import reconcile
from orderstrata.schemas import DAILY_GOLD_SCHEMA, GOLD_SCHEMA, ORDER_COLUMNS
from orderstrata.sources.landing import parse_landed_orders
from orderstrata.sources.layers import Layers, read_gold, read_layer, write_gold
from orderstrata.sources.order_csv import parse_order_lines
from orderstrata.sources.tables import create_empty_df, read_table
from orderstrata.sources.workspace import new_work_path

log = logging.getLogger(__name__)

DASHBOARD_COUNTRIES = ("VELDORIA", "MARNESK/SOUTH", "02")
COMPACTION_DAY = date(2025, 2, 1)


def transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transform stage's Silver output, using the order history as Bronze."""
    return read_layer(spark, _prepare_silver_layer(spark, data_dir).silver)


def quality_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check stage on stored Silver and return its report, even if a check fails.

    The report has one row per check with its observed value. Gold may be loaded only if all pass.
    """
    report_path = new_work_path(spark, "check-report")
    try:
        stages.check(
            spark, _prepare_silver_layer(spark, data_dir), report_path=report_path
        )
    except QualityError as error:
        log.error("Gold must not be loaded. %s", error)
    return read_layer(spark, report_path).drop("stops_run")


def load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load stage on stored Silver and return the resulting Gold."""
    layers = _prepare_silver_layer(spark, data_dir)
    stages.load(spark, layers)
    return read_gold(spark, layers.gold)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze row counts and the stored Silver and Gold totals by country.

    Each Bronze row has a null key, has an invalid status, is a duplicate or reaches Silver, so
    those four counts sum to the Bronze count. A mismatch between the Silver and Gold totals
    indicates a stale or corrupt layer.
    """
    layers = _prepare_silver_layer(spark, data_dir)
    stages.load(spark, layers)
    silver = read_layer(spark, layers.silver)
    gold = read_gold(spark, layers.gold)
    return reconcile(read_raw_history(spark, data_dir), silver, gold)


def gold_country_read(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = DASHBOARD_COUNTRIES
) -> DataFrame:
    """Write all of Gold, then read back only the partitions for ``countries``."""
    path = new_work_path(spark, "gold")
    write_gold(gold_summary(build_silver_history(spark, data_dir)), path)
    return read_gold(spark, path, countries)


def layer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts from source to Gold for a dry run on the order history."""
    return layered.dry_run_counts(read_raw_history(spark, data_dir))


def reprocess_with_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from the order history for each rule set in ``business_rules``.

    This shows the effect of different valid statuses or discounts without modifying Bronze.
    """
    path = new_work_path(spark, "gold-by-rule-set")
    rule_sets = read_table(spark, data_dir, "business_rules")
    reprocess.store_gold_by_rule_set(read_raw_history(spark, data_dir), rule_sets, path)
    return reprocess.read_gold_by_rule_set(spark, path)


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the order history's rejected rows, each with its rejection reason.

    The rows are left unchanged so that the source can fix and resend them. Silver is written
    alongside the quarantine, and together they account for every input row.
    """
    work_dir = new_work_path(spark, "rejected-rows")
    bronze = read_raw_history(spark, data_dir)
    quarantine.transform_with_quarantine(
        bronze, f"{work_dir}/silver", f"{work_dir}/quarantine"
    )
    return read_layer(spark, f"{work_dir}/quarantine")


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed CSV lines, with file name, line number and reason.

    A line is malformed if it repeats the header, doesn't have exactly nine fields, or contains an
    unparseable number. All other lines are written as typed records.
    """
    work_dir = new_work_path(spark, "malformed-lines")
    lines = read_table(spark, data_dir, "order_csv_lines")
    quarantine.parse_with_quarantine(
        lines, f"{work_dir}/records", f"{work_dir}/quarantine"
    )
    return read_layer(spark, f"{work_dir}/quarantine")


def admitted_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze from landed files, excluding any that are empty, resent or missing a column."""
    work_dir = new_work_path(spark, "admitted-files")
    files = read_table(spark, data_dir, "order_files")
    quarantine.extract_with_quarantine(
        files, f"{work_dir}/bronze", f"{work_dir}/quarantine"
    )
    return read_layer(spark, f"{work_dir}/bronze")


def rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after processing the earliest export once and the latest export twice.

    Every run fully overwrites the same layers, so the result depends only on the latest export.
    """
    exports = read_table(spark, data_dir, "daily_exports")
    export_dates = list(daily.count_rows_per_export(exports))
    if not export_dates:
        return create_empty_df(spark, GOLD_SCHEMA)
    layers = Layers.under(new_work_path(spark, "rerun"))
    for day in (export_dates[0], export_dates[-1], export_dates[-1]):
        layered.rebuild_unchecked(
            daily.filter_export_by_date(exports, day).select(*ORDER_COLUMNS), layers
        )
    return read_gold(spark, layers.gold)


def daily_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's row counts per layer and whether it would publish, or why not.

    Nothing is written, so this can be used as a dry run before a backfill.
    """
    return daily.predict_outcomes(read_table(spark, data_dir, "daily_exports"))


def daily_run_last_good_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process and validate each export in order, and return the last good Gold with its date.

    A failed day is logged and skipped, so dashboards keep the previous data. If no day passes, the
    result is empty.
    """
    layers = Layers.under(new_work_path(spark, "daily"))
    reports = daily.run_daily(read_table(spark, data_dir, "daily_exports"), layers)
    if all(report.failure for report in reports):
        return create_empty_df(spark, DAILY_GOLD_SCHEMA)
    return daily.read_last_good_gold(spark, layers)


def run_check_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each export and return the quality check results that the runs logged.

    The log records why Gold was published or blocked. Each day's entries end with the first failed
    check, or with the completed order count if all checks passed.
    """
    work_dir = new_work_path(spark, "daily")
    exports = read_table(spark, data_dir, "daily_exports")
    log_path = f"{work_dir}/check-log"
    reports = daily.run_daily(exports, Layers.under(work_dir), log_path=log_path)
    check_log = (
        daily.read_check_log(spark, log_path)
        if reports
        else create_empty_df(spark, daily.CHECK_LOG_SCHEMA)
    )
    return check_log.drop("stops_run")


def scheduled_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled stage's final state per export, and which export its layer then held.

    The load stage fails on a day with no completed orders. After a failed day the layers hold data
    from different exports, which this history shows.
    """
    layers = Layers.under(new_work_path(spark, "scheduled"))
    exports = read_table(spark, data_dir, "daily_exports")
    return daily.run_scheduled(
        exports, layers, require_completed=True, retry_delay_seconds=0
    )


def bronze_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all exports, and summarise when each order appeared and in how many versions.

    The latest export is archived twice to simulate a rerun, which must not duplicate its rows.
    """
    path = new_work_path(spark, "archive")
    exports = read_table(spark, data_dir, "daily_exports")
    daily.archive_exports(exports, path)
    for latest_date in list(daily.count_rows_per_export(exports))[-1:]:
        daily.archive_exports(daily.filter_export_by_date(exports, latest_date), path)
    return summarise_order_occurrences(daily.read_archive(spark, path))


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver from the order history, upsert the change feed, and return the result.

    Each order's latest valid update replaces its entire row. ``merge_action`` indicates whether
    the order was inserted, updated or left untouched.
    """
    silver = MergedSilver(spark, new_work_path(spark, "merged-silver"))
    silver.load_history(read_raw_history(spark, data_dir))
    silver.merge(read_table(spark, data_dir, "order_updates"))
    return silver.read().drop("updated_at")


def silver_compaction(
    spark: SparkSession, data_dir: str, day: date = COMPACTION_DAY
) -> DataFrame:
    """Return Silver's statistics before compaction, after it, and after one more merge.

    Updates sent before ``day`` are merged in batches with cutoffs ten days apart. Compaction leaves
    one stored row per order and changes no other metric.
    """
    updates = read_table(spark, data_dir, "order_updates")
    sent_at = col("sent_at")
    silver = MergedSilver(spark, new_work_path(spark, "merged-silver"))
    silver.load_history(read_raw_history(spark, data_dir))
    cutoffs = [day - timedelta(days) for days in (20, 10, 0)]
    silver.merge(updates.filter(sent_at < cutoffs[0]))
    for start, end in pairwise(cutoffs):
        silver.merge(updates.filter((sent_at >= start) & (sent_at < end)))

    phase_stats = {"merged": silver.describe()}
    silver.compact()
    phase_stats["compacted"] = silver.describe()
    silver.merge(updates.filter(sent_at >= day))
    phase_stats["resumed"] = silver.describe()
    labelled = (
        df.select(lit(phase).alias("phase"), "*") for phase, df in phase_stats.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the order history, then refresh the country partitions the feed changes.

    The result matches a full rebuild: a changed order is removed from its old group, and any group
    or country left empty is dropped.
    """
    layers = IncrementalLayers(spark, new_work_path(spark, "refresh"))
    layers.load_history(read_raw_history(spark, data_dir))
    layers.apply(read_table(spark, data_dir, "order_updates"))
    return read_gold(spark, layers.gold_path)


def all_channels_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate web shop, CSV channel and store orders into one Gold with a channel column."""
    layers = Layers.under(new_work_path(spark, "channels"))
    orders_by_channel = {
        "web_shop": read_raw_history(spark, data_dir),
        "csv_channel": parse_order_lines(
            read_table(spark, data_dir, "order_csv_lines")
        ),
        "stores": parse_landed_orders(read_table(spark, data_dir, "order_files")),
    }
    channels.consolidate_channels(orders_by_channel, layers)
    return channels.read_consolidated_gold(spark, layers)


def _prepare_silver_layer(spark: SparkSession, data_dir: str) -> Layers:
    layers = Layers.under(new_work_path(spark, "layers"))
    stages.store_silver(read_raw_history(spark, data_dir), layers.silver)
    return layers
