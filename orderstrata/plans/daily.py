"""Daily job that archives and processes successive full exports."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.types import DateType, LongType, StringType

from orderstrata.changes.exports import build_daily_silver
from orderstrata.errors import QualityError
from orderstrata.functions.text import first_matching_label
from orderstrata.plans.layered import validate_and_publish, compute_silver_counts
from orderstrata.plans.stages import (
    RETRY_DELAY_SECONDS,
    STAGES,
    Counts,
    StageOptions,
    run_stages,
)
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import (
    CHECK_REPORT_SCHEMA,
    DAILY_EXPORT_SCHEMA,
    DAILY_GOLD_SCHEMA,
    ORDER_COLUMNS,
    record,
)
from orderstrata.sources.layers import (
    Layers,
    get_completion_time,
    read_origin_marker,
    read_gold,
    read_layer,
    write_layer,
)
from orderstrata.sources.tables import create_literal_df

log = logging.getLogger(__name__)

CHECK_LOG_SCHEMA = record(record(export_date=DateType()), CHECK_REPORT_SCHEMA)
STAGE_HISTORY_SCHEMA = record(
    export_date=DateType(),
    stage=StringType(),
    state=StringType(),
    stored_rows=LongType(),
    stored_export=DateType(),
)


@dataclass(frozen=True)
class DailyRunReport:
    """Result of a daily run: row counts on success, or the exception on failure."""

    export_date: date
    counts: Counts | None = None
    failure: Exception | None = None


def archive_exports(exports: DataFrame, path: str) -> int:
    """Write raw exports partitioned by date, overwriting only the dates present in ``exports``."""
    return write_layer(exports, path, "export_date", keep_other_partitions=True)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive. A date partition is visible only once it is fully written."""
    return (
        spark.read.schema(DAILY_EXPORT_SCHEMA)
        .parquet(path)
        .select(*DAILY_EXPORT_SCHEMA.fieldNames())
    )


def count_rows_per_export(exports: DataFrame) -> dict[date, int]:
    """Return the row count for each export date, in date order."""
    return dict(sorted(exports.groupBy("export_date").count().collect()))


def filter_export_by_date(exports: DataFrame, export_date: date) -> DataFrame:
    """Return the rows for a single export date."""
    return exports.filter(col("export_date") == export_date)


def run_daily(
    exports: DataFrame,
    layers: Layers,
    rules: BusinessRules = STANDARD_RULES,
    log_path: str | None = None,
) -> list[DailyRunReport]:
    """Archive ``exports`` in Bronze, then clean, validate and publish each one, oldest first.

    A run that fails for any reason leaves Silver and Gold unchanged and doesn't block later dates.
    Both layers include ``export_date`` so that dashboards can show data freshness.

    Args:
        log_path: Path for quality check reports. Each run overwrites only its own date partition.
    """
    archive_exports(exports, layers.bronze)
    silver = build_daily_silver(
        read_archive(exports.sparkSession, layers.bronze), rules
    )
    reports = []
    for export_date, row_count in count_rows_per_export(exports).items():
        # The date filter is pushed down through cleaning, so only that date's partition is read.
        orders = filter_export_by_date(silver, export_date)
        report_path = log_path and f"{log_path}/export_date={export_date}"
        try:
            counts = validate_and_publish(
                orders, row_count, layers, rules, ["export_date"], report_path
            )
            reports.append(DailyRunReport(export_date, counts=counts))
        except Exception as error:
            _log_failure(export_date, error)
            reports.append(DailyRunReport(export_date, failure=error))
    return reports


def read_check_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the checks logged by ``run_daily``, up to and including each run's first blocking failure."""
    first_blocking_check = F.min(when(col("stops_run"), col("check_no")))
    return (
        spark.read.schema(CHECK_LOG_SCHEMA)
        .parquet(log_path)
        .withColumn(
            "stop", first_blocking_check.over(Window.partitionBy("export_date"))
        )
        .filter(isnull("stop") | (col("check_no") <= col("stop")))
        .select(*CHECK_LOG_SCHEMA.fieldNames())
    )


def run_scheduled(
    exports: DataFrame,
    layers: Layers,
    rules: BusinessRules = STANDARD_RULES,
    require_completed: bool = True,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the four stages on each export, oldest first, and return the run history.

    Each row gives a stage's state for one date (``succeeded``, ``failed`` or ``skipped``), plus its
    layer's row count and source export date after that run. Both are null if the layer is missing.
    """
    spark, history = exports.sparkSession, []
    paths = (layers.bronze, layers.silver, layers.silver, layers.gold)
    for export_date in count_rows_per_export(exports):
        succeeded = []
        try:
            run_stages(
                spark,
                filter_export_by_date(exports, export_date).select(*ORDER_COLUMNS),
                layers,
                rules,
                options=StageOptions(require_completed, origin=export_date.isoformat()),
                retry_delay_seconds=retry_delay_seconds,
                on_success=succeeded.append,
            )
        except Exception as error:
            _log_failure(export_date, error)
        stage_states = (
            ["succeeded"] * len(succeeded) + ["failed"] + ["skipped"] * len(STAGES)
        )
        layer_states = {path: _read_layer_state(spark, path) for path in set(paths)}
        for stage, state, path in zip(STAGES, stage_states, paths, strict=False):
            history.append((export_date, stage, state, *layer_states[path]))
    return create_literal_df(spark, history, STAGE_HISTORY_SCHEMA)


def read_last_good_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    """Read the Gold layer last published by ``run_daily``, including its source ``export_date``."""
    return read_gold(spark, layers.gold, schema=DAILY_GOLD_SCHEMA)


def predict_outcomes(
    exports: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Predict the outcome of ``run_daily`` for every export date in a single query.

    Cleaning guarantees that the null, uniqueness and status checks pass, so a run can fail
    validation for only three reasons: too few rows, negative revenue, or no completed orders.
    """
    source_counts = exports.groupBy("export_date").agg(count("*").alias("source_rows"))
    silver_counts = compute_silver_counts(
        build_daily_silver(exports, rules), "export_date"
    )
    outcome = first_matching_label(
        {
            "min_rows": col("silver_rows") < rules.min_silver_rows,
            "non_negative": col("negative_rows") > 0,
            "no_completed": col("completed_rows") == 0,
            "published": lit(True),
        }
    )
    return (
        source_counts.join(silver_counts, "export_date", "left")
        .fillna(0)
        .select(
            *source_counts.columns,
            "silver_rows",
            "negative_rows",
            "completed_rows",
            outcome.alias("outcome"),
            when(outcome == "published", col("gold_rows")).alias("gold_rows"),
        )
    )


def _read_layer_state(spark: SparkSession, path: str) -> tuple[int | None, str | None]:
    if get_completion_time(spark, path) is None:
        return None, None
    # Every layer has a country column, and one column is enough to count rows.
    return read_layer(
        spark, path, record(country=StringType())
    ).count(), read_origin_marker(spark, path)


def _log_failure(export_date: date, error: Exception) -> None:
    is_unexpected = not isinstance(error, QualityError)
    log.warning(
        "The export of %s is not published. %s",
        export_date,
        error,
        exc_info=is_unexpected,
    )
