"""The four stages of the scheduled job, which share state only through their stored layers.

Each stage can run independently in its own session and is safe to rerun. It returns its row counts
as a plain dictionary that a scheduler can log or pass downstream.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderstrata.errors import IncompleteLayerError, QualityError
from orderstrata.operators.gold import gold_summary
from orderstrata.operators.silver import to_silver
from orderstrata.quality.checks import HasCompleted, enforce, stage_checks
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import RAW_ORDER_SCHEMA
from orderstrata.sources.layers import (
    Layers,
    get_completion_time,
    write_origin_marker,
    read_origin_marker,
    read_layer,
    write_gold,
    write_layer,
)
from orderstrata.sources.order_csv import read_order_csv, read_source_header

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "check", "load")

# Default retry policy for a failed stage.
RETRIES = 2
RETRY_DELAY_SECONDS = 300

Counts = dict[str, int]

# Reads the files at a path into the order schema, like the readers in ``sources``.
SourceReader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class StageOptions:
    """Validation, reporting and lineage options for a scheduled run.

    Attributes:
        require_completed: Fail the load stage, leaving Gold unchanged, if no order is completed.
        report_path: Where to write the quality report, whether the run passes or fails.
        origin: An identifier for the source batch, such as its date. Extract records it in
            Bronze, and downstream stages propagate it from their input; see ``read_origin_marker``.
    """

    require_completed: bool = False
    report_path: str | None = None
    origin: str | None = None


def extract(
    spark: SparkSession,
    source: str | DataFrame,
    layers: Layers,
    reader: SourceReader = read_order_csv,
    origin: str | None = None,
) -> Counts:
    """Ingest all raw records from the order CSV files or a DataFrame into Bronze."""
    if isinstance(source, DataFrame):
        orders, columns = source, source.columns
    else:
        orders = reader(spark, source)
        columns = read_source_header(spark, source)
    counts = store_bronze(orders, layers.bronze)
    write_origin_marker(spark, layers.bronze, origin)
    return counts | _log_counts("Read the source", source_columns=len(columns))


def transform(
    spark: SparkSession, layers: Layers, rules: BusinessRules = STANDARD_RULES
) -> Counts:
    """Clean and enrich stored Bronze, and write the result to Silver."""
    counts = store_silver(
        read_layer(spark, layers.bronze, RAW_ORDER_SCHEMA), layers.silver, rules
    )
    write_origin_marker(spark, layers.silver, read_origin_marker(spark, layers.bronze))
    return counts


def check(
    spark: SparkSession,
    layers: Layers,
    rules: BusinessRules = STANDARD_RULES,
    report_path: str | None = None,
) -> Counts:
    """Validate stored Silver, raising ``QualityError`` to block the Gold load if a check fails."""
    checks = stage_checks(rules)
    enforce(read_layer(spark, layers.silver), checks, "Silver", report_path)
    return {"checks_passed": len(checks)}


def load(
    spark: SparkSession, layers: Layers, options: StageOptions = StageOptions()
) -> Counts:
    """Aggregate stored Silver and write the result to Gold, partitioned by country."""
    silver = read_layer(spark, layers.silver)
    if options.require_completed:
        enforce(
            silver, [HasCompleted()], "Silver", options.report_path, extend_report=True
        )
    return store_gold(
        silver, layers.gold, origin=read_origin_marker(spark, layers.silver)
    )


def store_bronze(orders: DataFrame, path: str) -> Counts:
    """Overwrite Bronze with ``orders``."""
    return _log_counts("Stored Bronze", source_rows=write_layer(orders, path))


def store_silver(
    bronze: DataFrame, path: str, rules: BusinessRules = STANDARD_RULES
) -> Counts:
    """Overwrite Silver with the cleaned and enriched ``bronze``."""
    silver = to_silver(bronze, rules, count_first=True)
    return log_cleaning_counts(bronze.count(), write_layer(silver, path))


def store_gold(
    silver: DataFrame, path: str, within: Sequence[str] = (), origin: str | None = None
) -> Counts:
    """Overwrite Gold with the summary of ``silver``, using ``within`` as extra grouping columns."""
    row_count = write_gold(gold_summary(silver, *within), path, origin=origin)
    return _log_counts("Stored Gold", gold_rows=row_count)


def log_cleaning_counts(before: int, after: int) -> Counts:
    """Log and return the input, output and dropped row counts of the cleaning step."""
    return _log_counts(
        "Stored Silver",
        bronze_rows=before,
        silver_rows=after,
        dropped_rows=before - after,
    )


def run_stage(
    name: str,
    spark: SparkSession,
    source: str | DataFrame | None,
    layers: Layers,
    rules: BusinessRules = STANDARD_RULES,
    reader: SourceReader = read_order_csv,
    options: StageOptions = StageOptions(),
) -> Counts:
    """Run one of ``STAGES``. Only extract needs the ``source`` and its ``reader``."""
    match name:
        case "extract" if source is None:
            raise IncompleteLayerError(
                f"There is no source to make {layers.bronze} from."
            )
        case "extract":
            return extract(spark, source, layers, reader, options.origin)
        case "transform":
            return transform(spark, layers, rules)
        case "check":
            return check(spark, layers, rules, options.report_path)
        case "load":
            return load(spark, layers, options)
    raise ValueError(f"Unknown stage {name!r}; choose from {', '.join(STAGES)}.")


def find_first_unfinished_stage(spark: SparkSession, layers: Layers) -> str | None:
    """Return the stage to resume from, or None if the last run finished.

    A layer is unfinished if it is missing, partially written, or older than its upstream layer.
    The check stage writes no layer, so it is rerun whenever Gold is unfinished.
    """
    upstream_completed_at = 0
    output_paths = {
        "extract": layers.bronze,
        "transform": layers.silver,
        "check": layers.gold,
    }
    for stage, path in output_paths.items():
        completed_at = get_completion_time(spark, path)
        if completed_at is None or completed_at <= upstream_completed_at:
            return stage
        upstream_completed_at = completed_at
    return None


def run_stages(
    spark: SparkSession,
    source: str | DataFrame | None,
    layers: Layers,
    rules: BusinessRules = STANDARD_RULES,
    reader: SourceReader = read_order_csv,
    options: StageOptions = StageOptions(),
    *,
    resume: bool = False,
    retries: int = RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    on_success: Callable[[str], None] = lambda stage: None,
) -> Counts:
    """Run the stages in order, stopping if one still fails after any retries.

    Args:
        resume: Resume the last run from its stored layers instead of starting a new one.
        retries: Maximum retries per stage. Failed checks, incomplete input layers and output
            path conflicts are not transient, so they are not retried.
        on_success: Called with the name of each stage that succeeds.
    """
    start_stage = find_first_unfinished_stage(spark, layers) if resume else STAGES[0]
    counts = {}
    for name in STAGES[STAGES.index(start_stage) :] if start_stage else ():
        stage = partial(run_stage, name, spark, source, layers, rules, reader, options)
        counts |= _run_with_retries(name, stage, retries, retry_delay_seconds)
        on_success(name)
    return counts


def _run_with_retries(
    name: str, stage: Callable[[], Counts], retries: int, delay: float
) -> Counts:
    for _ in range(retries):
        try:
            return stage()
        except (QualityError, IncompleteLayerError, FileExistsError):
            raise
        except Exception:
            log.exception("Stage %s failed and runs again in %s seconds.", name, delay)
            time.sleep(delay)
    return stage()


def _log_counts(event: str, **counts: int) -> Counts:
    log.info("%s: %s", event, counts)
    return counts
