"""End-to-end pipeline that runs data quality checks before publishing Silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from orderstrata.operators.gold import GOLD_KEYS, is_completed
from orderstrata.operators.silver import to_silver
from orderstrata.plans import stages
from orderstrata.plans.stages import Counts, SourceReader
from orderstrata.quality.checks import HasCompleted, NonNegative, enforce, silver_checks
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import RAW_ORDER_SCHEMA
from orderstrata.sources.layers import Layers, read_layer, replacing, write_layer
from orderstrata.sources.order_csv import read_order_csv


def run_layers(
    spark: SparkSession,
    source: str,
    layers: Layers,
    rules: BusinessRules = STANDARD_RULES,
    reader: SourceReader = read_order_csv,
    report_path: str | None = None,
) -> Counts:
    """Load the order CSV files at ``source`` into Bronze, then build validated Silver and Gold.

    Args:
        report_path: Path for the quality check report, written whether the run passes or fails.

    Returns:
        Counts of the rows read, kept, dropped and aggregated.

    Raises:
        QualityError: On the first failed check. The offending data remains in Bronze.
    """
    counts = stages.extract(spark, source, layers, reader)
    silver = to_silver(
        read_layer(spark, layers.bronze, RAW_ORDER_SCHEMA), rules, count_first=True
    )
    return counts | validate_and_publish(
        silver, counts["source_rows"], layers, rules, report_path=report_path
    )


def validate_and_publish(
    silver: DataFrame,
    bronze_rows: int,
    layers: Layers,
    rules: BusinessRules = STANDARD_RULES,
    within: Sequence[str] = (),
    report_path: str | None = None,
) -> Counts:
    """Overwrite Silver and Gold if ``silver`` passes all checks and has a completed order.

    Uses write-audit-publish: Silver is written once to a staging path and validated there, so the
    published rows are exactly those validated. A failed check or write leaves both layers unchanged.

    Args:
        bronze_rows: Number of raw rows that ``silver`` was derived from.
        within: Additional ``silver`` columns to group Gold by, such as the export date.
    """
    spark = silver.sparkSession
    with replacing(spark, layers.silver) as staged_path:
        silver_rows = write_layer(silver, staged_path)
        staged = read_layer(spark, staged_path, silver.schema)
        enforce(staged, [*silver_checks(rules), HasCompleted()], "Silver", report_path)
        gold_counts = stages.store_gold(staged, layers.gold, within)
    return stages.log_cleaning_counts(bronze_rows, silver_rows) | gold_counts


def rebuild_unchecked(
    orders: DataFrame, layers: Layers, rules: BusinessRules = STANDARD_RULES
) -> Counts:
    """Rebuild all three layers from raw ``orders`` without running quality checks."""
    spark = orders.sparkSession
    return (
        stages.store_bronze(orders, layers.bronze)
        | stages.transform(spark, layers, rules)
        | stages.load(spark, layers)
    )


def compute_silver_counts(silver: DataFrame, *within: str) -> DataFrame:
    """Count Silver rows, negative-revenue orders, completed orders and Gold groups in one pass."""
    gold_group = when(is_completed(), struct(*GOLD_KEYS)).alias("gold_group")
    group_counts = silver.groupBy(*within, gold_group).agg(
        count("*").alias("silver_rows"),
        NonNegative("net_revenue").observed().alias("negative_rows"),
        count_if(is_completed()).alias("completed_rows"),
    )
    return group_counts.groupBy(*within).agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("silver_rows", "negative_rows", "completed_rows")
        ),
        count("gold_group").alias("gold_rows"),
    )


def dry_run_counts(
    bronze: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return the row counts that a run on ``bronze`` would report, without writing any data."""
    source_rows = col("source_rows")
    return (
        compute_silver_counts(to_silver(bronze, rules))
        .withColumn("source_rows", bronze.agg(count("*")).scalar())
        .select(
            source_rows,
            lit(len(bronze.columns)).alias("source_columns"),
            "silver_rows",
            (source_rows - col("silver_rows")).alias("dropped_rows"),
            "completed_rows",
            "gold_rows",
        )
    )
