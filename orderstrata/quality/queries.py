"""Data quality checks and reports for the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderstrata.changes.exports import build_daily_silver, get_export_dates
from orderstrata.history import read_raw_history, build_silver_history
from orderstrata.operators.gold import gold_summary
from orderstrata.operators.silver import to_silver, with_revenue
from orderstrata.quality import (
    audit,
    completeness,
    csv_files,
    duplicates,
    prices,
    profiling,
    repairs,
    revenue,
    spelling,
)
from orderstrata.quality.checks import (
    CRITICAL_COLUMNS,
    AllowedValues,
    MinRows,
    NotNull,
    Unique,
    quality_report,
    silver_checks,
)
from orderstrata.quality.declared import evaluate_declared_rules
from orderstrata.rules import STANDARD_RULES
from orderstrata.schemas import ORDER_COLUMNS, TEXT_COLUMNS
from orderstrata.sources.tables import read_table

KEY_COLUMNS = ("order_id", "customer_id", "product", "country")


def check_min_rows(
    spark: SparkSession, data_dir: str, min_rows: int = STANDARD_RULES.min_silver_rows
) -> DataFrame:
    """Check that each export has at least ``min_rows`` rows before cleaning.

    A near-empty export would otherwise overwrite a complete Gold table.
    """
    check = MinRows(min_rows)
    return (
        read_table(spark, data_dir, "daily_exports")
        .groupBy("export_date")
        .agg(
            check.observed().alias("row_count"),
            lit(min_rows).cast("long").alias("min_rows"),
            check.passes(check.observed()).alias("passed"),
        )
    )


def check_not_null(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Count nulls in each critical column of the order history and flag the first that fails."""
    return (
        quality_report(
            read_raw_history(spark, data_dir), [NotNull(column) for column in columns]
        )
        .withColumnsRenamed({"check_no": "column_no", "observed": "null_count"})
        .drop("check_name")
    )


def check_unique_key(
    spark: SparkSession, data_dir: str, key: str = "order_id"
) -> DataFrame:
    """Check that ``key`` is unique in the order history and count the duplicate rows."""
    check = Unique(key)
    return read_raw_history(spark, data_dir).agg(
        count("*").alias("row_count"),
        (count("*") - check.observed()).alias("distinct_keys"),
        check.observed().alias("duplicate_rows"),
        check.passes(check.observed()).alias("passed"),
    )


def check_allowed_values(
    spark: SparkSession,
    data_dir: str,
    column: str = "status",
    allowed_values: Sequence[str] = STANDARD_RULES.valid_statuses,
) -> DataFrame:
    """Count the occurrences of each unexpected value in a column of the order history.

    Matching is case- and whitespace-sensitive, and nulls are ignored. An empty result is a pass.
    """
    return AllowedValues(column, allowed_values).unexpected(
        read_raw_history(spark, data_dir)
    )


def check_non_negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows with negative, zero and null net revenue.

    Only negative revenue fails. The other two counts show how many rows the check cannot validate.
    """
    return revenue.count_revenue_signs(with_revenue(read_raw_history(spark, data_dir)))


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all Silver checks on each cleaned daily export and flag the check that stops its run.

    Exports that are empty after cleaning are also reported.
    """
    exports = read_table(spark, data_dir, "daily_exports")
    return quality_report(
        build_daily_silver(exports), silver_checks(), batches=get_export_dates(exports)
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``quality_rules`` against the Bronze and Silver layers of the order history.

    A rule that references an unknown layer, check or column fails with a null observed value.
    """
    layers = {
        "bronze": read_raw_history(spark, data_dir),
        "silver": build_silver_history(spark, data_dir).select(
            *ORDER_COLUMNS, "net_revenue"
        ),
    }
    return evaluate_declared_rules(read_table(spark, data_dir, "quality_rules"), layers)


def negative_revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that fail each day's revenue check, with their last known good price.

    That price comes from the latest earlier export in which the order had non-negative revenue, and
    is the likely correction.
    """
    return revenue.find_negative_revenue_orders(
        read_table(spark, data_dir, "daily_exports")
    )


def status_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue excluded from Gold only by status case or padding, per country."""
    return revenue.compute_status_filter_loss(read_raw_history(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting duplicates, including the differing columns and revenue range.

    Exact duplicates are harmless. For these orders, it matters which row deduplication keeps.
    """
    return duplicates.find_conflicting_orders(read_raw_history(spark, data_dir))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical purchases with different order ids, which deduplication by id misses.

    Customer, product, quantity, price, date and country must all match. Cancelled orders are
    excluded because they generate no revenue.
    """
    return duplicates.find_double_submissions(build_silver_history(spark, data_dir))


def approx_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each export's duplicate order id rate, as a cheap check for redelivered data."""
    exports = read_table(spark, data_dir, "daily_exports")
    return duplicates.estimate_duplicate_share(exports, "export_date")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the order history: nulls, blanks, distinct values and range."""
    return profiling.profile_columns(read_raw_history(spark, data_dir))


def order_date_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats that cleaning parses as null.

    Each format is shown as a mask, with ``9`` for each digit and ``a`` for each letter.
    """
    return profiling.find_unparseable_dates(read_raw_history(spark, data_dir))


def text_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, categories, countries and statuses with multiple spellings.

    Cleaning standardises most of these. Category variants remain distinct, so they split Gold groups
    and can miss the discount.
    """
    return profiling.find_spelling_variants(
        read_raw_history(spark, data_dir), TEXT_COLUMNS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the order history, such as placeholder ids and shared accounts.

    Every value that occurs in at least 0.2% of rows is listed. Hot keys distort customer metrics
    and skew joins.
    """
    return profiling.find_hot_keys(read_raw_history(spark, data_dir), KEY_COLUMNS)


def csv_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header against the order columns.

    ``verdict`` is the most severe result: empty, missing_columns, extra_columns, reordered or exact.
    """
    return csv_files.validate_headers(read_table(spark, data_dir, "order_files"))


def csv_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts per landed file, identifying empty, ragged and duplicate files.

    A record is ragged if its field count differs from the header's. For a duplicate file,
    ``copy_of`` is the first file that landed with the same content.
    """
    return csv_files.file_metrics(read_table(spark, data_dir, "order_files"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file from its values.

    A numeric column inferred as string contains a malformed value, and would break a job that relies
    on schema inference.
    """
    return csv_files.infer_column_types(read_table(spark, data_dir, "order_files"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced at least five times above or below their product's median.

    Zero prices and misplaced decimal points are not negative, so they pass the revenue check.
    """
    return prices.find_mispriced_orders(build_silver_history(spark, data_dir))


def product_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's normal price range by iteratively removing outliers.

    An outlier is more than three standard deviations from the mean of the remaining prices.
    """
    return prices.price_bands(build_silver_history(spark, data_dir))


def product_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product names linked by typos and map each to its cluster's most frequent spelling.

    A typo inserts, deletes or replaces one character. Each misspelling produces separate Gold rows.
    """
    return spelling.cluster_product_spellings(build_silver_history(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of twenty orders per country and status.

    Smaller strata are included in full. Weight by ``sample_weight`` to extrapolate to all orders.
    """
    return audit.stratified_sample(build_silver_history(spark, data_dir), seed=seed)


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing order ids to request from the source."""
    return completeness.find_id_gaps(read_raw_history(spark, data_dir))


def export_history_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in each export that are missing from or differ from the order history."""
    exports = build_daily_silver(read_table(spark, data_dir, "daily_exports"))
    return completeness.find_mismatched_orders(
        exports, build_silver_history(spark, data_dir), "export_date"
    )


def repaired_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with categories, dates and statuses repaired, listing the changed columns."""
    return repairs.repair_orders(read_raw_history(spark, data_dir))


def repaired_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gold summary that would result from repairing orders before cleaning."""
    return gold_summary(
        to_silver(repairs.repair_orders(read_raw_history(spark, data_dir)))
    )
