"""Jobs that quarantine rejected input with a reason, so that it can be fixed at the source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from orderstrata.functions.text import first_matching_label
from orderstrata.operators.cleaning import (
    invalid_reason,
    standardised_column_exprs,
    standardise,
    valid_rows,
)
from orderstrata.operators.lookup import join_stored_lookup
from orderstrata.operators.silver import with_revenue
from orderstrata.operators.survivors import split_first_per_key
from orderstrata.plans.stages import Counts, store_bronze
from orderstrata.quality.csv_files import file_metrics, validate_lines, validate_headers
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import ORDER_COLUMNS
from orderstrata.sources.landing import parse_landed_orders
from orderstrata.sources.layers import read_layer, write_layer
from orderstrata.sources.workspace import cached


def transform_with_quarantine(
    bronze: DataFrame,
    silver_path: str,
    quarantine_path: str,
    rules: BusinessRules = STANDARD_RULES,
) -> Counts:
    """Write Silver and quarantine every rejected Bronze row, unchanged, with a ``reason``.

    Exactly one valid row is kept per order. The rest, including exact copies, are marked duplicate.
    """
    orders = bronze.select(*ORDER_COLUMNS)
    reason = invalid_reason(rules.valid_statuses)
    invalid = orders.withColumn("reason", reason).filter(reason.isNotNull())
    order_by = [*standardised_column_exprs(orders).values(), *ORDER_COLUMNS]
    valid = valid_rows(orders, rules.valid_statuses)
    deduplicated, duplicates = split_first_per_key(valid, ["order_id"], order_by)
    rejected = invalid.unionByName(duplicates.withColumn("reason", lit("duplicate")))
    return {
        "silver_rows": write_layer(
            with_revenue(standardise(deduplicated), rules), silver_path
        ),
        "rejected_rows": write_layer(rejected, quarantine_path),
    }


def parse_with_quarantine(
    lines: DataFrame, records_path: str, quarantine_path: str
) -> Counts:
    """Write well-formed CSV lines as typed records; quarantine the rest unchanged with a ``reason``."""
    is_malformed = col("reason").isNotNull()
    validated = validate_lines(lines).withColumn(
        "line_text", when(is_malformed, col("line_text"))
    )
    with cached(validated):
        records = validated.filter(~is_malformed).drop("line_text", "reason")
        malformed = validated.filter(is_malformed).drop(*ORDER_COLUMNS)
        return {
            "record_rows": write_layer(records, records_path),
            "malformed_rows": write_layer(malformed, quarantine_path),
        }


def extract_with_quarantine(
    files: DataFrame, bronze_path: str, quarantine_path: str
) -> Counts:
    """Load valid landed files into Bronze and list rejected files in quarantine with a ``reason``.

    A file is rejected if it has no records, duplicates an earlier file, or lacks an order column.
    """
    reason = first_matching_label(
        {
            "no_records": col("row_count") == 0,
            "resent": col("copy_of").isNotNull(),
            "missing_columns": col("missing_columns") != "",
        }
    )
    rejected_files = (
        file_metrics(files)
        .join(validate_headers(files), "file_name")
        .select(
            "file_name",
            reason.alias("reason"),
            "row_count",
            "copy_of",
            "missing_columns",
        )
        .filter(col("reason").isNotNull())
    )
    counts = {"refused_files": write_layer(rejected_files, quarantine_path)}
    rejected_names = read_layer(
        files.sparkSession, quarantine_path, rejected_files.schema
    ).select("file_name")
    valid_files = join_stored_lookup(files, rejected_names, ["file_name"], "anti")
    return counts | store_bronze(parse_landed_orders(valid_files), bronze_path)
