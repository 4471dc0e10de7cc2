"""Queries that apply the core operators to the order history in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from orderstrata.errors import QualityError
from orderstrata.history import read_raw_history, build_silver_history
from orderstrata.operators import cleaning, gold, revenue
from orderstrata.operators.survivors import least_row_per_key
from orderstrata.schemas import RANKED_GOLD_SCHEMA
from orderstrata.sources.tables import create_empty_df

log = logging.getLogger(__name__)


def valid_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that have all required keys and a valid status, including duplicates."""
    return cleaning.valid_rows(read_raw_history(spark, data_dir))


def standardise_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise text and parse dates in the raw history. No rows are dropped."""
    return cleaning.standardise(read_raw_history(spark, data_dir))


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by order id, adding each id's row count as ``copies``.

    No cleaning is applied, and rows with a null id are treated as one order. The row that sorts
    first is kept intact, so the result is deterministic.
    """
    return least_row_per_key(
        read_raw_history(spark, data_dir), ["order_id"], copies=count("*")
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, standardised and deduplicated orders.

    This is Silver without its revenue columns. An invalid duplicate never replaces a valid row.
    """
    return cleaning.clean_orders(read_raw_history(spark, data_dir))


def clean_orders_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders, including those ``recovered`` by ignoring status case and padding."""
    return cleaning.clean_orders_any_case(read_raw_history(spark, data_dir))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exact gross revenue, discount and net revenue to every raw row."""
    return revenue.enrich_orders(read_raw_history(spark, data_dir))


def enrich_orders_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute floating-point revenue for every raw row, for consumers without a decimal type."""
    orders = read_raw_history(spark, data_dir).select(
        "order_id", "category", "quantity", col("unit_price").cast("double")
    )
    return revenue.enrich_orders(orders)


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed Silver orders that Gold aggregates, for dashboard drill-down."""
    return gold.completed_orders(build_silver_history(spark, data_dir))


def gold_summary_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold summary ranked by revenue, or an empty DataFrame if a quality check fails.

    Groups with null revenue sort last. Ties are broken by country, product and category.
    """
    try:
        return gold.build_ranked_gold(build_silver_history(spark, data_dir))
    except QualityError as exc:
        log.error("Gold was not built. %s", exc)
        return create_empty_df(spark, RANKED_GOLD_SCHEMA)
