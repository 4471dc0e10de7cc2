"""Duplicate order detection: conflicting versions, double submissions and duplicate rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate, least

from orderstrata.functions.text import all_matching_labels
from orderstrata.operators.cleaning import standardise, valid_rows
from orderstrata.operators.lookup import join_lookup
from orderstrata.operators.silver import with_revenue
from orderstrata.operators.survivors import split_duplicate_candidates
from orderstrata.rules import CANCELLED, STANDARD_RULES, BusinessRules
from orderstrata.schemas import ORDER_COLUMNS
from orderstrata.sources.workspace import materialise

# 2**16 HyperLogLog registers give a standard error of 0.4%.
_ORDER_SKETCH_BITS = 16


def find_conflicting_orders(
    bronze: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Find orders whose valid rows differ after cleaning, so it matters which deduplication keeps."""
    valid_df = valid_rows(bronze.select(*ORDER_COLUMNS), rules.valid_statuses)
    _, duplicate_candidates = split_duplicate_candidates(valid_df, ["order_id"])
    versions = with_revenue(
        standardise(duplicate_candidates).groupBy(*ORDER_COLUMNS).count(), rules
    )
    conflict_flags = {
        name: _has_multiple_values(name) for name in ORDER_COLUMNS if name != "order_id"
    }
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            all_matching_labels(conflict_flags).alias("differing_columns"),
            F.min("net_revenue").alias("min_net_revenue"),
            F.max("net_revenue").alias("max_net_revenue"),
        )
        .filter(col("version_count") > 1)
    )


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that tests for multiple values, including null, without a distinct count."""
    is_partly_null = count(column).between(1, count("*") - 1)
    return is_partly_null | (F.min(column) != F.max(column))


def find_double_submissions(silver: DataFrame) -> DataFrame:
    """Find non-cancelled orders that duplicate the purchase details of one with a lower id.

    Each duplicate is linked only to the first order in its group, so a group of n yields n - 1 rows.
    """
    purchase_keys = [
        "customer_id",
        "product",
        "quantity",
        "unit_price",
        "order_date",
        "country",
    ]
    active_orders = materialise(
        silver.filter(col("status") != CANCELLED)
        .dropna(subset=["quantity", "unit_price", "order_date"])
        .select("order_id", *purchase_keys),
        "live-orders",
    )
    duplicate_groups = (
        active_orders.groupBy(*purchase_keys)
        .agg(F.min("order_id").alias("first_order_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return (
        join_lookup(active_orders, duplicate_groups, purchase_keys)
        .filter(col("order_id") != col("first_order_id"))
        .select("order_id", "customer_id", "order_date", "first_order_id", "group_size")
    )


def estimate_duplicate_share(df: DataFrame, batch_column: str) -> DataFrame:
    """Estimate the duplicate order id rate per batch, shuffling HyperLogLog sketches instead of ids."""
    row_count = col("row_count")
    approx_orders = col("approx_orders")
    approx_distinct_ids = hll_sketch_estimate(
        hll_sketch_agg("order_id", _ORDER_SKETCH_BITS)
    )
    has_null_id = (count("*") > count("order_id")).cast("long")
    return (
        df.groupBy(batch_column)
        .agg(
            count("*").alias("row_count"),
            least(approx_distinct_ids + has_null_id, count("*")).alias("approx_orders"),
        )
        .withColumn("duplicate_share", (row_count - approx_orders) / row_count)
    )
