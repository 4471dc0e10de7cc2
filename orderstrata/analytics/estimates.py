"""Non-additive metrics that cannot be rolled up from Gold, estimated with fixed-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    struct,
    unix_date,
)

from orderstrata.analytics.sales import filter_dated_sales
from orderstrata.functions.text import first_matching_label
from orderstrata.operators.gold import completed_orders
from orderstrata.operators.lookup import join_stored_lookup
from orderstrata.sources.workspace import materialise

# 2**14 sketch registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Maximum relative rank error of an approximate percentile.
_RANK_ERROR = 1e-4
# Doubles retain cent precision below this amount.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def estimate_distinct_customers(silver: DataFrame) -> DataFrame:
    """Estimate distinct purchasing customers per country and category, per country, and overall."""
    grain = first_matching_label(
        {
            "country_category": grouping("category") == 0,
            "country": grouping("country") == 0,
            "total": lit(True),
        }
    )
    return (
        _build_customer_sketches(completed_orders(silver), "country", "category")
        .rollup("country", "category")
        .agg(
            grain.alias("grain"),
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select("grain", "country", "category", "order_count", "approx_customers")
    )


def estimate_rolling_customers(silver: DataFrame, days: int = 30) -> DataFrame:
    """Count orders and estimate distinct customers per country over the trailing ``days``.

    Returns one row per country and day with sales.
    """
    country_window = Window.partitionBy("country").orderBy(unix_date("order_date"))
    rolling_window = country_window.rangeBetween(1 - days, 0)
    merged_sketch = hll_union_agg("customers").over(rolling_window)
    return _build_customer_sketches(
        filter_dated_sales(silver), "country", "order_date"
    ).select(
        "country",
        "order_date",
        F.sum("orders").over(rolling_window).alias(f"orders_{days}_days"),
        hll_sketch_estimate(merged_sketch).alias("approx_customers"),
    )


def _build_customer_sketches(orders: DataFrame, *keys: str) -> DataFrame:
    return orders.groupBy(*keys).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
    )


def order_value_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order values per country.

    Each result is an observed value, not an interpolated one.
    """
    orders = completed_orders(silver).filter(col("net_revenue").isNotNull())
    percentiles = percentile_approx(
        "net_revenue", list(_PERCENTILES.values()), int(1 / _RANK_ERROR)
    )
    estimates = orders.groupBy("country").agg(
        count("*").alias("order_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )
    estimates = materialise(estimates, "percentiles")

    # The sketch uses doubles. A second pass is only needed where cent precision may have been lost.
    may_lose_precision = greatest(*map(F.abs, _PERCENTILES)) >= _MAX_EXACT_DOUBLE_AMOUNT
    imprecise_estimates = estimates.filter(may_lose_precision)
    if imprecise_estimates.isEmpty():
        return estimates
    return estimates.filter(~may_lose_precision).unionByName(
        _snap_to_nearest_values(orders, imprecise_estimates)
    )


def _snap_to_nearest_values(orders: DataFrame, estimates: DataFrame) -> DataFrame:
    """Replace each estimate with the nearest observed order value in its country."""

    def find_nearest_value(percentile_column: str) -> Column:
        distance = F.abs(col("net_revenue") - col(percentile_column))
        return min_by("net_revenue", struct(distance, "net_revenue")).alias(
            percentile_column
        )

    return (
        join_stored_lookup(orders, estimates.drop("order_count"), ["country"])
        .groupBy("country")
        .agg(count("*").alias("order_count"), *map(find_nearest_value, _PERCENTILES))
    )
