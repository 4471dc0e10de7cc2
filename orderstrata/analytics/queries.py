"""Dashboard reports on the order history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.analytics import customers, estimates, sales
from orderstrata.history import build_silver_history


def gold_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold measures with all subtotals and the grand total."""
    return sales.build_summary_cube(build_silver_history(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's ten best-selling products.

    Products rank by completed revenue across categories. The share is that of all the country's
    revenue, not just of the ten.
    """
    return sales.top_products(build_silver_history(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, discount cost and growth per country.

    Growth is month over month and year over year, by calendar month. It is null when the
    comparison month had no revenue.
    """
    return sales.monthly_growth(build_silver_history(spark, data_dir))


def daily_revenue_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per country, with rolling 7-day and year-to-date totals.

    The rolling window spans seven calendar days, including days without sales.
    """
    return sales.daily_revenue(build_silver_history(spark, data_dir))


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completed orders with the pending and cancelled orders that Gold excludes.

    The cancellation rate covers only completed and cancelled orders, so pending ones don't dilute
    it.
    """
    return sales.orders_by_status(build_silver_history(spark, data_dir))


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue to show revenue concentration."""
    return customers.rank_customers(build_silver_history(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases to distinguish first from repeat purchases."""
    return customers.purchase_sequence(build_silver_history(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-purchase month cohort."""
    return customers.cohort_retention(build_silver_history(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct purchasing customers per country and category, per country, and overall.

    A customer can appear in several groups, so these counts cannot be summed from Gold.
    """
    return estimates.estimate_distinct_customers(build_silver_history(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per country over a rolling 30-day window."""
    return estimates.estimate_rolling_customers(build_silver_history(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per country to supplement the Gold average."""
    return estimates.order_value_percentiles(build_silver_history(spark, data_dir))
