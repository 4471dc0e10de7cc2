"""Revenue by market, product and time. Every report aggregates orders before any window runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    grouping,
    month,
    row_number,
    trunc,
    unix_date,
    when,
)

from orderstrata.functions.money import safe_divide, total_amount
from orderstrata.functions.text import all_matching_labels
from orderstrata.operators.gold import (
    GOLD_KEYS,
    completed_orders,
    gold_summary,
    with_average_order_value,
)
from orderstrata.operators.lookup import join_null_safe
from orderstrata.rules import CANCELLED, COMPLETED, PENDING
from orderstrata.schemas import TOTAL_AMOUNT_TYPE


def filter_dated_sales(silver: DataFrame) -> DataFrame:
    """The completed orders that have a date."""
    return completed_orders(silver).filter(col("order_date").isNotNull())


def build_summary_cube(silver: DataFrame) -> DataFrame:
    """Gold's measures for every subset of country, product and category.

    ``grouped_by`` names the subset, which tells a subtotal from a group whose value is null. The
    cube is taken over Gold's rows, so it multiplies groups and not orders.
    """
    subset = all_matching_labels({key: grouping(key) == 0 for key in GOLD_KEYS})
    measures = ("total_revenue", "units_sold", "order_count")
    cube = (
        gold_summary(silver)
        .cube(*GOLD_KEYS)
        .agg(subset.alias("subset"), *(F.sum(name).alias(name) for name in measures))
    )
    grouped_by = when(col("subset") == "", "total").otherwise(col("subset"))
    return with_average_order_value(
        cube.select(grouped_by.alias("grouped_by"), *GOLD_KEYS, *measures)
    )


def top_products(silver: DataFrame, count: int = 10) -> DataFrame:
    """Each country's ``count`` best-selling products, with their share of its revenue."""
    products = (
        completed_orders(silver)
        .groupBy("country", "product")
        .agg(
            F.count("*").alias("order_count"),
            total_amount("net_revenue").alias("revenue"),
        )
    )
    countries = products.groupBy("country").agg(
        F.sum("revenue").alias("country_revenue")
    )
    # Kept apart from the total, the rank limit is applied before the shuffle as well as after.
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("revenue"), "product")
    )
    best = products.withColumn("product_rank", rank).filter(
        col("product_rank") <= count
    )
    return (
        join_null_safe(best, countries, ["country"], "inner")
        .withColumn(
            "revenue_share", safe_divide(col("revenue"), col("country_revenue"))
        )
        .select(
            "country",
            "product_rank",
            "product",
            "order_count",
            "revenue",
            "revenue_share",
        )
    )


def monthly_growth(silver: DataFrame) -> DataFrame:
    """Revenue and discount cost per country and month, against a month and a year earlier."""
    months = (
        filter_dated_sales(silver)
        .groupBy("country", trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            total_amount("total_revenue").alias("gross_revenue"),
            total_amount("net_revenue").alias("revenue"),
        )
    )
    revenue = col("revenue")
    month_no = F.year("order_month") * 12 + month("order_month")
    calendar = Window.partitionBy("country").orderBy(month_no)

    def growth_over(months_back: int) -> Column:
        earlier = F.max(revenue).over(calendar.rangeBetween(-months_back, -months_back))
        return safe_divide(revenue - earlier, earlier)

    return months.withColumns(
        {
            "discount_cost": (col("gross_revenue") - revenue).cast(TOTAL_AMOUNT_TYPE),
            "month_growth": growth_over(1),
            "year_growth": growth_over(12),
        }
    )


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue per country and day, with the trailing week and the year to date."""
    days = (
        filter_dated_sales(silver)
        .groupBy("country", "order_date")
        .agg(
            F.count("*").alias("order_count"),
            total_amount("net_revenue").alias("revenue"),
        )
    )
    week = (
        Window.partitionBy("country")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    year = Window.partitionBy("country", F.year("order_date")).orderBy("order_date")
    return days.withColumn("revenue_7_days", F.sum("revenue").over(week)).withColumn(
        "revenue_year_to_date", F.sum("revenue").over(year)
    )


def orders_by_status(silver: DataFrame) -> DataFrame:
    """Orders and revenue of each status per country and category, with the cancellation rate."""
    statuses = {
        name.lower(): col("status") == name for name in (COMPLETED, PENDING, CANCELLED)
    }
    cancelled = col("cancelled_orders")
    completed = col("completed_orders")
    return (
        silver.groupBy("country", "category")
        .agg(
            *(
                count_if(holds).alias(f"{name}_orders")
                for name, holds in statuses.items()
            ),
            *(
                total_amount(when(holds, col("net_revenue"))).alias(f"{name}_revenue")
                for name, holds in statuses.items()
            ),
        )
        .withColumn("cancellation_rate", safe_divide(cancelled, completed + cancelled))
    )
