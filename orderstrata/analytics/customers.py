"""Customer-level reports. These include the guest account, which heavily skews ``customer_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    months_between,
    trunc,
)

from orderstrata.analytics.sales import filter_dated_sales
from orderstrata.functions.money import safe_divide, total_amount
from orderstrata.operators.gold import completed_orders
from orderstrata.operators.running import RangePartitionedWindow
from orderstrata.schemas import TOTAL_AMOUNT_TYPE


def rank_customers(silver: DataFrame) -> DataFrame:
    """Rank all customers by completed revenue and add the cumulative revenue share."""
    customers = (
        completed_orders(silver)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            total_amount("net_revenue").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    revenue_window = RangePartitionedWindow.of(
        customers, [desc("revenue"), "customer_id"]
    )
    total_revenue = revenue_window.rows.agg(F.sum("revenue")).scalar()
    ranked = revenue_window.running(
        sums={"value_rank": lit(1), "revenue_so_far": col("revenue")}
    )
    share = safe_divide(col("revenue_so_far"), total_revenue)
    return ranked.rows.withColumn("cumulative_share", share).drop("revenue_so_far")


def purchase_sequence(silver: DataFrame) -> DataFrame:
    """Number each customer's purchases, adding days since the previous one and running revenue."""
    sales = filter_dated_sales(silver).select(
        "order_id", "customer_id", "order_date", "net_revenue"
    )
    customer_window = RangePartitionedWindow.of(
        sales, ["order_date", "order_id"], partition_by="customer_id"
    )
    numbered = customer_window.running(
        sums={
            "purchase_no": lit(1),
            "revenue_to_date": coalesce("net_revenue", lit(0)),
        },
        maxima_before={"previous_date": col("order_date")},
    )
    return numbered.rows.select(
        "order_id",
        "customer_id",
        "order_date",
        "purchase_no",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        col("revenue_to_date").cast(TOTAL_AMOUNT_TYPE),
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention by first-purchase month cohort."""
    active_months = (
        filter_dated_sales(silver)
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("net_revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            total_amount("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
