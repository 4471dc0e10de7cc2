"""Reports on revenue that is negative, null or dropped by the exact-match status filter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, last, struct, when

from orderstrata.changes.exports import build_daily_silver
from orderstrata.functions.money import total_amount
from orderstrata.operators.cleaning import clean_orders_any_case, valid_rows
from orderstrata.operators.gold import completed_orders
from orderstrata.operators.lookup import join_lookup
from orderstrata.operators.silver import with_revenue
from orderstrata.quality.checks import NonNegative
from orderstrata.rules import STANDARD_RULES, BusinessRules


def count_revenue_signs(orders: DataFrame) -> DataFrame:
    """Run the non-negative revenue check and count the zero and null amounts that pass it."""
    check = NonNegative("net_revenue")
    revenue = col("net_revenue")
    return orders.agg(
        count("*").alias("row_count"),
        check.observed().alias("negative_rows"),
        count_if(revenue == 0).alias("zero_rows"),
        count_if(revenue.isNull()).alias("null_rows"),
        check.passes(check.observed()).alias("passed"),
    )


def find_negative_revenue_orders(
    exports: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Find each export's negative-revenue orders, with their last good price from an earlier export.

    An order can only be negative after deduplication if one of its raw rows is, so only those few
    are cleaned. That leaves one row per export and order, which bounds the window partition size.
    """
    revenue = col("net_revenue")
    valid_df = valid_rows(exports, rules.valid_statuses)
    candidate_ids = (
        with_revenue(valid_df, rules).filter(revenue < 0).select("order_id").distinct()
    )
    silver = build_daily_silver(
        join_lookup(valid_df, candidate_ids, ["order_id"], "semi"), rules
    )

    valid_price = when(revenue >= 0, struct("export_date", "unit_price"))
    history_window = Window.partitionBy("order_id").orderBy("export_date")
    return (
        silver.withColumn(
            "last_good", last(valid_price, ignorenulls=True).over(history_window)
        )
        .filter(revenue < 0)
        .select(
            "export_date",
            "order_id",
            "product",
            "quantity",
            "unit_price",
            "net_revenue",
            col("last_good.export_date").alias("last_good_export"),
            col("last_good.unit_price").alias("last_good_price"),
        )
    )


def compute_status_filter_loss(
    bronze: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Summarise completed orders excluded from Gold only by status case or padding, per country."""
    orders = with_revenue(clean_orders_any_case(bronze, rules.valid_statuses), rules)
    return (
        completed_orders(orders)
        .groupBy("country")
        .agg(
            count("*").alias("completed_orders"),
            count_if("recovered").alias("lost_orders"),
            total_amount(when(col("recovered"), col("net_revenue"))).alias(
                "lost_revenue"
            ),
        )
    )
