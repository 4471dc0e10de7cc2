"""Gold layer: completed orders aggregated by country, product and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc_nulls_last, lit
from pyspark.sql.types import DecimalType

from orderstrata.errors import QualityError
from orderstrata.functions.money import as_number, average_amount
from orderstrata.operators.running import RangePartitionedWindow
from orderstrata.rules import COMPLETED
from orderstrata.schemas import TOTAL_AMOUNT_TYPE
from orderstrata.sources.workspace import materialise

GOLD_KEYS = ("country", "product", "category")

NO_COMPLETED_ORDERS_MESSAGE = (
    f"no order is {COMPLETED}, so Gold would be empty. Were the orders cleaned?"
)


def is_completed() -> Column:
    """Return a predicate that matches completed Silver orders."""
    return col("status") == COMPLETED


def completed_orders(silver: DataFrame) -> DataFrame:
    """Filter Silver to the completed orders that Gold aggregates."""
    return silver.filter(is_completed())


def gold_summary(silver: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate revenue, units, order count and average order value per Gold group, unsorted.

    Gold's ``total_revenue`` sums Silver's *net* revenue. Orders with null revenue are still
    counted, which lowers the average.
    """
    totals = (
        completed_orders(silver)
        .groupBy(*extra_keys, *GOLD_KEYS)
        .agg(
            F.sum("net_revenue").alias("total_revenue"),
            F.sum(as_number(silver.schema["quantity"])).alias("units_sold"),
            count("order_id").alias("order_count"),
        )
    )
    return with_average_order_value(totals)


def with_average_order_value(totals: DataFrame) -> DataFrame:
    """Add ``avg_order_value``: ``total_revenue`` divided by ``order_count``, rounded to cents."""
    revenue = col("total_revenue")
    order_count = col("order_count")
    if not isinstance(totals.schema["total_revenue"].dataType, DecimalType):
        return totals.withColumn("avg_order_value", F.round(revenue / order_count, 2))
    return totals.withColumns(
        {
            "total_revenue": revenue.cast(TOTAL_AMOUNT_TYPE),
            "avg_order_value": average_amount(revenue, order_count),
        }
    )


def require_completed_orders(completed_df: DataFrame) -> None:
    """Raise ``QualityError`` if ``completed_df`` (completed orders or their summary) is empty."""
    if completed_df.isEmpty():
        raise QualityError(
            "Silver", "has_completed", "status", 0, NO_COMPLETED_ORDERS_MESSAGE
        )


def build_gold(silver: DataFrame) -> DataFrame:
    """Build the Gold summary, sorted by descending revenue.

    The summary is materialised before validation and sorting, so ``silver`` is computed only once.

    Raises:
        QualityError: If there are no completed orders.
    """
    summary = materialise(gold_summary(silver), "gold-summary")
    require_completed_orders(summary)
    return summary.orderBy(*_revenue_sort_order())


def build_ranked_gold(silver: DataFrame) -> DataFrame:
    """Like ``build_gold``, but add a 1-based row number as ``revenue_rank``."""
    summary = gold_summary(silver)
    revenue_window = RangePartitionedWindow.of(summary, _revenue_sort_order())
    require_completed_orders(revenue_window.rows)
    ranked = revenue_window.running(sums={"revenue_rank": lit(1)}).rows
    return ranked.select("revenue_rank", *summary.columns).orderBy("revenue_rank")


def _revenue_sort_order() -> list[Column]:
    return [desc_nulls_last("total_revenue"), *map(asc_nulls_first, GOLD_KEYS)]
