"""Audit reports: reproducible sampling, control totals and cross-layer reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from orderstrata.functions.money import total_amount
from orderstrata.functions.text import standardise_text
from orderstrata.operators.cleaning import INVALID_STATUS, invalid_reason
from orderstrata.operators.gold import is_completed
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import TOTAL_AMOUNT_TYPE
from orderstrata.sources.layers import country_partition_value


def stratified_sample(
    silver: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``per_stratum`` orders for each country and status.

    Orders are ranked by a seeded hash of their id, so the sample doesn't depend on row order.
    Spark also applies the rank limit before the shuffle, so a large stratum is never sent to one
    task in full. ``sample_weight`` is the number of orders that each sampled order represents.
    """
    stratum = struct("country", "status").alias("stratum")
    orders = silver.select("order_id", stratum, "net_revenue")
    window = Window.partitionBy("stratum").orderBy(
        xxhash64(lit(seed), "order_id"), "order_id"
    )
    ranked = orders.withColumn("draw_no", row_number().over(window))
    stratum_sizes = orders.groupBy("stratum").agg(count("*").alias("stratum_orders"))
    weight = col("stratum_orders") / least("stratum_orders", lit(per_stratum))
    return (
        ranked.filter(col("draw_no") <= per_stratum)
        .join(stratum_sizes, "stratum")
        .select("order_id", "stratum.*", "net_revenue", "stratum_orders")
        .withColumn("sample_weight", weight)
    )


def compute_control_totals(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compute each layer's row count, units and revenue, for comparison between runs."""

    def aggregate_layer(
        layer: str, df: DataFrame, units_column: str, revenue: Column
    ) -> DataFrame:
        return df.agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            F.sum(units_column).alias("units"),
            F.sum(revenue).cast(TOTAL_AMOUNT_TYPE).alias("net_revenue"),
        )

    return (
        aggregate_layer("bronze", bronze, "quantity", lit(None))
        .union(aggregate_layer("silver", silver, "quantity", col("net_revenue")))
        .union(aggregate_layer("gold", gold, "units_sold", col("total_revenue")))
    )


def reconcile(
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Reconcile Bronze row counts and the Silver and Gold totals by country.

    Each layer is aggregated independently, so a stale or corrupt layer shows up as a mismatch.
    """
    country = country_partition_value().alias("country")
    reason = invalid_reason(rules.valid_statuses)
    bronze_totals = (
        bronze.withColumn("country", standardise_text("country"))
        .groupBy(country)
        .agg(
            count("*").alias("bronze_rows"),
            count_if(reason != INVALID_STATUS).alias("null_key_rows"),
            count_if(reason == INVALID_STATUS).alias("bad_status_rows"),
            count_if(reason.isNull()).alias("valid_rows"),
        )
    )
    silver_totals = silver.groupBy(country).agg(
        count("*").alias("silver_rows"),
        count_if(is_completed()).alias("completed_orders"),
        F.sum(when(is_completed(), col("net_revenue"))).alias("silver_revenue"),
    )
    gold_totals = gold.groupBy(country).agg(
        F.sum("order_count").alias("gold_orders"),
        F.sum("total_revenue").alias("gold_revenue"),
    )

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0)).alias(column)

    return (
        bronze_totals.unionByName(silver_totals, allowMissingColumns=True)
        .unionByName(gold_totals, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            sum_or_zero("bronze_rows"),
            sum_or_zero("null_key_rows"),
            sum_or_zero("bad_status_rows"),
            (sum_or_zero("valid_rows") - sum_or_zero("silver_rows")).alias(
                "duplicate_rows"
            ),
            sum_or_zero("silver_rows"),
            sum_or_zero("completed_orders"),
            total_amount("silver_revenue").alias("silver_revenue"),
            sum_or_zero("gold_orders"),
            total_amount("gold_revenue").alias("gold_revenue"),
        )
    )
