"""Rebuild Gold from unchanged Bronze for several business rule sets at once.

``rule_sets`` is a table with one row per named rule set; see ``schemas.RULE_SET_SCHEMA``.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_overlap,
    col,
    collect_list,
    explode,
)
from pyspark.sql.types import StringType

from orderstrata.operators.cleaning import clean_rows
from orderstrata.operators.gold import gold_summary
from orderstrata.operators.lookup import join_lookup
from orderstrata.operators.revenue import add_revenue, revenue_schema
from orderstrata.operators.survivors import least_row_per_key
from orderstrata.schemas import (
    DISCOUNT_RATE_TYPE,
    GOLD_SCHEMA,
    ORDER_COLUMNS,
    PRICE_TYPE,
    record,
)
from orderstrata.sources.layers import read_layer, write_layer

GOLD_BY_RULE_SET_SCHEMA = record(record(rule_set=StringType()), GOLD_SCHEMA)

# Use enough decimal places for the most precise discount rate a rule set can specify.
_REVENUE_SCHEMA = revenue_schema(
    PRICE_TYPE, Decimal(1).scaleb(-DISCOUNT_RATE_TYPE.scale)
)


def gold_by_rule_set(bronze: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Compute Gold for each rule set. Extra rule sets add no scans or shuffles of the orders.

    The row kept by deduplication depends on which statuses a rule set accepts. Each order therefore
    keeps one candidate per raw status, and each rule set picks the first candidate it accepts.
    """
    rules_by_status = rule_sets.withColumn(
        "valid_statuses", array_distinct(array_compact("valid_statuses"))
    ).withColumn("spelling", explode("valid_statuses"))
    statuses = sorted(
        row.spelling for row in rules_by_status.select("spelling").distinct().collect()
    )
    joined = join_lookup(
        _get_dedupe_candidates(bronze, statuses), rules_by_status, ["spelling"]
    )
    deduped = joined.filter(~arrays_overlap("spellings_ahead", "valid_statuses"))
    enriched = add_revenue(
        deduped, col("discount_rate"), col("discount_category"), _REVENUE_SCHEMA
    )
    return gold_summary(enriched, "rule_set")


def _get_dedupe_candidates(bronze: DataFrame, statuses: list[str]) -> DataFrame:
    """Return the first cleaned row, in sort order, for each order and raw status.

    ``spellings_ahead`` lists the raw statuses of the order's preceding candidates. The window holds
    at most one row per raw status, regardless of how many duplicates the order had.
    """
    cleaned = clean_rows(
        bronze.select(*ORDER_COLUMNS, col("status").alias("spelling")), statuses
    )
    window = Window.partitionBy("order_id").orderBy(*cleaned.columns)
    preceding = collect_list("spelling").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return least_row_per_key(cleaned, ["order_id", "spelling"]).withColumn(
        "spellings_ahead", preceding
    )


def store_gold_by_rule_set(bronze: DataFrame, rule_sets: DataFrame, path: str) -> int:
    """Write Gold to ``path``, partitioned by rule set, and return the row count."""
    gold = gold_by_rule_set(bronze, rule_sets)
    return write_layer(gold.hint("rebalance", "rule_set"), path, "rule_set")


def read_gold_by_rule_set(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``store_gold_by_rule_set``."""
    # An empty-string partition value is read back as null, so restore the empty rule set name.
    return read_layer(spark, path, GOLD_BY_RULE_SET_SCHEMA).fillna({"rule_set": ""})
