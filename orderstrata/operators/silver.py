"""Silver layer transformations: clean orders and add revenue columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderstrata.operators.cleaning import clean_orders, clean_rows
from orderstrata.operators.revenue import enrich_orders, revenue_schema
from orderstrata.operators.survivors import latest_row_per_key
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import (
    CLEAN_ORDER_SCHEMA,
    ORDER_COLUMNS,
    PRICE_TYPE,
    UPDATE_METADATA_SCHEMA,
    record,
)

# Updates to an order are sorted by these columns; the greatest is the latest.
UPDATE_ORDERING_COLUMNS = ("updated_at", "update_id")


def silver_schema(rules: BusinessRules = STANDARD_RULES) -> StructType:
    """Return the Silver schema. The discount column's scale depends on the discount rate."""
    return record(CLEAN_ORDER_SCHEMA, revenue_schema(PRICE_TYPE, rules.discount_rate))


def with_revenue(orders: DataFrame, rules: BusinessRules = STANDARD_RULES) -> DataFrame:
    """Add the revenue columns according to ``rules``."""
    return enrich_orders(orders, rules.discount_rate, rules.discount_category)


def to_silver(
    bronze: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
    within: Sequence[str] = (),
    count_first: bool = False,
) -> DataFrame:
    """Clean and enrich raw orders, separately for each group of the ``within`` columns.

    See ``clean_orders`` for ``count_first``, which reduces memory use and shuffle on a stored table.
    """
    orders = bronze.select(*within, *ORDER_COLUMNS)
    return with_revenue(
        clean_orders(orders, rules.valid_statuses, within, count_first), rules
    )


def get_latest_updates(
    updates: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return each order's latest valid update as a Silver row plus ``update_id`` and ``updated_at``."""
    metadata_columns = UPDATE_METADATA_SCHEMA.fieldNames()
    valid = clean_rows(
        updates.select(*ORDER_COLUMNS, *metadata_columns), rules.valid_statuses
    )
    latest = with_revenue(
        latest_row_per_key(valid, ["order_id"], UPDATE_ORDERING_COLUMNS), rules
    )
    return latest.select(*silver_schema(rules).fieldNames(), *metadata_columns)
