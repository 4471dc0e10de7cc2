"""Raw order cleaning: validation, standardisation and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, lit
from pyspark.sql.types import StringType

from orderstrata.functions.dates import parse_date_strict
from orderstrata.functions.text import first_matching_label, standardise_text
from orderstrata.operators.survivors import (
    least_row_per_key,
    split_duplicate_candidates,
)
from orderstrata.rules import STANDARD_RULES

# An order missing any of these cannot be attributed.
REQUIRED_COLUMNS = ("order_id", "customer_id", "product")
# Category is deliberately excluded: the discount requires an exact match on the source value.
STANDARDISED_COLUMNS = ("product", "country", "status")

INVALID_STATUS = "invalid_status"


def drop_null_keys(
    orders: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column. The filter is pushed down to Parquet."""
    for name in required_cols:
        orders = orders.filter(col(name).isNotNull())
    return orders


def filter_by_status(orders: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Keep rows whose status is exactly one of ``statuses``."""
    return orders.filter(col("status").isin(*statuses))


def valid_rows(
    orders: DataFrame, valid_statuses: Sequence[str] = STANDARD_RULES.valid_statuses
) -> DataFrame:
    """Keep raw rows that have non-null required columns and a valid status."""
    return filter_by_status(drop_null_keys(orders), valid_statuses)


def invalid_reason(
    valid_statuses: Sequence[str] = STANDARD_RULES.valid_statuses,
) -> Column:
    """Return the reason ``valid_rows`` rejects a raw row, or null if the row is valid."""
    null_checks = {f"null_{name}": col(name).isNull() for name in REQUIRED_COLUMNS}
    has_valid_status = col("status").isin(*valid_statuses).eqNullSafe(True)
    return first_matching_label(null_checks | {INVALID_STATUS: ~has_valid_status})


def standardised_column_exprs(orders: DataFrame) -> dict[str, Column]:
    """Map each column of ``orders`` to its standardised Silver expression, in schema order."""
    exprs = {name: col(name) for name in orders.columns}
    exprs |= {name: standardise_text(name) for name in STANDARDISED_COLUMNS}
    date_col = col("order_date")
    is_string = isinstance(orders.schema["order_date"].dataType, StringType)
    return exprs | {
        "order_date": (
            parse_date_strict(date_col) if is_string else date_col.cast("date")
        )
    }


def standardise(orders: DataFrame) -> DataFrame:
    """Standardise text and dates. Rows with an unparseable date are kept with a null date."""
    return orders.withColumns(standardised_column_exprs(orders))


def clean_rows(
    orders: DataFrame, valid_statuses: Sequence[str] = STANDARD_RULES.valid_statuses
) -> DataFrame:
    """Return valid, standardised rows without deduplicating them."""
    return standardise(valid_rows(orders, valid_statuses))


def clean_orders(
    orders: DataFrame,
    valid_statuses: Sequence[str] = STANDARD_RULES.valid_statuses,
    batch_cols: Sequence[str] = (),
    prefilter_duplicates: bool = False,
) -> DataFrame:
    """Validate, standardise and deduplicate orders, keeping the cleaned row that sorts first.

    Status is validated before standardisation, so ``completed`` is dropped, as is every row of an
    already cleaned input. See ``clean_orders_any_case`` for the lenient variant.

    Args:
        orders: Raw rows with the nine order columns.
        valid_statuses: Statuses to keep, exactly as they appear in the source.
        batch_cols: Columns that identify independent batches, such as the export date.
        prefilter_duplicates: Whether to count ids first, so that only duplicates are shuffled and
            sorted. The result is the same. It scans ``orders`` three times, so it suits a
            materialised table.
    """
    keys = [*batch_cols, "order_id"]
    if not prefilter_duplicates:
        return least_row_per_key(clean_rows(orders, valid_statuses), keys)
    unique_df, candidates_df = split_duplicate_candidates(
        valid_rows(orders, valid_statuses), keys
    )
    return standardise(unique_df).unionByName(
        least_row_per_key(standardise(candidates_df), keys)
    )


def clean_orders_any_case(
    orders: DataFrame, valid_statuses: Sequence[str] = STANDARD_RULES.valid_statuses
) -> DataFrame:
    """Like ``clean_orders``, but ignore case and surrounding whitespace in the status.

    Adds a ``recovered`` flag for orders that ``clean_orders`` would drop entirely.
    """
    exprs = standardised_column_exprs(orders) | {
        "recovered": ~col("status").isin(*valid_statuses)
    }
    statuses = [standardise_text(lit(status)) for status in valid_statuses]
    valid_df = (
        drop_null_keys(orders).withColumns(exprs).filter(col("status").isin(*statuses))
    )
    return (
        least_row_per_key(valid_df, ["order_id"], only_inexact=bool_and("recovered"))
        .withColumn("recovered", col("only_inexact"))
        .drop("only_inexact")
    )
