"""Exact sums, averages and ratios of decimal amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import StringType, StructField

from orderstrata.schemas import ORDER_AMOUNT_TYPE, TOTAL_AMOUNT_TYPE


def as_number(field: StructField) -> Column:
    """Return the column as a number. Schema inference yields a string if any value is malformed."""
    value = col(field.name)
    return value.try_cast("double") if isinstance(field.dataType, StringType) else value


def total_amount(amount: Column | str) -> Column:
    """Sum ``amount`` over a group, returning 0 if all values are null."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_AMOUNT_TYPE)


def average_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to the nearest cent, with ties rounded away from zero.

    Spark rounds high-precision decimal division to six places, which can turn 0.0049996 into
    0.005. Subtracting the remainder first makes the division exact and avoids double rounding.
    """
    scaled_total = (total.cast("decimal(33,2)") * 1000).cast("decimal(36,0)")
    return F.round((scaled_total - scaled_total % count) / count / 1000, 2).cast(
        ORDER_AMOUNT_TYPE
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
