"""Order revenue calculations: gross revenue, category discount and net revenue."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StructType,
)

from orderstrata.functions.money import as_number
from orderstrata.rules import STANDARD_RULES
from orderstrata.schemas import ORDER_AMOUNT_TYPE, PRICE_TYPE, record

_MAX_PRECISION = 38
_QUANTITY_DIGITS = ORDER_AMOUNT_TYPE.precision - PRICE_TYPE.precision


def enrich_orders(
    orders: DataFrame,
    discount_rate: Decimal | float = STANDARD_RULES.discount_rate,
    discount_category: str | None = STANDARD_RULES.discount_category,
) -> DataFrame:
    """Add ``total_revenue``, ``discount`` and ``net_revenue`` to raw or cleaned order rows.

    Only net revenue is rounded (to cents, HALF_UP). A null or unparseable quantity or price gives
    null revenue. Output types depend on the type of ``unit_price``; see ``revenue_schema``.
    """
    schema = revenue_schema(orders.schema["unit_price"].dataType, discount_rate)
    discount_type = schema["discount"].dataType
    if isinstance(discount_type, DecimalType):
        rate = lit(_to_decimal(discount_rate))
    else:
        rate = lit(discount_rate).cast(discount_type)
    return add_revenue(orders, rate, lit(discount_category), schema)


def add_revenue(
    orders: DataFrame, rate: Column, category: Column, schema: StructType
) -> DataFrame:
    """Add the revenue columns in ``schema``. The discount rate and category may vary by row."""
    gross_type, discount_type, net_type = (field.dataType for field in schema)
    price = as_number(orders.schema["unit_price"])
    quantity = as_number(orders.schema["quantity"])
    gross = col("total_revenue")
    if not isinstance(gross_type, DecimalType):
        price = price.cast(gross_type)
    discount = when(col("category") == category, gross * rate).otherwise(0)
    return (
        orders.withColumn("total_revenue", (price * quantity).cast(gross_type))
        .withColumn("discount", discount.cast(discount_type))
        .withColumn("net_revenue", F.round(gross - col("discount"), 2).cast(net_type))
    )


def revenue_schema(price_type: DataType, discount_rate: Decimal | float) -> StructType:
    """Return the schema of the three revenue columns.

    Decimal prices give decimals wide enough to be exact. Integral prices give longs, except that a
    non-integer rate makes discount and net revenue doubles. All other price types give doubles.
    """
    if isinstance(price_type, DecimalType):
        rate_scale = max(2, -_to_decimal(discount_rate).as_tuple().exponent)
        gross_type = net_type = _widen_decimal_type(price_type, _QUANTITY_DIGITS, 0)
        discount_type = _widen_decimal_type(gross_type, rate_scale, rate_scale)
    elif isinstance(price_type, IntegralType):
        gross_type = LongType()
        discount_type = net_type = (
            LongType() if isinstance(discount_rate, int) else DoubleType()
        )
    else:
        gross_type = discount_type = net_type = DoubleType()
    return record(
        total_revenue=gross_type, discount=discount_type, net_revenue=net_type
    )


def _to_decimal(rate: Decimal | float) -> Decimal:
    return Decimal(str(rate)).normalize()


def _widen_decimal_type(
    dtype: DecimalType, extra_precision: int, extra_scale: int
) -> DecimalType:
    return DecimalType(
        min(dtype.precision + extra_precision, _MAX_PRECISION),
        dtype.scale + extra_scale,
    )
