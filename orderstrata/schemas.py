"""Schemas for the input tables and persisted layers."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(12, 2)
# Wide enough for the maximum quantity times the maximum price.
ORDER_AMOUNT_TYPE = DecimalType(24, 2)
TOTAL_AMOUNT_TYPE = DecimalType(38, 2)
DISCOUNT_RATE_TYPE = DecimalType(5, 4)


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema by merging ``base_schemas`` and ``columns``.

    A duplicate field name keeps its original position and takes the last type given.
    """
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


RAW_ORDER_SCHEMA = record(
    order_id=LongType(),
    customer_id=LongType(),
    product=StringType(),
    category=StringType(),
    quantity=IntegerType(),
    unit_price=PRICE_TYPE,
    order_date=StringType(),
    country=StringType(),
    status=StringType(),
)
ORDER_COLUMNS = tuple(RAW_ORDER_SCHEMA.fieldNames())
TEXT_COLUMNS = ("product", "category", "country", "status")

CLEAN_ORDER_SCHEMA = record(RAW_ORDER_SCHEMA, order_date=DateType())

GOLD_SCHEMA = record(
    country=StringType(),
    product=StringType(),
    category=StringType(),
    total_revenue=TOTAL_AMOUNT_TYPE,
    units_sold=LongType(),
    order_count=LongType(),
    avg_order_value=ORDER_AMOUNT_TYPE,
)
RANKED_GOLD_SCHEMA = record(record(revenue_rank=LongType()), GOLD_SCHEMA)

DAILY_EXPORT_SCHEMA = record(record(export_date=DateType()), RAW_ORDER_SCHEMA)
DAILY_GOLD_SCHEMA = record(record(export_date=DateType()), GOLD_SCHEMA)

UPDATE_METADATA_SCHEMA = record(update_id=LongType(), updated_at=TimestampNTZType())
ORDER_UPDATE_SCHEMA = record(
    UPDATE_METADATA_SCHEMA, record(sent_at=TimestampNTZType()), RAW_ORDER_SCHEMA
)

CSV_LINE_SCHEMA = record(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

LANDED_FILE_SCHEMA = record(
    file_name=StringType(), landed_at=TimestampNTZType(), file_text=StringType()
)

RULE_SET_SCHEMA = record(
    rule_set=StringType(),
    valid_statuses=ArrayType(StringType()),
    discount_rate=DISCOUNT_RATE_TYPE,
    discount_category=StringType(),
)

QUALITY_RULE_SCHEMA = record(
    rule_name=StringType(),
    layer=StringType(),
    step_no=IntegerType(),
    check_name=StringType(),
    column_name=StringType(),
    min_rows=LongType(),
    allowed_values=ArrayType(StringType()),
)

CHECK_REPORT_SCHEMA = record(
    check_no=IntegerType(),
    check_name=StringType(),
    column_name=StringType(),
    observed=LongType(),
    passed=BooleanType(),
    stops_run=BooleanType(),
)
