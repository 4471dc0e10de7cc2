"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from orderstrata import schemas
from orderstrata.sources.folders import list_entry_names

TABLE_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDER_SCHEMA,
    "daily_exports": schemas.DAILY_EXPORT_SCHEMA,
    "order_updates": schemas.ORDER_UPDATE_SCHEMA,
    "order_csv_lines": schemas.CSV_LINE_SCHEMA,
    "order_files": schemas.LANDED_FILE_SCHEMA,
    "business_rules": schemas.RULE_SET_SCHEMA,
    "quality_rules": schemas.QUALITY_RULE_SCHEMA,
}

# Approximate micro-batch size when a stream processes a backlog.
MICRO_BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    return stream_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name], batch_bytes
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None
) -> DataFrame:
    """Read a Parquet file or directory as a stream.

    If ``batch_bytes`` is None, each micro-batch includes all new files. Partition columns are
    discovered only if a partition directory such as ``country=X`` exists when this is called.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if any(
        "=" in name and not name.endswith(".parquet")
        for name in list_entry_names(spark, path)
    ):
        return reader.parquet(path).select(*schema.fieldNames())
    # Without this, a glob-like file name such as a[1] causes the rest of its batch to be read twice.
    reader = reader.option("recursiveFileLookup", True)
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from literals without a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    row_structs = (struct(*map(lit, row)).cast(schema) for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*row_structs)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimiser prunes from joins and unions."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)
