"""Load the order history from a data directory. It is the input to most named queries."""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators.silver import to_silver
from orderstrata.sources.tables import read_table


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order history."""
    return read_table(spark, data_dir, "raw_orders")


def build_silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the order history to Silver using the standard business rules."""
    return to_silver(read_raw_history(spark, data_dir))
