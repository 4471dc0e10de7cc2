"""Consolidate sales channels with independent order IDs into one set of layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from orderstrata.operators.silver import to_silver
from orderstrata.plans import stages
from orderstrata.plans.stages import Counts
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import GOLD_SCHEMA, ORDER_COLUMNS, record
from orderstrata.sources.layers import Layers, read_gold, read_layer, write_layer

GOLD_BY_CHANNEL = record(record(channel=StringType()), GOLD_SCHEMA)


def consolidate_channels(
    channels: Mapping[str, DataFrame],
    layers: Layers,
    rules: BusinessRules = STANDARD_RULES,
) -> Counts:
    """Overwrite all three layers from the raw orders in ``channels``, tagged with the channel name.

    Orders are deduplicated per channel, so orders from different channels may share an ID.
    """
    channel_dfs = (
        orders.select(lit(name).alias("channel"), *ORDER_COLUMNS)
        for name, orders in channels.items()
    )
    bronze = reduce(DataFrame.unionByName, channel_dfs)
    spark = bronze.sparkSession
    counts = stages.store_bronze(bronze, layers.bronze)
    stored_bronze = read_layer(spark, layers.bronze, bronze.schema)
    silver = to_silver(stored_bronze, rules, within=["channel"], count_first=True)
    counts |= stages.log_cleaning_counts(
        counts["source_rows"], write_layer(silver, layers.silver)
    )
    stored_silver = read_layer(spark, layers.silver, silver.schema)
    return counts | stages.store_gold(stored_silver, layers.gold, within=["channel"])


def read_consolidated_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    """Read the Gold layer written by ``consolidate_channels``."""
    return read_gold(spark, layers.gold, schema=GOLD_BY_CHANNEL)
