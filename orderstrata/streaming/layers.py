"""Streaming jobs that maintain the Bronze, Silver and Gold layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from orderstrata.operators.silver import (
    UPDATE_ORDERING_COLUMNS,
    get_latest_updates,
    silver_schema,
    to_silver,
)
from orderstrata.operators.survivors import latest_row_per_key, least_row_per_key
from orderstrata.plans.incremental import IncrementalGold
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import RAW_ORDER_SCHEMA, UPDATE_METADATA_SCHEMA, record
from orderstrata.sources.layers import Layers, read_gold
from orderstrata.sources.order_csv import stream_order_csv
from orderstrata.sources.tables import MICRO_BATCH_BYTES
from orderstrata.sources.versioned import AppendTable, Buckets, UpsertTable
from orderstrata.streaming.job import StreamJob, start_writer

STREAMED_BRONZE_SCHEMA = record(record(file_name=StringType()), RAW_ORDER_SCHEMA)


def start_extract(
    spark: SparkSession, source: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each order CSV file under ``source`` into Bronze in ``folder`` exactly once."""
    writer = stream_order_csv(spark, source).writeStream.format("parquet")
    writer = writer.option("path", Layers.under(folder).bronze)
    return start_writer(writer, f"{folder}/extract-checkpoint", every)


def read_streamed_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Bronze records that ``start_extract`` has committed so far."""
    return spark.read.schema(STREAMED_BRONZE_SCHEMA).parquet(
        Layers.under(folder).bronze
    )


class BronzeToGoldJob(StreamJob):
    """Builds Silver and Gold from a stream of raw orders, matching the batch job's output.

    Deduplication keeps each order's lowest-sorting cleaned row. If that row arrives late, Gold is
    corrected.
    """

    @property
    def silver(self) -> UpsertTable:
        """The Silver table, with one row per order."""
        path = Layers.under(self.folder).silver
        return UpsertTable(self.spark, path, silver_schema(self.rules), self.buckets)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silver.merge(to_silver(batch_df, self.rules), least_row_per_key, batch_id)
        self.publish()

    def publish(self) -> None:
        """Refresh the Gold layer from the latest Silver version."""
        gold = IncrementalGold(self.silver, f"{self.folder}/gold-totals")
        gold.publish(Layers.under(self.folder).gold)

    def read(self) -> DataFrame:
        return read_gold(self.spark, Layers.under(self.folder).gold)


def stream_layers(
    spark: SparkSession,
    source: str,
    folder: str,
    rules: BusinessRules = STANDARD_RULES,
    buckets: Buckets = Buckets(),
    every: str | None = None,
) -> list[StreamingQuery]:
    """Stream incoming order CSV files through Bronze, Silver and Gold in ``folder``.

    One query writes Bronze and a second reads from it. If ``every`` is set, both are returned
    running. Otherwise they process the available files in sequence and are returned terminated.
    """
    job = BronzeToGoldJob(spark, folder, rules, buckets)
    # Publish up front so dashboards see an empty Gold table, not a missing one, until data arrives.
    job.publish()
    bronze_query = start_extract(spark, source, folder, every)
    if every is None:
        bronze_query.awaitTermination()
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    gold_query = job.start(reader.parquet(Layers.under(folder).bronze), every)
    if every is None:
        gold_query.awaitTermination()
    return [bronze_query, gold_query]


class SilverAppender(StreamJob):
    """Appends streamed raw orders to Silver, keeping each order's first valid record to arrive."""

    @property
    def silver(self) -> AppendTable:
        """The Silver table, with one row per order."""
        path = Layers.under(self.folder).silver
        return AppendTable(self.spark, path, silver_schema(self.rules), self.buckets)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silver.append_new(to_silver(batch_df, self.rules), "order_id", batch_id)

    def read(self) -> DataFrame:
        return self.silver.read()


class SilverUpserter(StreamJob):
    """Upserts each order's latest valid change feed update into Silver, in any arrival order."""

    @property
    def silver(self) -> UpsertTable:
        """The Silver table: one row per order, with its source ``update_id`` and ``updated_at``."""
        schema = record(silver_schema(self.rules), UPDATE_METADATA_SCHEMA)
        return UpsertTable(
            self.spark, Layers.under(self.folder).silver, schema, self.buckets
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keep_latest = partial(latest_row_per_key, recency=UPDATE_ORDERING_COLUMNS)
        self.silver.merge(
            get_latest_updates(batch_df, self.rules), keep_latest, batch_id
        )

    def read(self) -> DataFrame:
        return self.silver.read()


class StreamingGold(SilverUpserter):
    """Maintains Gold from the change feed, retracting cancelled orders and superseded values."""

    @property
    def gold(self) -> IncrementalGold:
        """The incrementally maintained Gold summary."""
        return IncrementalGold(self.silver, f"{self.folder}/gold-totals")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.gold.catch_up()

    def read(self) -> DataFrame:
        return self.gold.read()
