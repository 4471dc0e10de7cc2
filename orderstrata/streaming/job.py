"""Base class and helpers for the streaming jobs.

Duplicates and corrections can arrive weeks late, so no watermark can safely expire order state.
The jobs therefore keep state in Parquet tables (see ``sources.versioned``) instead of Spark's state
store. This also lets each micro-batch pre-aggregate hot keys before the shuffle, and makes the
state queryable. Tables are versioned by batch ID, so a batch that Spark replays after a restart is
applied exactly once.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.sources.versioned import Buckets
from orderstrata.sources.workspace import work_scope


def start_writer(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if it is None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to tables.

    The job's tables and checkpoint are both stored in ``folder``. Starting a job on a previously
    used folder resumes from that checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: BusinessRules = STANDARD_RULES,
        buckets: Buckets = Buckets(),
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.buckets = buckets

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent when the latest batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        writer = stream_df.writeStream.foreachBatch(self._process_and_tidy)
        return start_writer(writer, f"{self.folder}/checkpoint", every)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch and delete its work folders so long-running jobs don't fill storage."""
        with work_scope(self.spark):
            self.process(batch_df, batch_id)
