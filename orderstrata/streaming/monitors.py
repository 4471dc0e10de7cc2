"""Live reports on the change feed: activity, data quality and overdue orders."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, to_date, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    TimestampNTZType,
)

from orderstrata.changes.feed import clean_timestamped_updates
from orderstrata.functions.dates import hour_start
from orderstrata.functions.money import total_amount
from orderstrata.functions.text import first_matching_label
from orderstrata.operators.cleaning import INVALID_STATUS, invalid_reason
from orderstrata.operators.lookup import join_lookup
from orderstrata.operators.running import RangePartitionedWindow
from orderstrata.operators.silver import with_revenue
from orderstrata.operators.survivors import (
    latest_row_per_key,
    least_row_per_key,
    repeat_rows,
)
from orderstrata.rules import CANCELLED, COMPLETED, PENDING
from orderstrata.schemas import (
    ORDER_AMOUNT_TYPE,
    ORDER_UPDATE_SCHEMA,
    TOTAL_AMOUNT_TYPE,
    record,
)
from orderstrata.sources.versioned import AppendTable, Buckets, UpsertTable
from orderstrata.sources.workspace import cached
from orderstrata.streaming.job import StreamJob

ACCEPTED = "accepted"
REPEATED = "repeated"

_DAYS_PER_BUCKET = 32

_ACTIVITY_GROUP_SCHEMA = record(
    hour_start=TimestampNTZType(), country=StringType(), status=StringType()
)
_COUNTED_UPDATE_SCHEMA = record(
    _ACTIVITY_GROUP_SCHEMA, update_id=LongType(), net_revenue=ORDER_AMOUNT_TYPE
)
_ACTIVITY_SCHEMA = record(
    _ACTIVITY_GROUP_SCHEMA, update_count=LongType(), update_value=TOTAL_AMOUNT_TYPE
)
_VERDICT_COUNT_SCHEMA = record(
    sent_date=DateType(), verdict=StringType(), row_count=LongType()
)
_STATUS_EVENT_SCHEMA = record(
    order_id=LongType(), updated_at=TimestampNTZType(), settles=BooleanType()
)
_PENDING_INTERVAL_SCHEMA = record(
    order_id=LongType(),
    pending_since=TimestampNTZType(),
    settled_at=TimestampNTZType(),
    last_updated_at=TimestampNTZType(),
    batch_id=LongType(),
)


class HourlyActivity(StreamJob):
    """Aggregates the count and value of valid updates by hour, country and status.

    Each update is counted once, in its event-time hour, regardless of how late it arrives.
    """

    @property
    def counted(self) -> AppendTable:
        """The updates already counted, used to deduplicate across batches."""
        buckets = replace(self.buckets, key="update_id")
        return AppendTable(
            self.spark, f"{self.folder}/counted", _COUNTED_UPDATE_SCHEMA, buckets
        )

    @property
    def activity(self) -> UpsertTable:
        """The aggregate table, with one row per hour, country and status."""
        buckets = Buckets("unix_date(date(hour_start))", _DAYS_PER_BUCKET)
        keys = _ACTIVITY_GROUP_SCHEMA.fieldNames()
        return UpsertTable(
            self.spark, f"{self.folder}/activity", _ACTIVITY_SCHEMA, buckets, keys
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            clean_timestamped_updates(batch_df, self.rules)
            .withColumn("hour_start", hour_start(col("updated_at")))
            .select(*_COUNTED_UPDATE_SCHEMA.fieldNames())
            .distinct()
        )
        self.counted.append_new(updates_df, "update_id", batch_id)
        new_df = self.counted.added_in(batch_id).withColumns(
            {"update_count": lit(1), "update_value": col("net_revenue")}
        )
        self.activity.merge(
            self._add_up(new_df, self.activity.keys), self._add_up, batch_id
        )

    def read(self) -> DataFrame:
        return self.activity.read()

    @staticmethod
    def _add_up(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("update_count").alias("update_count"),
            total_amount("update_value").alias("update_value"),
        )


class QualityMonitor(StreamJob):
    """Quarantines bad updates without failing the stream, and keeps daily counts by verdict."""

    @property
    def accepted(self) -> AppendTable:
        """The updates that passed validation, stored unmodified."""
        buckets = replace(self.buckets, key="update_id")
        return AppendTable(
            self.spark, f"{self.folder}/accepted", ORDER_UPDATE_SCHEMA, buckets
        )

    @property
    def quarantine(self) -> AppendTable:
        """The rejected rows, stored unmodified with their ``verdict``."""
        schema = record(ORDER_UPDATE_SCHEMA, verdict=StringType())
        return replace(self.accepted, path=f"{self.folder}/quarantine", schema=schema)

    @property
    def counts(self) -> UpsertTable:
        """The row counts by ``sent_date`` and ``verdict``."""
        buckets = Buckets("unix_date(sent_date)", _DAYS_PER_BUCKET)
        keys = ("sent_date", "verdict")
        return UpsertTable(
            self.spark, f"{self.folder}/counts", _VERDICT_COUNT_SCHEMA, buckets, keys
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("verdict") == ACCEPTED
        with cached(self._with_verdicts(batch_df, batch_id)) as checked_df:
            self.accepted.append(checked_df.filter(is_accepted), batch_id)
            self.quarantine.append(
                repeat_rows(checked_df.filter(~is_accepted), "row_count"), batch_id
            )
            dated_df = checked_df.withColumn("sent_date", to_date("sent_at"))
            self.counts.merge(
                self._add_up(dated_df, self.counts.keys), self._add_up, batch_id
            )

    def read(self) -> DataFrame:
        return self.counts.read()

    def _with_verdicts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Label each update with a ``verdict`` and the ``row_count`` that verdict applies to.

        A redelivered update is an exact duplicate, so duplicates are counted before the shuffle
        and only one row per update is compared with earlier batches.
        """
        reason = invalid_reason(self.rules.valid_statuses)
        verdict = first_matching_label(
            {
                REPEATED: col("is_known"),
                "null_key": reason != INVALID_STATUS,
                INVALID_STATUS: reason == INVALID_STATUS,
                "negative_revenue": col("net_revenue") < 0,
                ACCEPTED: lit(True),
            }
        )
        verdict_counts = stack(
            lit(2), verdict, lit(1).cast("long"), lit(REPEATED), col("sendings") - 1
        )
        deduplicated_df = least_row_per_key(
            batch_df, ["update_id"], sendings=count("*")
        )
        return (
            with_revenue(deduplicated_df, self.rules)
            .join(self._known_updates(batch_df, batch_id), "update_id", "left")
            .select(*batch_df.columns, verdict_counts.alias("verdict", "row_count"))
            .filter(col("row_count") > 0)
        )

    def _known_updates(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the unique IDs of earlier updates in the same buckets as this batch."""
        rejected_df = self.quarantine.near(batch_df, before=batch_id).filter(
            col("verdict") != REPEATED
        )
        return (
            self.accepted.near(batch_df, before=batch_id)
            .unionByName(rejected_df.drop("verdict"))
            .select("update_id", lit(True).alias("is_known"))
        )

    @staticmethod
    def _add_up(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("row_count").alias("row_count"))


class OverdueOrderMonitor(StreamJob):
    """Tracks orders that were not completed or cancelled in time after first becoming pending.

    Deadlines are checked against event time: the latest ``updated_at`` seen. An order with no
    further updates becomes overdue once event time passes its deadline, and a late-arriving update
    can clear that status.
    """

    @property
    def events(self) -> AppendTable:
        """All pending and settlement events, kept because a late update can make any relevant."""
        return AppendTable(
            self.spark, f"{self.folder}/events", _STATUS_EVENT_SCHEMA, self.buckets
        )

    @property
    def waits(self) -> UpsertTable:
        """The start and end of each order's pending interval, with one row per order."""
        return UpsertTable(
            self.spark, f"{self.folder}/waits", _PENDING_INTERVAL_SCHEMA, self.buckets
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        status = col("status")
        events_df = (
            clean_timestamped_updates(batch_df, self.rules)
            .filter(status.isin(PENDING, COMPLETED, CANCELLED))
            .select("order_id", "updated_at", (status != PENDING).alias("settles"))
        )
        self.events.append(events_df.distinct(), batch_id)

        new_df = self.events.added_in(batch_id)
        order_ids_df = new_df.select("order_id").distinct()
        history_df = join_lookup(
            self.events.near(new_df, before=batch_id), order_ids_df, ["order_id"]
        )
        intervals_df = _compute_pending_intervals(
            new_df.unionByName(history_df).distinct()
        )
        self.waits.merge(
            intervals_df.withColumn("batch_id", lit(batch_id).cast("long")),
            partial(latest_row_per_key, recency=["batch_id"]),
            batch_id,
        )

    def read(self, allowed: timedelta = timedelta(hours=72)) -> DataFrame:
        """Return the orders, settled or not, whose time pending exceeds ``allowed``."""
        intervals_df = self.waits.read()
        max_event_time = intervals_df.agg(F.max("last_updated_at")).scalar()
        return (
            intervals_df.withColumn("due_at", col("pending_since") + allowed)
            .filter(coalesce("settled_at", max_event_time) > col("due_at"))
            .select("order_id", "pending_since", "due_at", "settled_at")
        )


def _compute_pending_intervals(events_df: DataFrame) -> DataFrame:
    """Return each order's first pending timestamp and its first settlement at or after that."""
    event_time = col("updated_at")
    is_settlement = col("settles")
    window = RangePartitionedWindow.of(
        events_df, ["updated_at", "settles"], partition_by="order_id"
    )
    return (
        window.running(maxima_before={"was_pending": ~is_settlement})
        .rows.groupBy("order_id")
        .agg(
            F.min(when(~is_settlement, event_time)).alias("pending_since"),
            F.min(when(is_settlement & col("was_pending"), event_time)).alias(
                "settled_at"
            ),
            F.max(event_time).alias("last_updated_at"),
        )
    )
