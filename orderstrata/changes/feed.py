"""Reports on the change feed, where each row is the full state of an order after a change.

A placeholder id can heavily skew the feed, so these reports avoid putting all of an order's
updates in a single window partition.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from orderstrata.functions.dates import seconds_between
from orderstrata.operators.cleaning import clean_rows
from orderstrata.operators.running import RangePartitionedWindow
from orderstrata.operators.silver import (
    UPDATE_ORDERING_COLUMNS,
    get_latest_updates,
    to_silver,
    with_revenue,
)
from orderstrata.operators.survivors import latest_row_per_key
from orderstrata.rules import PENDING, STANDARD_RULES, BusinessRules
from orderstrata.schemas import TOTAL_AMOUNT_TYPE
from orderstrata.sources.layers import write_layer

_SECONDS_PER_HOUR = 3600


def clean_timestamped_updates(
    updates: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Clean the valid updates with a non-null ``updated_at`` and add revenue, keeping duplicates."""
    timestamped = updates.filter(col("updated_at").isNotNull())
    return with_revenue(clean_rows(timestamped, rules.valid_statuses), rules)


def build_silver_as_of(
    as_of: datetime,
    history: DataFrame,
    updates: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Build a Silver snapshot at ``as_of`` from the raw ``history`` and the subsequent change feed.

    This reproduces what a report showed at the time, before later corrections. ``update_id``
    identifies the update that a row came from, if any.

    Once the feed has sent its first update, the history is complete. For an earlier ``as_of``, only
    historical orders dated before that day are returned. The history records neither arrival times
    nor changes, so undated orders are then excluded and each order has its last recorded state.
    """
    sent_updates = updates.filter(
        col("sent_at") < lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    latest_updates = get_latest_updates(sent_updates, rules).drop("updated_at")
    has_feed_started = sent_updates.agg(count("*") > 0).scalar()
    base_orders = to_silver(history, rules).filter(
        has_feed_started | (col("order_date") < as_of.date())
    )
    unchanged_orders = base_orders.join(latest_updates, "order_id", "anti")
    return unchanged_orders.unionByName(latest_updates, allowMissingColumns=True)


def build_status_history(
    updates: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Build an SCD Type 2 order status history with ``valid_from``, ``valid_to`` and update counts.

    Updates are ordered by event time, not send time. Returning to an earlier status starts a new
    period, and an order's last period has a null ``valid_to``.
    """
    return _build_status_periods(updates, rules).drop("next_status")


def write_status_history(
    updates: DataFrame, path: str, rules: BusinessRules = STANDARD_RULES
) -> int:
    """Overwrite the table at ``path`` with the feed's status history and return the row count."""
    return write_layer(build_status_history(updates, rules), path)


def status_transitions(
    updates: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Count each status transition, with the mean and maximum hours spent in the prior status."""
    duration_seconds = seconds_between(col("valid_from"), col("valid_to"))
    return (
        _build_status_periods(updates, rules)
        .filter(col("next_status").isNotNull())
        .groupBy(
            col("status").alias("from_status"), col("next_status").alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            (avg(duration_seconds) / _SECONDS_PER_HOUR).alias("mean_hours"),
            (F.max(duration_seconds) / _SECONDS_PER_HOUR).alias("max_hours"),
        )
    )


def _build_status_periods(updates: DataFrame, rules: BusinessRules) -> DataFrame:
    status_updates = clean_timestamped_updates(updates, rules).select(
        "order_id", *UPDATE_ORDERING_COLUMNS, "status"
    )
    opens_period = ~col("status").eqNullSafe(col("previous.status"))
    numbered = (
        RangePartitionedWindow.of(
            status_updates.distinct(), UPDATE_ORDERING_COLUMNS, partition_by="order_id"
        )
        .running(maxima_before={"previous": struct(*UPDATE_ORDERING_COLUMNS, "status")})
        .running(sums={"period": opens_period.cast("long")})
        .rows
    )

    # An update that opens a period also closes the previous one, so explode it into both groups.
    closes_period = opens_period & (col("period") > 1)
    closing_flags = when(closes_period, lit([False, True])).otherwise(lit([False]))
    is_closing = col("closing")
    return (
        numbered.withColumn("closing", explode(closing_flags))
        .groupBy(
            "order_id",
            (col("period") - is_closing.cast("int")).cast("int").alias("period_no"),
        )
        .agg(
            F.min(when(~is_closing, col("status"))).alias("status"),
            F.min("updated_at").alias("valid_from"),
            F.min(when(is_closing, col("updated_at"))).alias("valid_to"),
            count_if(~is_closing).alias("update_count"),
            F.min(when(is_closing, col("status"))).alias("next_status"),
        )
    )


def pending_backlog(
    updates: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Compute known orders, pending orders and pending revenue at the end of each day with updates.

    Each order contributes only the delta from its previous end-of-day state. The totals are
    running sums of those deltas, aggregated to one row per day.
    """
    is_pending = col("status") == PENDING
    states = clean_timestamped_updates(updates, rules).select(
        "order_id",
        to_date("updated_at").alias("backlog_date"),
        *UPDATE_ORDERING_COLUMNS,
        is_pending.cast("long").alias("pending_orders"),
        coalesce(when(is_pending, col("net_revenue")), lit(0)).alias("pending_revenue"),
    )
    end_of_day_states = latest_row_per_key(
        states, ["order_id", "backlog_date"], UPDATE_ORDERING_COLUMNS
    )

    measures = ("known_orders", "pending_orders", "pending_revenue")
    order_window = Window.partitionBy("order_id").orderBy("backlog_date")
    date_window = Window.orderBy("backlog_date")
    return (
        end_of_day_states.withColumn("known_orders", lit(1))
        .withColumns(
            {name: col(name) - lag(name, 1, 0).over(order_window) for name in measures}
        )
        .groupBy("backlog_date")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(date_window) for name in measures})
        .withColumn("pending_revenue", col("pending_revenue").cast(TOTAL_AMOUNT_TYPE))
    )


def lateness_by_day(
    updates: DataFrame, late_after_seconds: int = _SECONDS_PER_HOUR
) -> DataFrame:
    """Count duplicate, late and out-of-order updates per send date."""
    delivery_counts = updates.groupBy(
        "order_id", "sent_at", "updated_at", "update_id"
    ).count()
    # Updates with the same sent_at sort oldest first, so they never mark each other out of order.
    deliveries = (
        RangePartitionedWindow.of(
            delivery_counts,
            ["sent_at", *UPDATE_ORDERING_COLUMNS],
            partition_by="order_id",
        )
        .running(maxima_before={"newest_sent": col("updated_at")})
        .rows
    )
    delay_seconds = seconds_between(col("updated_at"), col("sent_at"))
    is_out_of_order = col("order_id").isNotNull() & (
        col("newest_sent") > col("updated_at")
    )
    return deliveries.groupBy(to_date("sent_at").alias("sent_date")).agg(
        count("*").alias("update_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        count_if(delay_seconds > late_after_seconds).alias("late_updates"),
        F.max(delay_seconds).alias("max_delay_seconds"),
        count_if(is_out_of_order).alias("overtaken_updates"),
    )
