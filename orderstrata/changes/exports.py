"""Change detection between consecutive daily exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from orderstrata.functions.money import total_amount
from orderstrata.functions.text import differing_fields, first_matching_label
from orderstrata.operators.cleaning import clean_orders
from orderstrata.operators.gold import GOLD_KEYS, completed_orders
from orderstrata.operators.lookup import join_null_safe
from orderstrata.operators.silver import to_silver
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import ORDER_COLUMNS, TOTAL_AMOUNT_TYPE


def get_export_dates(exports: DataFrame) -> DataFrame:
    """Return the distinct export dates."""
    return exports.select("export_date").distinct()


def build_daily_silver(
    exports: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Build Silver independently for each export and return the results in one DataFrame."""
    return to_silver(exports, rules, within=["export_date"])


def build_export_calendar(exports: DataFrame) -> DataFrame:
    """Return each export's row count, the previous row count and the adjacent export dates.

    With at most one row per day, this is small enough for an unpartitioned window and a broadcast.
    """
    date_window = Window.orderBy("export_date")
    row_counts = exports.groupBy("export_date").agg(count("*").alias("export_rows"))
    return row_counts.withColumns(
        {
            "previous_export": lag("export_date").over(date_window),
            "previous_rows": lag("export_rows").over(date_window),
            "next_export": lead("export_date").over(date_window),
        }
    )


def join_previous_export(
    df: DataFrame, calendar: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair each key's values in an export (``new``) with those in the previous export (``old``).

    A side is null when the key is absent from it, and the first export produces no rows. This is
    equivalent to a full outer self-join but shuffles each row only once. ``df`` must have at most
    one row per export and key, which bounds the window partition size.
    """
    values = struct(
        *(name for name in df.columns if name not in ("export_date", *keys))
    )
    key_window = Window.partitionBy(*keys).orderBy("export_date")
    in_previous_export = lag("export_date").over(key_window) == col("previous_export")
    is_retained = lead("export_date").over(key_window).eqNullSafe(col("next_export"))
    paired = (
        df.join(broadcast(calendar), "export_date")
        .withColumn("new", values)
        .withColumns(
            {
                "old": when(in_previous_export, lag("new").over(key_window)),
                "stays": is_retained,
            }
        )
    )
    current_record = when(
        col("previous_export").isNotNull(), struct("export_date", "old", "new")
    )
    deletion_record = when(
        ~col("stays"),
        struct(
            col("next_export").alias("export_date"),
            col("new").alias("old"),
            lit(None).alias("new"),
        ),
    )
    return (
        paired.select(
            *keys, explode(array(current_record, deletion_record)).alias("pair")
        )
        .filter(col("pair").isNotNull())
        .select("pair.export_date", *keys, "pair.old", "pair.new")
    )


def detect_order_changes(
    exports: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return the cleaned orders added, removed or changed in each export."""
    old, new = col("old"), col("new")
    orders = clean_orders(
        exports.select("export_date", *ORDER_COLUMNS),
        rules.valid_statuses,
        ["export_date"],
    )
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull(), "changed": old != new}
    )
    changed_columns = differing_fields(
        old, new, [name for name in ORDER_COLUMNS if name != "order_id"]
    )
    return (
        join_previous_export(orders, build_export_calendar(exports), ["order_id"])
        .filter(~old.eqNullSafe(new))
        .select(
            "export_date",
            "order_id",
            change_type.alias("change_type"),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
            when(old != new, changed_columns).alias("changed_columns"),
        )
    )


def compute_restatements(
    exports: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return the Gold groups whose order count or revenue each export would change."""
    totals = (
        completed_orders(build_daily_silver(exports, rules))
        .groupBy("export_date", *GOLD_KEYS)
        .agg(count("*").alias("orders"), total_amount("net_revenue").alias("revenue"))
    )
    measures = [
        coalesce(col(side)[measure], lit(0)).alias(f"{side}_{measure}")
        for measure in ("orders", "revenue")
        for side in ("old", "new")
    ]
    revenue_change = (col("new_revenue") - col("old_revenue")).cast(TOTAL_AMOUNT_TYPE)
    return (
        join_previous_export(totals, build_export_calendar(exports), GOLD_KEYS)
        .select("export_date", *GOLD_KEYS, *measures)
        .withColumn("revenue_change", revenue_change)
        .filter((col("old_orders") != col("new_orders")) | (col("revenue_change") != 0))
    )


def compute_value_drift(exports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure drift in row count and in the given string columns since the previous export.

    ``share_shift`` is the total variation distance: 0 for identical value distributions, 1 for
    disjoint ones.
    """
    calendar = build_export_calendar(exports)
    value_counts = (
        exports.unpivot("export_date", list(columns), "column_name", "value")
        .groupBy("export_date", "column_name", "value")
        .count()
    )
    old_share = coalesce("old.count", lit(0)) / col("previous_rows")
    new_share = coalesce("new.count", lit(0)) / col("export_rows")
    return (
        join_previous_export(value_counts, calendar, ["column_name", "value"])
        .join(broadcast(calendar), "export_date")
        .groupBy("export_date", "column_name")
        .agg(
            count_if(col("old").isNull()).alias("new_values"),
            count_if(col("new").isNull()).alias("vanished_values"),
            (F.sum(F.abs(new_share - old_share)) / 2).alias("share_shift"),
            F.max(col("export_rows") / col("previous_rows")).alias("row_ratio"),
        )
    )


def summarise_order_occurrences(archive: DataFrame) -> DataFrame:
    """Return each order id's first and last export date and its export, row and raw version counts."""
    occurrences = (
        archive.groupBy("order_id", "export_date")
        .count()
        .groupBy("order_id")
        .agg(
            F.min("export_date").alias("first_export"),
            F.max("export_date").alias("last_export"),
            count("*").alias("export_count"),
            F.sum("count").alias("row_count"),
        )
    )
    distinct_versions = archive.select(*ORDER_COLUMNS).distinct()
    version_counts = distinct_versions.groupBy("order_id").agg(
        count("*").alias("version_count")
    )
    return join_null_safe(occurrences, version_counts, ["order_id"], "inner")
