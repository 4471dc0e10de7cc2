"""Completeness checks for orders lost or altered upstream, which row-level checks cannot detect."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from orderstrata.functions.text import differing_fields, first_matching_label
from orderstrata.operators.running import RangePartitionedWindow
from orderstrata.rules import CANCELLED, COMPLETED, PENDING, PLACEHOLDER_ORDER_IDS
from orderstrata.schemas import ORDER_COLUMNS


def find_id_gaps(
    df: DataFrame,
    key: str = "order_id",
    placeholders: Collection[int] = PLACEHOLDER_ORDER_IDS,
) -> DataFrame:
    """Return the ranges of missing ids between the minimum and maximum ``key``.

    If the source assigns consecutive ids, the gaps are exactly the lost orders. ``placeholders``
    are sentinel values for an unknown id and are excluded from the sequence.
    """
    non_null_ids = df.select(col(key).alias("id")).dropna()
    ids = non_null_ids.filter(~col("id").isin(list(placeholders))).distinct()
    id_window = RangePartitionedWindow.of(ids, ["id"]).running(
        maxima_before={"previous": col("id")}
    )
    # Cast to decimal because the difference between two 64-bit ids can overflow a long.
    gap_size = col("id").cast("decimal(19,0)") - col("previous") - 1
    return id_window.rows.filter(gap_size > 0).select(
        (col("previous") + 1).alias("first_missing"),
        (col("id") - 1).alias("last_missing"),
        gap_size.cast("decimal(20,0)").alias("missing_ids"),
    )


def find_mismatched_orders(
    silver: DataFrame, reference_df: DataFrame, *batch_columns: str
) -> DataFrame:
    """Reconcile ``silver`` against ``reference_df``, the Silver table of another source.

    Returns one row per mismatch. ``finding`` is ``missing``, ``different`` or ``settled``. The last
    is harmless: a pending order is completed or cancelled in the reference and otherwise identical.
    Net revenue from both sides is included to show the impact. Orders found only in the reference
    are ignored, as it may cover a longer period. ``batch_columns`` identify batches of ``silver``.
    """
    order_struct = struct(*ORDER_COLUMNS, "net_revenue")
    actual = col("found")
    reference = col("recorded")
    differing_columns = differing_fields(actual, reference, ORDER_COLUMNS)
    is_settled = (actual["status"] == PENDING) & reference["status"].isin(
        COMPLETED, CANCELLED
    )
    finding = first_matching_label(
        {
            "missing": reference.isNull(),
            "settled": is_settled & (differing_columns == "status"),
            "different": lit(True),
        }
    )
    return (
        silver.select(*batch_columns, "order_id", order_struct.alias("found"))
        .join(
            reference_df.select("order_id", order_struct.alias("recorded")),
            "order_id",
            "left",
        )
        .filter(~actual.eqNullSafe(reference))
        .select(
            *batch_columns,
            "order_id",
            finding.alias("finding"),
            when(reference.isNotNull(), differing_columns).alias("differing_columns"),
            actual["net_revenue"].alias("net_revenue"),
            reference["net_revenue"].alias("recorded_net_revenue"),
        )
    )
