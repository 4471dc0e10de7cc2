"""Running aggregates over a whole table, or over groups of any size.

A standard window processes each group, or the whole table, in a single task. Here the rows are
range partitioned by the sort order, so a large group spans many partitions. Each partition computes
its own window, then combines it with the group's aggregates from preceding partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from orderstrata.sources.workspace import materialise

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RangePartitionedWindow:
    """A window over range-partitioned rows. Create one with ``of``, then call ``running``."""

    sliced: DataFrame
    group: str
    order_by: Sequence[Column | str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        partition_by: str | None = None,
    ) -> Self:
        """Range partition ``rows``. ``order_by`` must have no ties within a group.

        The result is materialised, because Spark resamples range bounds each time it plans them.
        """
        if partition_by is None:
            rows = rows.withColumn("_all", lit(0))
            partition_by = "_all"
        partitioned = rows.repartitionByRange(partition_by, *order_by)
        materialised = materialise(
            partitioned.withColumn("_slice", spark_partition_id()), "slices"
        )
        return cls(materialised, partition_by, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with the running aggregates added so far, without internal columns."""
        return self.sliced.drop("_slice", "_all")

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima_before: Mapping[str, Column] | None = None,
    ) -> Self:
        """Add running aggregate columns, named by the mapping keys.

        Args:
            sums: Non-null expressions for a running sum per group, including the current row.
            maxima_before: Expressions for a running maximum per group, excluding the current row.
        """
        sums, maxima = sums or {}, maxima_before or {}
        window = Window.partitionBy(self.group, "_slice").orderBy(*self.order_by)
        carry = col("_carry")
        columns = {
            name: F.sum(expr).over(window.rowsBetween(*_CUMULATIVE_FRAME))
            + coalesce(carry[name], lit(0))
            for name, expr in sums.items()
        } | {
            name: greatest(
                F.max(expr).over(window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
                carry[name],
            )
            for name, expr in maxima.items()
        }
        conditions = [
            col("_slice") == carry["_slice"],
            col(self.group).eqNullSafe(carry[self.group]),
        ]
        joined = self.sliced.join(
            broadcast(self._carries(sums, maxima)), conditions, "left"
        )
        return replace(self, sliced=joined.withColumns(columns).drop("_carry"))

    def _carries(
        self, sums: Mapping[str, Column], maxima: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the aggregates that each group carries over from preceding partitions.

        Only a partition's last group can continue into the next, so there are at most two rows per
        partition. The size depends on the shuffle partition count rather than the data volume, so
        the result is safe to broadcast.
        """
        boundary_rows = (
            self.sliced if self.group == "_all" else self._rows_of_last_groups()
        )
        partition_aggs = boundary_rows.groupBy(self.group, "_slice").agg(
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
            *(F.max(expr).alias(name) for name, expr in maxima.items()),
        )
        preceding = (
            Window.partitionBy(self.group)
            .orderBy("_slice")
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        carry = struct(
            self.group,
            "_slice",
            *(F.sum(name).over(preceding).alias(name) for name in sums),
            *(F.max(name).over(preceding).alias(name) for name in maxima),
        )
        return partition_aggs.select(carry.alias("_carry"))

    def _rows_of_last_groups(self) -> DataFrame:
        last_groups = self.sliced.groupBy("_slice").agg(
            F.max(self.group).alias("_last")
        )
        is_last = col(self.group).eqNullSafe(col("_last"))
        return self.sliced.join(broadcast(last_groups.select("_last")), is_last, "semi")
