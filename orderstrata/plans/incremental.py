"""Apply incremental updates to the Silver and Gold layers without a full rebuild."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, lit, when
from pyspark.sql.types import LongType, StringType

from orderstrata.functions.money import total_amount
from orderstrata.functions.text import first_matching_label
from orderstrata.operators.gold import (
    GOLD_KEYS,
    completed_orders,
    with_average_order_value,
)
from orderstrata.operators.lookup import join_lookup
from orderstrata.operators.silver import (
    UPDATE_ORDERING_COLUMNS,
    get_latest_updates,
    silver_schema,
    to_silver,
)
from orderstrata.operators.survivors import latest_row_per_key
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import TOTAL_AMOUNT_TYPE, UPDATE_METADATA_SCHEMA, record
from orderstrata.sources.folders import list_entry_names, rename, touch
from orderstrata.sources.layers import (
    Layers,
    clear_gold_country,
    get_completion_time,
    country_partition_value,
    write_gold,
)
from orderstrata.sources.versioned import NO_VERSION, Buckets, UpsertTable
from orderstrata.sources.workspace import cached

log = logging.getLogger(__name__)

# Additive Gold measures that can be updated with signed deltas. The two non-null counts
# distinguish a sum over no values, which is null, from a sum of zero.
_ADDITIVE = record(
    order_count=LongType(),
    revenue=TOTAL_AMOUNT_TYPE,
    orders_with_revenue=LongType(),
    units=LongType(),
    orders_with_units=LongType(),
)
_TOTALS = record(record(**dict.fromkeys(GOLD_KEYS, StringType())), _ADDITIVE)
_TOTALS_BUCKETS = Buckets("hash(country)", span=1, count=4)

_PUBLISHED_MARKER = "_VERSION-"


class MergedSilver:
    """Silver table initialised from the order history and updated from the change feed.

    In addition to the Silver columns, each row has the ``update_id`` and ``updated_at`` of its
    source update, and a ``merge_action`` relative to the history: untouched, updated or inserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: BusinessRules = STANDARD_RULES,
        buckets: Buckets = Buckets(),
    ):
        schema = record(
            silver_schema(rules), UPDATE_METADATA_SCHEMA, merge_action=StringType()
        )
        self.table = UpsertTable(spark, path, schema, buckets)
        self.rules = rules

    def load_history(self, bronze: DataFrame) -> None:
        """Load the order history as the table's initial version."""
        null_metadata = {
            field.name: lit(None).cast(field.dataType)
            for field in UPDATE_METADATA_SCHEMA
        }
        history = to_silver(bronze, self.rules, count_first=True).withColumns(
            null_metadata
        )
        self.table.merge(
            history.withColumn("merge_action", lit("untouched")), _newest, version=0
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates. Stale, duplicate and invalid ones are ignored, so replays are idempotent."""
        latest_updates = get_latest_updates(updates, self.rules)
        self.table.merge(
            latest_updates.withColumn("merge_action", lit("inserted")), _newest
        )

    def read(self) -> DataFrame:
        """Read Silver as of the last completed merge."""
        return self.table.read()

    def compact(self) -> None:
        """Remove superseded rows and compact small files. Later merges are not affected."""
        self.table.compact()

    def describe(self) -> DataFrame:
        """Return a one-row summary of Silver: order counts, net revenue and physical row count."""
        totals = self.read().agg(
            count("*").alias("order_count"),
            count("update_id").alias("updated_orders"),
            total_amount("net_revenue").alias("net_revenue"),
        )
        return totals.withColumn(
            "stored_rows", self.table.stored_rows().agg(count("*")).scalar()
        )


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each order's latest row. History rows have no update ID, so any update supersedes them."""
    in_history = bool_or(col("merge_action") != "inserted")
    action = first_matching_label(
        {
            "untouched": col("update_id").isNull(),
            "updated": col("in_history"),
            "inserted": lit(True),
        }
    )
    latest = latest_row_per_key(
        rows, keys, UPDATE_ORDERING_COLUMNS, in_history=in_history
    )
    return latest.withColumn("merge_action", action)


@dataclass(frozen=True)
class IncrementalGold:
    """Gold summary of a Silver table, maintained incrementally as running totals under ``path``.

    A refresh reads only the rows changed by Silver's batches. It subtracts their old values from
    the totals, adds their new values, and writes only the groups that changed. Every step is safe
    to retry after a crash.
    """

    silver: UpsertTable
    path: str

    @property
    def totals(self) -> UpsertTable:
        """Running totals with one row per Gold group, using the Silver table's version numbers."""
        return UpsertTable(
            self.silver.spark, self.path, _TOTALS, _TOTALS_BUCKETS, GOLD_KEYS
        )

    def catch_up(self) -> None:
        """Refresh the totals to match the latest Silver version."""
        current_version = self.totals.latest_version()
        target_version = self.silver.latest_version()
        if current_version == target_version:
            return
        old_rows, new_rows = self.silver.changes(
            since=current_version, until=target_version
        )
        deltas = _add_up(
            _compute_gold_deltas(new_rows, 1).unionByName(
                _compute_gold_deltas(old_rows, -1)
            ),
            GOLD_KEYS,
        )
        has_changes = greatest(*(col(name) != 0 for name in _ADDITIVE.fieldNames()))
        self.totals.merge(deltas.filter(has_changes), _add_up, target_version)

    def read(self) -> DataFrame:
        """Read the Gold summary as of the last ``catch_up``."""
        return _totals_to_gold(self.totals.read())

    def publish(self, gold_path: str) -> None:
        """Refresh the totals, then overwrite the country partitions changed since the last publish.

        Partitions left without completed orders are cleared. A marker file in ``gold_path`` records
        the published version. If it is missing, as on the first call, Gold is written in full.
        """
        self.catch_up()
        spark = self.silver.spark
        latest_version = self.totals.latest_version()
        marker_prefix = f"{gold_path}/{_PUBLISHED_MARKER}"
        published_version = _get_published_version(spark, gold_path)
        if published_version is None:
            write_gold(self.read(), gold_path)
            touch(spark, f"{marker_prefix}{latest_version}")
        elif published_version < latest_version:
            _, changed = self.totals.changes(
                since=published_version, until=latest_version
            )
            _overwrite_country_partitions(changed, self.totals.read(), gold_path)
            rename(
                spark,
                f"{marker_prefix}{published_version}",
                f"{marker_prefix}{latest_version}",
            )


class IncrementalLayers:
    """Merged Silver and published Gold layers, kept in sync under one directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: BusinessRules = STANDARD_RULES,
        buckets: Buckets = Buckets(),
    ):
        paths = Layers.under(folder)
        self.silver = MergedSilver(spark, paths.silver, rules, buckets)
        self.totals = IncrementalGold(self.silver.table, f"{folder}/gold-totals")
        self.gold_path = paths.gold

    def has_history(self) -> bool:
        """Return whether Silver's initial version exists."""
        return self.silver.table.latest_version() != NO_VERSION

    def load_history(self, bronze: DataFrame) -> None:
        """Run the initial full load of Silver and Gold from the order history."""
        self.silver.load_history(bronze)
        self.totals.publish(self.gold_path)

    def apply(self, updates: DataFrame) -> None:
        """Merge ``updates`` into Silver and overwrite the affected Gold country partitions."""
        self.silver.merge(updates)
        self.totals.publish(self.gold_path)


def _get_published_version(spark: SparkSession, gold_path: str) -> int | None:
    if get_completion_time(spark, gold_path) is None:
        return None
    markers = (
        name
        for name in list_entry_names(spark, gold_path)
        if name.startswith(_PUBLISHED_MARKER)
    )
    return min(
        (int(name.removeprefix(_PUBLISHED_MARKER)) for name in markers), default=None
    )


def _overwrite_country_partitions(
    changed: DataFrame, totals: DataFrame, gold_path: str
) -> None:
    """Overwrite each country partition containing a ``changed`` group with data from ``totals``."""
    partition_value = country_partition_value().alias("folder")
    partitions = changed.select(partition_value).distinct()
    with cached(
        join_lookup(totals.select("*", partition_value), partitions, ["folder"], "semi")
    ) as affected:
        row_count = write_gold(
            _totals_to_gold(affected), gold_path, keep_other_countries=True
        )
        order_counts = affected.groupBy("folder").agg(
            F.sum("order_count").alias("orders")
        )
        # Spark can only clear a partition that is named explicitly. Countries rarely lose all orders.
        for empty_partition in order_counts.filter(
            col("orders") == 0
        ).toLocalIterator():
            clear_gold_country(totals.sparkSession, gold_path, empty_partition.folder)
    log.info("Refreshed %d rows of Gold.", row_count)


def _compute_gold_deltas(silver: DataFrame, sign: int) -> DataFrame:
    revenue = col("net_revenue")
    units = col("quantity").cast("long")
    return completed_orders(silver).select(
        *GOLD_KEYS,
        lit(sign).alias("order_count"),
        (coalesce(revenue, lit(0)) * sign).alias("revenue"),
        (revenue.isNotNull().cast("int") * sign).alias("orders_with_revenue"),
        (coalesce(units, lit(0)) * sign).alias("units"),
        (units.isNotNull().cast("int") * sign).alias("orders_with_units"),
    )


def _add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in _ADDITIVE
    )
    return rows.groupBy(*keys).agg(*sums)


def _totals_to_gold(totals: DataFrame) -> DataFrame:
    """Convert totals to Gold rows, dropping empty groups that the totals retain for change tracking."""
    return with_average_order_value(
        totals.filter(col("order_count") > 0).select(
            *GOLD_KEYS,
            when(col("orders_with_revenue") > 0, col("revenue")).alias("total_revenue"),
            when(col("orders_with_units") > 0, col("units")).alias("units_sold"),
            "order_count",
        )
    )
