"""Deterministic deduplication that keeps one whole row per key.

Rows are compared column by column, with nulls first and strings in binary order. The result is
independent of row order and partitioning, so a recomputed task produces the same output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderstrata.operators.sieve import split_by_digest_bloom_filter
from orderstrata.sources.workspace import materialise

_DEDUPE_SALT_BUCKETS = 64
_FINAL_PASS_SALT = -1

_COPIES_PER_CHUNK = 10_000


def least_row_per_key(
    rows: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the minimum row per key, comparing non-key columns in schema order.

    Partial aggregation reduces each key to one row per task before the shuffle, so hot keys do
    not cause skew. ``extra_aggs`` are additional aggregates computed for each key.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    return _select_row_per_key(rows, keys, F.min(struct(*value_columns)), extra_aggs)


def latest_row_per_key(
    rows: DataFrame, keys: Sequence[str], recency: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the latest row per key, ordered by the ``recency`` columns. Nulls sort as oldest."""
    value_columns = [name for name in rows.columns if name not in (*keys, *recency)]
    return _select_row_per_key(
        rows, keys, F.max(struct(*recency, *value_columns)), extra_aggs
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into unique-key rows and duplicate candidates, which may include false positives.

    Duplicates are rare, so counting keys first avoids a costly full-row comparison for most rows.
    The count shuffles only key hashes. ``rows`` must return the same data on every evaluation.
    """
    counts = rows.groupBy(xxhash64(*keys).alias("digest")).count()
    candidates, unique_rows = split_by_digest_bloom_filter(
        rows, counts.filter(col("count") > 1), keys
    )
    return unique_rows, candidates


def split_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split into the first row per key by ``order_by`` and the duplicates, including exact copies.

    Rows are ranked within salted buckets of their input partition, then each bucket's top row is
    ranked in a final pass. No window holds more rows of a hot key than one input partition did.
    """
    unique_rows, candidates = split_duplicate_candidates(rows, keys)
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order_by)) == 1
    )
    salt = spark_partition_id() * _DEDUPE_SALT_BUCKETS + pmod(
        F.hash(*rows.columns), lit(_DEDUPE_SALT_BUCKETS)
    )
    flagged = materialise(
        candidates.withColumn("_heat", salt)
        .withColumn("_heat", when(is_first, _FINAL_PASS_SALT).otherwise(col("_heat")))
        .withColumn("_survives", is_first & (col("_heat") == _FINAL_PASS_SALT)),
        "repeats",
    )
    first_rows = flagged.filter("_survives").select(*rows.columns)
    return unique_rows.unionByName(first_rows), flagged.filter("NOT _survives").select(
        *rows.columns
    )


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value. A row's copies may span multiple tasks."""
    chunk_start = col("_first_copy")
    count = col(count_column)
    chunk_end = least(chunk_start + _COPIES_PER_CHUNK - 1, count)
    return (
        rows.filter(count > 0)
        .withColumn(
            "_first_copy", explode(sequence(lit(1), count, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", explode(sequence(chunk_start, chunk_end)))
        .select(*rows.columns)
    )


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: dict[str, Column]
) -> DataFrame:
    aggregated = rows.groupBy(*keys).agg(
        row_agg.alias("_row"), *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    columns = [
        name if name in keys else col("_row")[name].alias(name) for name in rows.columns
    ]
    return aggregated.select(*columns, *extra_aggs)
