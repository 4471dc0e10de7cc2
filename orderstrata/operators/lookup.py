"""Skew-safe joins to lookup tables.

A lookup has few rows per key, usually one, and may grow with the data. Small lookups are broadcast.
Large ones use a shuffle join, with each hot key salted in proportion to its row count to spread it
across tasks. Joins are null-safe, matching how the aggregations that build lookups treat null keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from orderstrata.sources.workspace import materialise

# In-memory size. File size is a poor proxy, because repeated strings compress very well.
MAX_BROADCAST_BYTES = 32 * 1024**2

# A key gets one salt per 1/_MIN_PARTS of all rows, or more when there are many shuffle partitions.
_MIN_PARTS = 4096
_PARTS_PER_TASK = 4
_SAMPLED_SHARE = 0.01


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, materialising the lookup first to measure its size.

    Args:
        how: Join type: ``inner``, ``left``, ``semi`` or ``anti``.
        salt: Whether to detect and salt hot keys, which costs an extra scan of ``rows``. Not
            needed when the join keys are unique.
    """
    observation = Observation()
    materialised = materialise(
        lookup.observe(observation, _estimate_memory_bytes(lookup)), "lookup"
    )
    if observation.get["bytes"] <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(materialised), keys, how)
    return (_join_salted if salt else join_null_safe)(rows, materialised, keys, how)


def join_stored_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that is already materialised to files."""
    if lookup.agg(_estimate_memory_bytes(lookup)).first().bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    return _join_salted(rows, lookup, keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Cast so that equal keys have the same hash even when the lookup's types are wider.
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
    hot_keys = broadcast(_hot_key_salt_counts(rows.select(key_hash.alias("_digest"))))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, key_hash == col("_digest"), "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_digest", "_salts")

    # Unlike a random salt, a hash is deterministic across task retries. Including the partition id
    # also spreads out exact duplicates.
    salted_rows = add_salt(
        rows, pmod(F.hash(*_hashable_columns(rows), spark_partition_id()), num_salts)
    )
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted_rows, salted_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _hot_key_salt_counts(key_hashes: DataFrame) -> DataFrame:
    """Estimate the salt count (``_salts``) for each hot key. This only affects partitioning.

    Each hot key accounts for more than ``1 / num_parts`` of the rows, so there are fewer than
    ``num_parts`` hot keys regardless of table size.
    """
    num_partitions = int(
        key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_parts = max(_MIN_PARTS, _PARTS_PER_TASK * num_partitions)
    counts = materialise(
        key_hashes.sample(_SAMPLED_SHARE, seed=0).groupBy("_digest").count(), "keys"
    )
    fraction = col("count") / counts.agg(F.sum("count")).scalar()
    num_salts = ceil(least(fraction * num_parts, col("count") / _SAMPLED_SHARE)).cast(
        "int"
    )
    candidates = counts.filter(col("count") > 1).select(
        "_digest", num_salts.alias("_salts")
    )
    return candidates.filter(col("_salts") > 1)


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, casting any that contain a map to string, as Spark cannot hash maps."""
    return [
        col(name).cast("string") if "map<" in dtype else col(name)
        for name, dtype in rows.dtypes
    ]


def _estimate_memory_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the size of ``rows`` in a hash table, in bytes."""
    lengths = (
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = sum(lengths, lit(32 + 8 * len(rows.columns)).cast("long"))
    return coalesce(F.sum(row_bytes), lit(0)).alias("bytes")
