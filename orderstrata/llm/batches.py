"""Helpers for running NumPy code on small chunks of text inside Spark tasks."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    floor,
    lit,
    spark_partition_id,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Sequence]

# Sized so that a chunk's arrays fit in the CPU cache. A text is never split across chunks.
_CHUNK_BYTES = 2**17
_HASHES_PER_FLUSH = 2**21

_FIXED_POINT_SCALE = 2**32
_VALUES_PER_BLOCK = 1024
_PARTITIONS_PER_SUBTOTAL = 256


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, as expected by ``iter_text_chunks``."""
    return col(name).cast("binary").alias(name)


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield chunks of decoded texts in order. Null becomes empty; invalid UTF-8 becomes U+FFFD."""
    chunk, size = [], 0
    for text in texts:
        encoded = text.as_py() or b""
        chunk.append(encoded.decode(errors="replace"))
        size += len(encoded)
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_partition_chunks(batches: Batches) -> Iterator[list[str]]:
    """Apply ``iter_text_chunks`` to every record batch in a partition."""
    for batch in batches:
        yield from iter_text_chunks(batch["text"])


def rebatch_arrays(arrays: Iterable[np.ndarray], min_rows: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``min_rows`` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_rows += len(array)
        if buffered_rows >= min_rows:
            yield np.concatenate(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield np.concatenate(buffer)


def apply_text_udf(
    chunk_fn: Callable[[list[str]], Columns], schema_ddl: str, name: str = "text"
) -> Column:
    """Apply ``chunk_fn`` to text chunks in an Arrow UDF, returning a ``schema_ddl`` struct."""
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def process_chunks(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(chunk_fn(chunk), schema)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return process_chunks(col(name).cast("binary"))


def count_hashes(
    docs_df: DataFrame, hash_fn: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each ``hash`` in all texts, pre-aggregating before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        for hashes in rebatch_arrays(
            map(hash_fn, iter_partition_chunks(batches)), _HASHES_PER_FLUSH
        ):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["hash", "count"]
            )

    partial_df = docs_df.select(text_bytes()).mapInArrow(
        count_partition, "hash long, count long"
    )
    return partial_df.groupBy("hash").agg(F.sum("count").alias("count"))


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Compute an array of the given ``shape`` per partition and return the element-wise sum.

    Arrays are split into blocks and summed in parallel by a two-stage aggregation. Fixed-point
    arithmetic makes the result independent of task completion order. Sums must stay below 2**31.
    """
    size = math.prod(shape)
    num_blocks = math.ceil(size / _VALUES_PER_BLOCK)

    def compute_blocks(batches: Batches) -> Batches:
        values = np.zeros((num_blocks, _VALUES_PER_BLOCK), np.int64)
        values.flat[:size] = np.rint(partition_fn(batches) * _FIXED_POINT_SCALE)
        if values.any():
            yield pa.record_batch(
                {"block": np.arange(num_blocks), "values": list(values)}
            )

    elementwise_sum = aggregate(
        collect_list("values"),
        array_repeat(lit(0).cast("long"), _VALUES_PER_BLOCK),
        lambda acc, partial: zip_with(acc, partial, lambda x, y: x + y),
    ).alias("values")
    totals_df = (
        df.mapInArrow(compute_blocks, "block long, values array<long>")
        .withColumn("subtotal", floor(spark_partition_id() / _PARTITIONS_PER_SUBTOTAL))
        .groupBy("block", "subtotal")
        .agg(elementwise_sum)
        .groupBy("block")
        .agg(elementwise_sum)
    )
    total = np.zeros((num_blocks, _VALUES_PER_BLOCK))
    for block, values in totals_df.collect():
        total[block] = values
    return total.flat[:size].reshape(shape) / _FIXED_POINT_SCALE
