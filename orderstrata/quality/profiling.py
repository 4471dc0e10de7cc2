"""Profile raw data to help choose cleaning rules and thresholds."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    min_by,
    spark_partition_id,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField

from orderstrata.functions.dates import parse_date_strict
from orderstrata.functions.text import standardise_text, format_mask

_SKETCH_MERGE_GROUPS = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null, blank and exact distinct counts, range and max length.

    A single shuffle computes value counts for all columns; the statistics are derived from those.
    """
    # In each result row, only the column it was grouped by can be non-null.
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        count("*").alias("_rows")
    )
    row_count = expr(f"coalesce(sum(_rows), 0) div {len(df.columns)}")
    profiles = array(*(_column_profile(field, row_count) for field in df.schema))
    return value_counts.agg(profiles.alias("profiles")).select(inline("profiles"))


def _column_profile(field: StructField, row_count: Column) -> Column:
    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_rows"))), lit(0))

    value = col(field.name)
    text = value if isinstance(field.dataType, StringType) else lit(None).cast("string")
    return struct(
        lit(field.name).alias("column_name"),
        row_count.alias("row_count"),
        (row_count - count_rows_where(value.isNotNull())).alias("null_count"),
        count_rows_where(trim(text) == "").alias("blank_count"),
        count(value).alias("distinct_count"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        F.max(length(text)).alias("max_length"),
    )


def find_unparseable_dates(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Find date formats that cleaning parses as null, with a row count and an example for each."""
    text = col(column)
    return (
        df.filter(text.isNotNull() & parse_date_strict(text).isNull())
        .groupBy(column)
        .count()
        .groupBy(format_mask(text).alias("shape"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_values"),
            F.min(text).alias("example"),
        )
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find text values with multiple spellings and report the most frequent spelling of each."""
    spelling_counts = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .count()
    )
    return (
        spelling_counts.groupBy(
            "column_name", standardise_text("spelling").alias("standard_value")
        )
        .agg(
            count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
            min_by("spelling", struct(-col("count"), "spelling")).alias(
                "usual_spelling"
            ),
            (F.sum("count") - F.max("count")).alias("other_rows"),
        )
        .filter(col("spelling_count") > 1)
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find non-null values that occur in at least ``min_share`` of rows, with approximate counts.

    Exact counts would shuffle every distinct id, so a single pass builds a fixed-size frequent-items
    sketch per column instead. The sketch never undercounts, so no hot key is missed, and it
    overcounts by less than a third of ``min_share``.
    """
    max_items_tracked = lit(ceil(10 / min_share))
    top_k = lit(ceil(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("text"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        df.select(*(col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "text")
        # Merge the per-partition sketches in two stages so no single task receives all of them.
        .groupBy("column_name", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), frequent_items.alias("frequent"))
        .select(
            "rows", "column_name", inline("frequent").alias("key_value", "approx_rows")
        )
        .filter(col("key_value").isNotNull())
        .filter(col("approx_rows") / col("rows") >= min_share)
        .drop("rows")
    )
