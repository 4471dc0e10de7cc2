"""Pre-load validation of CSV input: headers, sizes, column types and malformed lines.

``files`` has one row per file, as returned by ``sources.landing.read_landed_files``, and file names
must be unique. ``lines`` has one row per line: ``file_name``, ``line_no`` and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    min_by,
    nullif,
    nvl2,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
)

from orderstrata.functions import csv_text
from orderstrata.functions.dates import parse_date_strict
from orderstrata.functions.text import first_matching_label, is_full_match
from orderstrata.operators.lookup import join_lookup
from orderstrata.schemas import ORDER_COLUMNS
from orderstrata.sources.landing import header_names, parse_landed_records
from orderstrata.sources.order_csv import parse_order_lines, unparseable_number_flags
from orderstrata.sources.workspace import materialise

_TYPE_PRECEDENCE = ["int", "bigint", "decimal", "double", "date", "string"]
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL_INTEGER_PATTERN = "[+-]?[0-9]{1,38}"


def validate_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with the order columns, ignoring case and padding."""
    actual = col("names")
    expected = lit(list(ORDER_COLUMNS))

    def is_unexpected(name: Column, index: Column) -> Column:
        return ~name.isin(*ORDER_COLUMNS) | (array_position(actual, name) <= index)

    verdict = first_matching_label(
        {
            "empty": size(actual) == 0,
            "missing_columns": size("missing") > 0,
            "extra_columns": size("unexpected") > 0,
            "reordered": actual != expected,
            "exact": lit(True),
        }
    )
    return (
        files.withColumn("names", header_names(col("file_text")))
        .withColumn("missing", array_except(expected, actual))
        .withColumn("unexpected", F.filter(actual, is_unexpected))
        .select(
            "file_name",
            array_join("missing", ",").alias("missing_columns"),
            array_join("unexpected", ",").alias("unexpected_columns"),
            verdict.alias("verdict"),
        )
    )


def file_metrics(files: DataFrame) -> DataFrame:
    """Count columns, rows and ragged rows per file, and link duplicate files to their original.

    Files are compared by SHA-256, so their text is read once and never shuffled.
    """
    text = col("file_text")
    field_counts = col("widths")
    column_count = coalesce(get(field_counts, 0), lit(0))
    metrics = files.withColumn(
        "widths",
        transform(
            csv_text.split_records(text), lambda line: size(csv_text.fields(line))
        ),
    ).select(
        "file_name",
        "landed_at",
        sha2(text, 256).alias("digest"),
        column_count.alias("column_count"),
        greatest(size(field_counts) - 1, lit(0)).cast("long").alias("row_count"),
        size(array_remove(field_counts, column_count))
        .cast("long")
        .alias("ragged_rows"),
    )
    metrics = materialise(metrics, "file-metrics")
    duplicate_digests = (
        metrics.filter(col("row_count") > 0)
        .groupBy("digest")
        .agg(
            min_by("file_name", struct("landed_at", "file_name")).alias("original"),
            count("*").alias("sendings"),
        )
        .filter(col("sendings") > 1)
    )
    return join_lookup(metrics, duplicate_digests, ["digest"], "left").select(
        "file_name",
        "column_count",
        "row_count",
        "ragged_rows",
        nullif("original", col("file_name")).alias("copy_of"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header field."""
    text = col("text")
    is_header = col("record_no") == 0
    group_keys = ["file_name", "column_no"]
    type_counts = (
        parse_landed_records(files)
        .select(
            "file_name",
            "record_no",
            posexplode_outer("fields").alias("position", "field"),
        )
        .withColumns(
            {"column_no": col("position") + 1, "text": csv_text.unquote(col("field"))}
        )
        .groupBy(
            *group_keys,
            when(is_header, text).alias("name"),
            when(~is_header & (text != ""), _narrowest_type_index(text)).alias(
                "type_no"
            ),
        )
        .count()
    )
    # Numeric types widen to the largest one seen; a mix of numbers and dates falls back to string.
    narrowest = F.min("type_no")
    widest = F.max("type_no")
    is_compatible = (narrowest == widest) | (widest <= _TYPE_PRECEDENCE.index("double"))
    return (
        type_counts.groupBy(*group_keys)
        .agg(
            F.max("name").alias("column_name"),
            F.sum(nvl2("type_no", "count", lit(0))).alias("value_count"),
            when(is_compatible, lit(_TYPE_PRECEDENCE)[widest])
            .otherwise("string")
            .alias("inferred_type"),
        )
        .filter(col("column_name").isNotNull())
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the index in ``_TYPE_PRECEDENCE`` of the first type that can represent ``text``."""
    type_index = _TYPE_PRECEDENCE.index
    as_long = text.try_cast("bigint")
    integer_index = (
        when(as_long.between(-(2**31), 2**31 - 1), type_index("int"))
        .when(as_long.isNotNull(), type_index("bigint"))
        .when(is_full_match(text, _DECIMAL_INTEGER_PATTERN), type_index("decimal"))
        .otherwise(type_index("double"))
    )
    numeric_index = when(
        is_full_match(text, csv_text.INTEGER), integer_index
    ).otherwise(type_index("double"))
    return (
        when(is_full_match(text, _NUMBER_PATTERN), numeric_index)
        .when(parse_date_strict(text).isNotNull(), type_index("date"))
        .otherwise(type_index("string"))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into the order columns and set ``reason`` if it is malformed."""
    fields = col("fields")
    headers = lines.filter(col("line_no") == 1).select(
        "file_name", "line_text", lit(True).alias("equals_header")
    )
    structure_errors = {
        "repeated_header": col("equals_header"),
        "too_few_fields": size(fields) < len(ORDER_COLUMNS),
        "too_many_fields": size(fields) > len(ORDER_COLUMNS),
    }
    numeric_errors = {
        f"bad_{name}": flag for name, flag in unparseable_number_flags().items()
    }
    flagged_lines = join_lookup(lines, headers, ["file_name", "line_text"], "left")
    return (
        parse_order_lines(flagged_lines)
        .withColumn("reason", first_matching_label(structure_errors | numeric_errors))
        .select(*lines.columns, "reason", *ORDER_COLUMNS)
    )
